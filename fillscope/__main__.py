from fillscope.cli import main

main()
