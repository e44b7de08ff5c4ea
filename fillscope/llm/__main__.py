from fillscope.llm.cli import main

main()
