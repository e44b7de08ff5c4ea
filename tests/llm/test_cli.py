import pytest

from fillscope.llm import plain_sql
from fillscope.llm.cli import main
from tests.llm.rows import to_multiset


def test_save_writes_full_query_result(spark, data_dir, corpus_sql, tmp_path):
    main(["exact_copies", data_dir, "--save", f"{tmp_path}/copies"], spark)
    expected = corpus_sql.sql(plain_sql.EXACT_DUPLICATES_SQL).fetchall()
    assert to_multiset(spark.read.parquet(f"{tmp_path}/copies")) == to_multiset(
        expected
    )


def test_help_lists_queries_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "secret_spans" in help_text and "read_table" not in help_text
