import duckdb
import pytest

from fillscope.llm.tables import SCHEMAS


@pytest.fixture(scope="session")
def corpus_sql(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
