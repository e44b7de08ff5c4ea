"""DataFrame helpers for creating local inputs, summing measures and casting numeric outputs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.notionals import NOTIONAL_TYPE, Notional


def cast_to_doubles(df: DataFrame, decimals: bool = True) -> DataFrame:
    """Cast notionals, and optionally decimals, to doubles. Apply after all sums and comparisons."""
    casts = {}
    for field in df.schema:
        if field.dataType.simpleString() == NOTIONAL_TYPE:
            casts[field.name] = F.expr(Notional.column(f"`{field.name}`").double)
        elif decimals and isinstance(field.dataType, DecimalType):
            casts[field.name] = F.expr(f"CAST(`{field.name}` AS DOUBLE)")
    return df.withColumns(casts) if casts else df


def sums(measures: DataFrame) -> list[Column]:
    """Build an exact sum aggregate for each column, preserving its name and type."""
    sum_exprs = {
        name: (
            Notional.column(name).total()
            if data_type == NOTIONAL_TYPE
            else f"CAST(sum({name}) AS {data_type})"
        )
        for name, data_type in measures.dtypes
    }
    return aliased_columns(**sum_exprs)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, e.g. of model parameters, that is read without Spark tasks."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)
