"""Strict JSON parsing that is independent of the session configuration.

Spark's parsers stop after the first value and would accept ``{"a": 1} junk``. To detect trailing
content, the input is wrapped in an array with its own hash appended as a sentinel. The sentinel is
parsed as the second element only if the input is exactly one complete JSON value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.schemas import ddl

# Accept only standard JSON, with no length limit on strings or numbers.
_UNLIMITED = str(2**31 - 1)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}


def with_json_fields(
    df: DataFrame, text: str, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Extract top-level ``keys`` into a struct of strings; null unless ``text`` is a JSON object."""
    sentinel = f"xxhash64({text})"
    schema = f"array<struct<{ddl(dict.fromkeys([*keys, '_seal'], 'string'))}>>"
    wrapped_json = f"""concat('[', {text}, ',{{"_seal":', {sentinel}, '}}]')"""
    validated = f"IF(get({output_col}, 1)._seal = string({sentinel}), get({output_col}, 0), NULL)"
    parsed = F.from_json(
        F.expr(wrapped_json), schema, {**_JSON_OPTIONS, "maxNestingDepth": _UNLIMITED}
    )
    return df.withColumn(output_col, parsed).withColumn(output_col, F.expr(validated))


def with_json_variant(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse ``text`` into a variant column; null unless the input is exactly one JSON value.

    The result is also null if the value has duplicate keys or exceeds variant depth or size limits.
    """
    sentinel = f"xxhash64({text})"
    parsed = variants(F.expr(f"concat('[', {text}, ',', {sentinel}, ']')"))
    validated = f"IF(try_cast(get({output_col}, 1) AS BIGINT) = {sentinel}, get({output_col}, 0), NULL)"
    return df.withColumn(output_col, parsed).withColumn(output_col, F.expr(validated))


def variants(text: Column) -> Column:
    """Parse the leading JSON array in ``text`` as an array of variants; null if there is none."""
    return F.from_json(text, "array<variant>", _JSON_OPTIONS)
