"""Map exchange fields to the fact table schema and define the validation rules for fills."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fillscope.functions.amounts import is_amount
from fillscope.functions.expressions import case_when
from fillscope.schemas import FILL_COLUMNS, LIQUIDATION_KEYS, SOURCE_NAMES

REQUIRED_COLUMNS = ("time", "user_address", "coin", "px", "sz", "side")
AMOUNT_COLUMNS = ("px", "sz", "start_position", "closed_pnl", "fee", "builder_fee")

# The validation error for a conformed fill, or null if it can be loaded into the fact table.
FILL_PROBLEM = case_when(
    {
        **{f"{name} is missing": f"{name} IS NULL" for name in REQUIRED_COLUMNS},
        "side is not one character": "length(side) != 1",
        **{
            f"{name} is not an amount": f"NOT {is_amount(name)}"
            for name in AMOUNT_COLUMNS
        },
    }
)


def conform_fills(raw_fills: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` followed by the 21 fact table columns.

    Fields missing from ``raw_fills`` become null and unknown fields are dropped. ``liquidation`` is
    serialized to JSON if it is a struct and left unchanged if it is a string.
    """
    source_types = {field.name: field.dataType for field in raw_fills.schema}

    def build_column_expr(name: str) -> str:
        field = SOURCE_NAMES[name]
        if name == "liquidation" and isinstance(source_types.get(field), StructType):
            return _liquidation_json(source_types[field].names)
        return f"try_cast({f'`{field}`' if field in source_types else 'NULL'} AS {FILL_COLUMNS[name]})"

    return raw_fills.selectExpr(
        *passthrough_columns,
        *(f"{build_column_expr(name)} AS {name}" for name in FILL_COLUMNS),
    )


def _liquidation_json(source_fields: list[str]) -> str:
    fields = ", ".join(
        f"CAST({f'liquidation.{key}' if key in source_fields else 'NULL'} AS STRING) AS {key}"
        for key in LIQUIDATION_KEYS
    )
    json_expr = f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"
    return f"IF(liquidation IS NULL, NULL, {json_expr})"
