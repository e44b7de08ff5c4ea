"""Parse the exchange's JSON blocks from archive files and the live feed.

A block is an object whose ``events``, if present, is a list of ``[user, fill]`` pairs.

Spark's parser rejects some valid JSON: duplicate keys, deep nesting and very large values. Only
rejected records fall back to Python, which prunes them to the fields in the block schema.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillscope.functions.documents import variants, with_json_variant
from fillscope.functions.expressions import case_when, aliased_columns
from fillscope.plans.scratch import checkpoint
from fillscope.schemas import LANDING_COLUMNS, LIQUIDATION_KEYS, ddl
from fillscope.sources.json_pruning import as_json, prune

# The event's user and the block's time take precedence over fill fields with the same names.
_NON_FILL_FIELDS = {"user": "event.user", "block_time": "block_time"}
_FILL_KEYS = {
    key: data_type
    for key, data_type in LANDING_COLUMNS.items()
    if key not in _NON_FILL_FIELDS
}
_FILL_SHAPE = {
    **dict.fromkeys(_FILL_KEYS),
    "liquidation": dict.fromkeys(LIQUIDATION_KEYS),
}
_BLOCK_SHAPE = {"block_number": None, "block_time": None, "events": [[_FILL_SHAPE]]}

_PARSED_COLUMNS = ("block_number", "block_time", "events", "fill_count", "problem")
_RAW_EVENTS = "try_variant_get(document, '$.events', 'array<array<variant>>')"
_TYPED_EVENTS = f"""transform(raw_events, pair -> struct(
    IF(size(pair) = 2 AND schema_of_variant(get(pair, 0)) = 'STRING',
       try_cast(get(pair, 0) AS STRING), NULL) AS `user`,
    try_cast(get(pair, 1) AS struct<{ddl(_FILL_KEYS)}>) AS fill
))"""


def parse_blocks(rows: DataFrame, text: str) -> DataFrame:
    """Add ``block_number``, ``block_time``, ``events``, ``fill_count`` and ``problem``.

    ``problem`` is null if column ``text`` holds a valid block. Otherwise it describes the error and
    the other parsed columns are undefined. JSON that Spark rejects is kept in an extra ``refused``
    column. Materialize the result and pass it to :func:`reparse_rejected_blocks` to retry it.
    """
    parsed = with_json_variant(rows, text, "document").withColumn(
        "raw_events", F.expr(_RAW_EVENTS)
    )
    trimmed = f"btrim({text}, ' \\t\\r\\n')"
    has_outer_braces = f"startswith({trimmed}, '{{') AND endswith({trimmed}, '}}')"
    rejected_columns = aliased_columns(
        refused=f"IF(document IS NULL AND {has_outer_braces}, {text}, NULL)"
    )
    return _with_block_columns(parsed).select(
        *rows.columns, *_PARSED_COLUMNS, *rejected_columns
    )


def reparse_rejected_blocks(stored: DataFrame) -> DataFrame:
    """Reparse rejected JSON in materialized :func:`parse_blocks` output and drop ``refused``."""
    passthrough_rows = stored.where("refused IS NULL").drop("refused")
    rejected_rows = stored.where("refused IS NOT NULL").drop(*_PARSED_COLUMNS)
    if not rejected_rows.count():
        return passthrough_rows
    pruned_schema = StructType.fromDDL("header string, pairs array<string>")
    pruned_rows = rejected_rows.mapInArrow(
        _prune_rejected_batches,
        StructType([*rejected_rows.drop("refused").schema, *pruned_schema]),
    )
    # Parse each pair as a separate variant so a block can exceed the variant size limit.
    raw_events = F.coalesce(F.transform("pairs", variants), F.expr(_RAW_EVENTS))
    parsed = with_json_variant(pruned_rows, "header", "document").withColumn(
        "raw_events", raw_events
    )
    return passthrough_rows.union(
        checkpoint(_with_block_columns(parsed).select(passthrough_rows.columns))
    )


def explode_block_fills(blocks: DataFrame, *keep: str) -> DataFrame:
    """Return one row per event with the ``keep`` columns followed by the exchange's fields."""
    fields = (
        f"{_NON_FILL_FIELDS.get(key, f'event.fill.{key}')} AS `{key}`"
        for key in LANDING_COLUMNS
    )
    events = blocks.selectExpr(*keep, "block_time", "explode(events) AS event")
    return events.selectExpr(*keep, *fields)


def _with_block_columns(parsed: DataFrame) -> DataFrame:
    """Derive the block columns from the ``document`` and ``raw_events`` variants."""
    has_events = "try_variant_get(document, '$.events', 'variant') IS NOT NULL"
    error_expr = case_when(
        {
            "not a JSON object": "fields IS NULL",
            "events is not a list": f"raw_events IS NULL AND {has_events}",
            "an event is not a pair": "exists(events, e -> e.user IS NULL OR e.fill IS NULL)",
        }
    )
    header_expr = "try_cast(document AS struct<block_number bigint, block_time string>)"
    return parsed.select(
        "*", *aliased_columns(fields=header_expr, events=_TYPED_EVENTS)
    ).select(
        "*",
        "fields.*",
        *aliased_columns(
            fill_count="coalesce(array_size(events), 0L)", problem=error_expr
        ),
    )


def _prune_rejected_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split_blocks = [
            _split_header_and_events(text.as_py()) for text in batch["refused"]
        ]
        yield (
            batch.drop_columns("refused")
            .append_column(
                "header", pa.array([header for header, _ in split_blocks], pa.string())
            )
            .append_column(
                "pairs",
                pa.array([pairs for _, pairs in split_blocks], pa.list_(pa.string())),
            )
        )


def _split_header_and_events(text: str) -> tuple[str | None, list[str] | None]:
    """Split a block into header JSON and per-event JSON, or return ``(None, None)`` if invalid."""
    try:
        block = prune(text, _BLOCK_SHAPE)
    except ValueError:
        return None, None
    pairs = block.pop("events") if isinstance(block.get("events"), list) else None
    return as_json(block), pairs and [as_json(pair) for pair in pairs]
