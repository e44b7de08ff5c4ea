"""Schema definitions for all inputs."""

from collections.abc import Mapping

# The 21 fact table columns. Amounts are kept as the exchange's strings to avoid precision loss.
FILL_COLUMNS = {
    "time": "bigint",
    "user_address": "string",
    "coin": "string",
    "px": "string",
    "sz": "string",
    "side": "string",
    "dir": "string",
    "start_position": "string",
    "closed_pnl": "string",
    "fee": "string",
    "crossed": "boolean",
    "hash": "string",
    "oid": "bigint",
    "tid": "bigint",
    "block_time": "string",
    "fee_token": "string",
    "twap_id": "bigint",
    "builder_fee": "string",
    "cloid": "string",
    "builder": "string",
    "liquidation": "string",
}
# Maps fact table columns to exchange field names, where they differ.
_EXCHANGE_NAMES = {
    "user_address": "user",
    "start_position": "startPosition",
    "closed_pnl": "closedPnl",
    "fee_token": "feeToken",
    "twap_id": "twapId",
    "builder_fee": "builderFee",
}
# The keys of the exchange's liquidation object.
LIQUIDATION_KEYS = ("liquidatedUser", "markPx", "method")


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string for a table schema or struct fields."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


SOURCE_NAMES = {name: _EXCHANGE_NAMES.get(name, name) for name in FILL_COLUMNS}
LANDING_COLUMNS = {
    **{SOURCE_NAMES[name]: data_type for name, data_type in FILL_COLUMNS.items()},
    "liquidation": f"struct<{ddl(dict.fromkeys(LIQUIDATION_KEYS, 'string'))}>",
}

TABLE_SCHEMAS = {
    "fills": ddl(FILL_COLUMNS),
    "landing_fills": f"file_id string, {ddl(LANDING_COLUMNS)}",
    "load_progress": "file_id string, rows_loaded bigint, loaded_at timestamp",
    "archive_files": "object_key string, last_modified timestamp, content binary",
    "explorer_files": "object_key string, content binary",
    "archive_listing": "object_key string, size_bytes bigint, last_modified timestamp",
    "live_blocks": "message_id bigint, received_at timestamp, payload string",
    "wallet_history": "user_address string, time bigint, error string",
    "wallet_equity": "user_address string, time bigint, equity decimal(28, 10)",
}
