"""Tables shared across jobs, listed in pipeline order."""

from fillscope.functions.notionals import NOTIONAL_TYPE
from fillscope.schemas import TABLE_SCHEMAS
from fillscope.storage.store import BY_BUCKET, BY_DAY, Table

FAILURE_SCHEMA = "file_id string, reason string, failed_at timestamp"

LANDING = Table(
    "landing_fills",
    f"{TABLE_SCHEMAS['landing_fills']}, date date, hour int",
    ("date", "hour"),
)
LANDED_FILES = Table(
    "landed_files", "file_id string, fill_count bigint, landed_at timestamp"
)
UNREADABLE_FILES = Table("unreadable_files", FAILURE_SCHEMA)

FILLS = Table("fills", f"{TABLE_SCHEMAS['fills']}, day bigint", BY_DAY)
LEDGER = Table("load_progress", TABLE_SCHEMAS["load_progress"])
FILE_TOTALS = Table(
    "file_totals",
    f"file_id string, liquidation_fills bigint, twap_fills bigint, volume {NOTIONAL_TYPE}",
)
REJECTED_FILES = Table("rejected_files", FAILURE_SCHEMA)

TRADER_DAILY = Table(
    "trader_daily", partition_by=BY_DAY, sum_by=("day", "user_address")
)
COIN_DAILY = Table("coin_daily", partition_by=BY_DAY, sum_by=("day", "coin"))
BUILDER_DAILY = Table("builder_daily", partition_by=BY_DAY, sum_by=("day", "builder"))

TRADER_MOMENTS = Table("trader_moments", partition_by=BY_BUCKET)
TRADER_PROFILES = Table("trader_profiles", partition_by=BY_BUCKET)
SMART_MONEY_USERS = Table("smart_money_users")
DATASET_STATS = Table("dataset_stats")
SMART_MONEY_DAILY = Table("smart_money_daily")
MAKER_TAKER_STATS = Table("maker_taker_stats")
TRADER_TYPE_STATS = Table("trader_type_stats")

# Snapshot tables that depend on the classification rules, and the metadata key for the rules used.
CLASSIFICATION_TABLES = (
    TRADER_PROFILES,
    SMART_MONEY_USERS,
    SMART_MONEY_DAILY,
    TRADER_TYPE_STATS,
)
CLASS_RULES = "class_rules"
