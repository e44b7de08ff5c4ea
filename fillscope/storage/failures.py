"""Track files that a job failed to process."""

from pyspark.sql import DataFrame

from fillscope.storage.store import Table, Transaction


def record_failures(changes: Transaction, table: Table, failed: DataFrame) -> None:
    """Append only unseen ``(file_id, reason)`` pairs, so retries do not create duplicates."""
    join_keys = ["file_id", "reason"]
    new_failures = failed.select(*join_keys).join(
        changes.read(table), join_keys, "left_anti"
    )
    changes.append(
        table, new_failures.selectExpr("*", "current_timestamp() AS failed_at")
    )
