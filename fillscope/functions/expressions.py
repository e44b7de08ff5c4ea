"""Helpers for building column expressions as Spark SQL strings.

A SQL string reaches the JVM in one call, whereas a tree of ``Column`` operators takes several
calls per node. Both produce the same plan, and the string can be reused in a grouped aggregate, a
window expression or user-supplied SQL.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillscope.functions.notionals import Notional


def aliased_columns(**expressions: str | Notional) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS `{alias}`") for alias, sql in expressions.items()]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def double_literal(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def case_when(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression for the first matching rule's label. Null conditions do not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(label)}" for label, condition in rules.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def all_of(*conditions: str) -> str:
    """Combine the conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions)
