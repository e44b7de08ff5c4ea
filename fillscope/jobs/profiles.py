"""Incrementally update the stored profiles without rereading unchanged days.

Each trader's moments are stored in hash buckets. When partitions of ``trader_daily`` change, the
old versions of the changed rows are retracted and the new ones merged in. Profiles are then
recomputed only for the affected buckets.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns
from fillscope.operators import moments
from fillscope.operators.profiles import ClassRules
from fillscope.plans.scratch import checkpoint
from fillscope.storage.buckets import BucketedTable
from fillscope.storage.catalog import TRADER_DAILY, TRADER_MOMENTS, TRADER_PROFILES
from fillscope.storage.store import Transaction

_BUCKETS = BucketedTable(TRADER_MOMENTS, ("user_address",))
# Store metadata key, present only while the moments are in sync with trader_daily. Its value lists
# the buckets with stale profiles, or is null if all are stale.
_STALE_BUCKETS_KEY = "unprofiled_buckets"


@contextmanager
def following_days(changes: Transaction, days: Collection[int]) -> Iterator[None]:
    """Propagate the ``with`` block's changes to these ``trader_daily`` days to the moments."""
    if set(days).issuperset(changes.days(TRADER_DAILY)):
        request_full_rebuild(changes)
    before = (
        changes.read(TRADER_DAILY, days)
        if _STALE_BUCKETS_KEY in changes.notes
        else None
    )
    yield
    if before is not None and days:
        _apply_incremental_update(changes, before, changes.read(TRADER_DAILY, days))


def request_full_rebuild(changes: Transaction) -> None:
    """Force the next :func:`write_profiles` call to reaggregate all days."""
    changes.notes.pop(_STALE_BUCKETS_KEY, None)


def write_profiles(changes: Transaction, rules: ClassRules) -> None:
    """Bring the profiles up to date with the stored ``trader_daily``."""
    if _STALE_BUCKETS_KEY not in changes.notes:
        _BUCKETS.replace(
            changes, moments.merged(moments.day_moments(changes.read(TRADER_DAILY)))
        )
    if (stale_buckets := changes.notes.get(_STALE_BUCKETS_KEY)) != []:
        updated_profiles = moments.profiles(
            changes.read(TRADER_MOMENTS, stale_buckets), rules
        )
        _BUCKETS.write_alike(changes, TRADER_PROFILES, updated_profiles, stale_buckets)
    changes.notes[_STALE_BUCKETS_KEY] = []


def import_profiles(changes: Transaction, profiles: DataFrame) -> None:
    """Write profiles computed from daily data that is not in the store."""
    request_full_rebuild(changes)
    _BUCKETS.write_alike(changes, TRADER_PROFILES, profiles)


def _apply_incremental_update(
    changes: Transaction, before: DataFrame, after: DataFrame
) -> None:
    join_keys = ["day", "user_address"]
    old_rows = before.select(*join_keys, *aliased_columns(old="struct(*)"))
    new_rows = after.select(*join_keys, *aliased_columns(new="struct(*)"))
    changed_rows = checkpoint(
        old_rows.join(new_rows, join_keys, "full").where("old IS DISTINCT FROM new")
    )
    if changed_rows.where("new IS NULL OR new.unique_coins < old.unique_coins").count():
        request_full_rebuild(changes)
    elif buckets := _BUCKETS.holding(changes, changed_rows):
        old_moments = moments.day_moments(
            changed_rows.where("old IS NOT NULL").select("old.*")
        )
        partial_moments = (
            changes.read(TRADER_MOMENTS, buckets)
            .unionByName(moments.build_retractions(old_moments))
            .unionByName(moments.day_moments(changed_rows.select("new.*")))
        )
        rebucketed = _BUCKETS.replace(changes, moments.merged(partial_moments), buckets)
        stale_buckets = None if rebucketed else changes.notes[_STALE_BUCKETS_KEY]
        changes.notes[_STALE_BUCKETS_KEY] = (
            None if stale_buckets is None else sorted({*stale_buckets, *buckets})
        )
