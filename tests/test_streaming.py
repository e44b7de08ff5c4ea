"""Tests for the streaming jobs, including restart recovery. Malformed messages are synthetic."""

import os
import time
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fillscope import Market, Store
from fillscope.functions.frames import cast_to_doubles
from fillscope.jobs.refresh import ROLLUPS, refresh_stale
from fillscope.paths import Location
from fillscope.queries.streams import stream_ingest_files
from fillscope.schemas import TABLE_SCHEMAS
from fillscope.sources.landing import LandingFolder
from fillscope.sources.parquet_files import UNREADABLE
from fillscope.storage import buckets, catalog
from fillscope.storage.facts import append_fills
from fillscope.streaming import ingest, live, positions, rollups, signals
from fillscope.streaming.clock import EventClock
from fillscope.streaming.replay import replay_by_key
from tests.builders import (
    arrow_table,
    at,
    edge_case_fills,
    block,
    event,
    fill,
    landing_row,
    parquet_file,
    smart_trader_fills,
    table,
    write_files,
    write_folder,
)
from tests.by_hand import replay_positions
from tests.compare import assert_matches_sql, assert_same_rows, open_duckdb
from tests.conftest import Stopped


def count_written_rows(store: Store, table_name: str) -> int:
    files = Path(store.root, table_name).rglob("*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in files)


@pytest.fixture
def work_off(monkeypatch):
    """Return a helper that runs a streaming query until all available input is processed.

    With ``crash``, the query first fails right after its next store commit, before Spark
    checkpoints the batch as complete, and is then restarted.
    """
    original_publish = Location.publish_text

    def publish_and_crash(*args) -> None:
        original_publish(*args)
        raise Stopped

    def run(start_query, crash: bool = False) -> None:
        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(Location, "publish_text", publish_and_crash)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path, work_off):
    """Return a helper that adds a batch of rows to a file source and runs a query on it."""
    source_dir = tmp_path / "inbox"
    batch_ids = count()
    source_dir.mkdir()

    def run(
        start_query, rows: list[dict], table_name: str = "fills", crash: bool = False
    ) -> None:
        pq.write_table(
            arrow_table(table_name, rows), source_dir / f"{next(batch_ids)}.parquet"
        )
        stream = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
            str(source_dir)
        )
        work_off(lambda: start_query(stream), crash)

    return run


@pytest.fixture
def smart_ann(spark):
    return Market(table(spark, "fills", smart_trader_fills("ann"))).smart_traders


@pytest.fixture
def arrive(spark, store, tmp_path, work_off):
    """Return a helper that writes new landing files and runs the file ingest stream."""

    def run(contents: dict[str, bytes], crash: bool = False) -> None:
        landing = LandingFolder(spark, write_files(tmp_path / "landing area", contents))
        work_off(lambda: ingest.start_file_ingest(landing, store), crash)

    return run


def test_file_ingest_handles_schema_drift_and_continues_after_corrupt_files(
    store, arrive
):
    liquidation = {"liquidatedUser": "x", "markPx": "1", "method": "m"}
    valid = parquet_file(landing_row("", "struct", liquidation=liquidation))
    contents = [
        valid,
        parquet_file(landing_row("", "null-typed")),
        parquet_file(landing_row("", "text", liquidation="{}")),
        valid[: len(valid) // 2],
        valid[:4] + bytes(60) + valid[64:],
        b"",
    ]
    arrive({f"20250801/1{i}.parquet": content for i, content in enumerate(contents)})
    arrive({"20250801/20.parquet": parquet_file(landing_row("", "later"))})
    assert_same_rows(
        store.read(catalog.FILLS).selectExpr("user_address", "length(liquidation)"),
        [("struct", 48), ("null-typed", None), ("text", 2), ("later", None)],
    )
    rejected = sorted(store.read(catalog.REJECTED_FILES).collect())
    assert [row.file_id for row in rejected] == [
        f"20250801/{n}.parquet" for n in (13, 14, 15)
    ]
    assert all(row.reason.startswith(UNREADABLE) for row in rejected)


def test_file_ingest_refreshes_aggregates_after_interrupted_batch(store, arrive):
    valid = parquet_file(landing_row(""))
    invalid = parquet_file(landing_row("", sz=""))
    arrive({"20250801/1.parquet": valid, "20250801/2.parquet": invalid})
    late = parquet_file(landing_row("", time=at(-40)))
    arrive({"20250801/01.parquet": valid, "20250801/3.parquet": late}, crash=True)
    assert_same_rows(
        store.read(catalog.COIN_DAILY).select("day", "fill_count"),
        [(at(-40), 1), (at(0), 1)],
    )
    assert store.read(catalog.TRADER_PROFILES).first().total_fills == 2
    assert store.read(catalog.REJECTED_FILES).first().file_id == "20250801/02.parquet"


def test_replay_prefers_zero_padded_file_names(spark, tmp_path):
    rows = [
        landing_row(f"20250801/{hour}-{serial}.parquet", user)
        for hour, user in (("8", "short"), ("08", "padded"))
        for serial in range(8)
    ]
    result_df = stream_ingest_files(spark, write_folder(tmp_path, landing_fills=rows))
    assert_same_rows(result_df.select("user_address", "fill_count"), [("padded", 8)])


def test_live_feed_deduplicates_payloads_and_quarantines_invalid_data(
    store, deliver, as_if_large
):
    message_ids = count()

    def send(*payloads: str | None, crash: bool = False) -> None:
        messages = [
            {"message_id": next(message_ids), "payload": payload}
            for payload in payloads
        ]
        deliver(
            lambda stream: live.start_live_feed(stream, store),
            messages,
            "live_blocks",
            crash,
        )

    first = block(event(), event(), event("bob", sz="n/a"))
    send(first, first, "ping", None, block(event("cy", time=at(0, 5))))
    send(block(event("dee", time=at(50)), event(time=at(0) * 10**6)), crash=True)
    dup_keys = block(event(time=at(0, ms=9)), event("bob")).replace(
        '"px"', '"x": 1, "x": 2, "px"'
    )
    send(first, "ping", "{}", dup_keys, block(event("bob", time=-(2**63))))

    assert_same_rows(
        store.read(live.COIN_HOURLY).selectExpr(
            "unix_millis(hour)", "fill_count", "unique_traders"
        ),
        [(at(0), 4, 2), (at(0, 5), 1, 1), (at(50), 1, 1), (None, 2, 2)],
    )
    assert store.read(catalog.FILLS).count() == 8
    assert_same_rows(
        store.read(live.QUARANTINE).select("message_id", "reason"),
        [
            (0, "sz is not an amount"),
            (2, "not a JSON object"),
            (3, "not a JSON object"),
        ],
    )


def test_live_profiles_read_only_day_partitions_in_batch(spark, store, deliver, reads):
    rows = [*edge_case_fills(200), *smart_trader_fills("ann")]
    with store.transaction() as txn:
        append_fills(txn, table(spark, "fills", rows))
    refresh_stale(store)
    batches = [
        [
            ("ann", {"time": at(30), "closed_pnl": "-999999999"}),
            ("new", {"time": at(30)}),
        ],
        [("ann", {"time": at(30), "coin": "BBB"}), ("wallet-0", {"time": at(2)})],
    ]
    for i, fills in enumerate(batches):
        payloads = [block(*(event(user, **values) for user, values in fills))] * 2 + [
            "ping"
        ]
        messages = [{"message_id": i, "payload": payload} for payload in payloads]
        reads.forget()
        deliver(
            lambda s: live.start_live_profiles(s, store),
            messages,
            "live_blocks",
            i == 1,
        )
        days_read = set().union(
            *(reads.days[source.name] for source in (catalog.FILLS, *ROLLUPS))
        )
        assert days_read == {values["time"] for _, values in fills}

        rows += [fill(user, **values) for user, values in fills]
        actual, expected = Market(stored=store.snapshot()), Market(
            table(spark, "fills", rows)
        )
        for name in ("trader_daily", "coin_daily", "builder_daily", "profiles"):
            assert_same_rows(
                *(getattr(m, name).drop("updated_at") for m in (actual, expected))
            )
    assert actual.profiles.where("user_address = 'ann'").first().trader_type == "RETAIL"


def test_live_batch_counts_traders_without_extra_shuffle(
    spark, store, deliver, shuffles
):
    rows = [fill(), fill(coin=None), fill(None), fill(time=at(1))]
    with store.transaction() as txn:
        append_fills(txn, table(spark, "fills", rows))
    refresh_stale(store)
    new_fills = [("ann", {"time": at(0)})] * 2 + [
        ("bob", {"time": at(0), "coin": "BBB"})
    ]
    payload = block(*(event(user, **values) for user, values in new_fills))
    shuffles.clear()
    messages = [{"message_id": 0, "payload": payload}]
    deliver(
        lambda stream: live.start_live_profiles(stream, store), messages, "live_blocks"
    )
    distinct_keys = [
        {"day", "user_address", dimension} for dimension in ("coin", "builder")
    ]
    assert shuffles and not [
        columns for columns in shuffles if columns in distinct_keys
    ]

    rows += [fill(user, **values) for user, values in new_fills]
    activity = Market(table(spark, "fills", rows)).activity
    for rollup, build_rollup in ROLLUPS.items():
        assert_same_rows(store.read(rollup), build_rollup(activity))


def test_event_clock_tracks_majority_of_fills_and_ignores_outliers():
    def get_clock_days(*batches: dict[int, int]) -> list[int | None]:
        clock = EventClock()
        return [(clock := clock.after(batch, now_ms=at(100))).day for batch in batches]

    time_ns = at(0) * 10**6
    assert get_clock_days({time_ns: 10**9}, {at(1): 1}, {time_ns: 1}) == [
        None,
        at(1),
        at(1),
    ]
    assert (
        get_clock_days({at(1): 99}, {at(90): 1}, {at(1): 66, at(90): 33}) == [at(1)] * 3
    )
    assert get_clock_days({at(1): 99}, {at(90): 99}, {at(2): 99}) == [
        at(1),
        at(90),
        at(2),
    ]
    clock = EventClock()
    for day in range(-5_000, 0):
        clock = clock.after({at(day): 10}, now_ms=at(0))
    assert clock.day == at(-1) and len(clock.votes) < 20


def test_rollups_keep_updating_after_outlier_timestamps(store, deliver):
    def ingest_and_count_by_day(*times: int) -> dict[int, int]:
        rows = [fill(time=time) for time in times]
        deliver(lambda stream: rollups.start_daily_rollups(stream, store), rows)
        return dict(
            store.read(catalog.COIN_DAILY).select("day", "fill_count").collect()
        )

    outliers = {at(0) * 10**6: 1, at(60): 1}
    assert ingest_and_count_by_day(*outliers, *[at(0)] * 5) == {**outliers, at(0): 5}
    assert ingest_and_count_by_day(at(0), at(1)) == {**outliers, at(0): 6, at(1): 1}


def test_late_fills_are_merged_after_timeout_on_idle_stream(spark, store, tmp_path):
    write_folder(tmp_path, fills=[fill(time=at(20)), fill(time=at(0))])
    stream = spark.readStream.schema(TABLE_SCHEMAS["fills"]).parquet(
        f"{tmp_path}/fills.*"
    )
    query = rollups.start_daily_rollups(
        stream, store, "200 milliseconds", max_wait_ms=3_000
    )
    try:
        deadline = time.monotonic() + 120
        while store.snapshot().version < 2 or query.lastProgress.batchId < 5:
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline
    finally:
        query.stop()
    snapshot = store.snapshot()
    assert snapshot.version == 2 and snapshot.days(catalog.COIN_DAILY) == [
        at(0),
        at(20),
    ]
    assert snapshot.read(rollups.LATE_ACTIVITY).isEmpty()


def test_batch_writes_only_incremental_rollup_rows(spark, store, deliver, monkeypatch):
    monkeypatch.setattr("fillscope.storage.store.FOLDERS_PER_TIER", 3)
    batches = [
        [fill(f"wallet-{i}", coin=f"C{i % 20}") for i in range(200)],
        [fill("wallet-0", coin="C0", builder="front"), fill("wallet-0", coin="C1")],
        [fill("wallet-0", coin="C1", builder="front"), fill("wallet-1", coin="C1")],
    ]
    for i, rows in enumerate(batches):
        deliver(lambda stream: rollups.start_daily_rollups(stream, store), rows)
        if i == 1:
            assert [count_written_rows(store, rollup.name) for rollup in ROLLUPS] == [
                201,
                22,
                3,
            ]
    expected = Market(table(spark, "fills", sum(batches, [])))
    for rollup in ROLLUPS:
        assert len(store.snapshot().folders(rollup)) == 1
        assert_same_rows(store.read(rollup), getattr(expected, rollup.name))


def test_rollups_include_recent_fills_immediately_and_late_fills_after_merge(
    spark, store, deliver
):
    def start_query(stream):
        return rollups.start_daily_rollups(stream, store)

    batches = [
        [fill(time=at(2))],
        [fill(time=at(10, 12)), fill(time=at(3, 12), coin="BBB")],
        [
            fill(time=at(10), coin="BBB"),
            fill(time=at(10)),
            fill(time=at(3, 12)),
            fill("bob", time=at(2)),
        ],
    ]
    for i, rows in enumerate(batches):
        deliver(start_query, rows, crash=i == 2)
    assert_same_rows(
        store.read(catalog.TRADER_DAILY).select("day", "fill_count", "unique_coins"),
        [(at(2), 1, 1), (at(3), 2, 2), (at(10), 3, 2)],
    )
    rollups.merge_late_fills(store)
    rollups.merge_late_fills(store)
    expected = Market(table(spark, "fills", sum(batches, [])))
    for rollup in ROLLUPS:
        assert_same_rows(store.read(rollup), getattr(expected, rollup.name))


def test_late_fills_are_merged_on_day_rollover(store, deliver):
    def ingest_and_count_by_day(*days: int) -> dict[int, int]:
        rows = [fill(time=at(day)) for day in days]
        deliver(lambda stream: rollups.start_daily_rollups(stream, store), rows)
        return dict(
            store.read(catalog.COIN_DAILY).select("day", "fill_count").collect()
        )

    assert ingest_and_count_by_day(20, 0) == {at(20): 1}
    assert ingest_and_count_by_day(21) == {at(0): 1, at(20): 1, at(21): 1}


def test_positions_recover_after_restart_without_duplicate_trades(
    store, deliver, as_if_large
):
    rows = edge_case_fills(900)
    for i, (start_day, end_day) in enumerate([(0, 2), (2, 9), (9, 30)]):
        batch = [row for row in rows if at(start_day) <= row["time"] < at(end_day)]
        deliver(
            lambda stream: positions.start_closed_trades(stream, store),
            batch,
            crash=i == 1,
        )
    trades, open_positions = replay_positions(rows)
    assert_same_rows(store.read(positions.CLOSED_TRADES), trades)
    assert_same_rows(positions.open_positions(store.snapshot()), open_positions)


def test_batch_writes_and_commit_size_do_not_grow_with_history(spark, store, tmp_path):
    batches = [[fill(f"idle-{i}", dir="Open Long") for i in range(1_000)]]
    batches += [
        [
            fill(
                time=at(day),
                dir="Open Long" if day % 3 else "Close Long",
                sz=str(day % 3 or 3),
            )
        ]
        for day in range(1, 33)
    ]
    (tmp_path / "inbox").mkdir()
    for i, rows in enumerate(batches):
        pq.write_table(
            arrow_table("fills", rows), path := tmp_path / f"inbox/{i}.parquet"
        )
        os.utime(path, (i + 1, i + 1))
    reader = spark.readStream.schema(TABLE_SCHEMAS["fills"]).option(
        "maxFilesPerTrigger", 1
    )
    positions.start_closed_trades(
        reader.parquet(f"{tmp_path}/inbox"), store
    ).awaitTermination()

    snapshot, (trades, open_positions) = store.snapshot(), replay_positions(
        sum(batches, [])
    )
    assert snapshot.version == len(batches)
    assert_same_rows(snapshot.read(positions.CLOSED_TRADES), trades)
    assert_same_rows(positions.open_positions(snapshot), open_positions)
    assert count_written_rows(store, positions.POSITION_CHANGES.name) < 2_100
    assert len(snapshot.folders(positions.POSITION_CHANGES)) <= 8
    assert len(snapshot.folders(positions.CLOSED_TRADES)) <= 8
    commit_sizes = [
        path.stat().st_size for path in sorted(Path(store.root).glob("_commits/*.json"))
    ]
    assert max(commit_sizes) < 1.5 * max(commit_sizes[:8])


def test_skips_idle_positions_and_evicts_closed_positions(
    spark, store, reads, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(positions, "LOGGED_BATCHES", 2)
    history, rows_read = [], []

    def apply_fills(*fills: tuple[str, str]) -> None:
        rows = [
            fill(user, dir=direction, time=at(ms=len(history)))
            for user, direction in fills
        ]
        history.extend(rows)
        with store.transaction() as txn:
            positions._apply_batch(txn, table(spark, "fills", rows))

    for idle_count in (300, 6_000):
        apply_fills(
            *((f"idle-{idle_count}-{i}", "Open Long") for i in range(idle_count))
        )
        apply_fills(("ann", "Open Long"))
        reads.forget()
        apply_fills(("ann", "Close Long"), (f"idle-{idle_count}-7", "Close Long"))
        apply_fills(("ann", "Close Long"))
        rows_read.append(reads.rows.total())

    snapshot, (trades, open_positions) = store.snapshot(), replay_positions(history)
    assert len(trades) == 4 and all(0 < row_count < 400 for row_count in rows_read)
    assert_same_rows(snapshot.read(positions.CLOSED_TRADES), trades)
    assert_same_rows(snapshot.read(positions.RESTING_POSITIONS), open_positions)
    assert snapshot.read(positions.POSITION_CHANGES).isEmpty()


def test_batch_writes_only_affected_windows(store, deliver, smart_ann):
    def ingest_and_count(rows: list[dict]) -> list[int]:
        deliver(
            lambda stream: signals.start_smart_positioning(stream, smart_ann, store),
            rows,
        )
        return [
            count_written_rows(store, f"smart_positioning{suffix}")
            for suffix in ("", "_traders")
        ]

    assert ingest_and_count(
        [fill(time=at(0, hour), dir="Open Long") for hour in range(1, 21)]
    ) == [80, 80]
    assert ingest_and_count([fill(time=at(0, 20, 900_000), dir="Open Long")]) == [
        84,
        81,
    ]
    windows_df = signals.smart_positioning(store.snapshot())
    assert_same_rows(
        windows_df.select("smart_long", "smart_trader_count"),
        [(100, 1)] * 78 + [(200, 1)] * 3,
    )


def test_sliding_windows_are_updated_across_a_restart(store, deliver, smart_ann):
    def start_query(stream):
        return signals.start_smart_positioning(stream, smart_ann, store)

    slide_ms = 900_000
    deliver(start_query, [fill(dir="Open Long"), fill("bob", dir="Open Long")])
    deliver(
        start_query,
        [fill(time=at(0, ms=3 * slide_ms), dir="Open Short", sz="4")],
        crash=True,
    )
    deliver(start_query, [fill(time=at(0, 1), dir="Open Long")])
    windows_df = signals.smart_positioning(store.snapshot()).selectExpr(
        f"(unix_millis(window_start) - {at(0)}) DIV {slide_ms}",
        "smart_long",
        "ls_ratio",
    )
    assert_same_rows(
        windows_df, [(n, 100.0, 0.25 if 0 <= n <= 3 else None) for n in range(-3, 5)]
    )


def test_windows_include_arbitrarily_late_fills(store, deliver, smart_ann):
    def start_query(stream):
        return signals.start_smart_positioning(stream, smart_ann, store)

    for day in (20, 21, 0):
        deliver(start_query, [fill(time=at(day), dir="Open Long")], crash=day == 0)
    windows_df = signals.smart_positioning(store.snapshot())
    assert_same_rows(
        windows_df.select("smart_long", "smart_trader_count"), [(100, 1)] * 12
    )


def test_window_trader_counts_are_exact_for_out_of_order_fills(
    spark, store, as_if_large
):
    rows = edge_case_fills(1_500)
    market = Market(table(spark, "fills", rows))
    replay_by_key(
        market.fills,
        "tid",
        lambda stream: signals.start_smart_positioning(
            stream, market.smart_traders, store
        ),
        batches=2,
    )
    windows_df = cast_to_doubles(signals.smart_positioning(store.snapshot()))
    assert_matches_sql(
        windows_df,
        "stream_smart_positioning",
        open_duckdb(fills=arrow_table("fills", rows)),
    )


def test_whale_alert_fires_once_when_threshold_is_crossed(
    store, deliver, smart_ann, as_if_large
):
    def send(*fills: tuple[int, str], crash: bool = False) -> None:
        rows = [
            fill(time=at(day), oid=1, dir="Open Long", sz=size) for day, size in fills
        ]
        deliver(
            lambda stream: signals.start_whale_alerts(stream, smart_ann, store),
            rows,
            crash=crash,
        )

    send((0, "6000"), (1, "4000"))
    send()
    assert store.read(signals.WHALE_ALERTS).isEmpty()
    send((2, "0"), (3, "1"), (3, "1"), (4, "9000"), crash=True)
    send((5, "20000"))
    assert_same_rows(
        store.read(signals.WHALE_ALERTS),
        [("ann", "AAA", 1, "LONG", at(3), 1_000_200.0)],
    )
