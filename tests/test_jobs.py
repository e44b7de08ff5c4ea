"""Tests for the batch jobs, including reruns and interruptions. Corrupt inputs are synthetic."""

import json
from datetime import date
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fillscope import Market, Store
from fillscope.functions.times import HOUR_MS
from fillscope.jobs import backfill, compact, ingest, load, publish, refresh, views
from fillscope.operators.profiles import ClassRules
from fillscope.operators.summaries import dataset_stats
from fillscope.sources.archive import ArchiveFolder, ArchiveTable
from fillscope.sources.conform import conform_fills
from fillscope.sources.landing import LandingFolder, LandingTable
from fillscope.storage import catalog
from fillscope.storage.facts import append_fills
from fillscope.storage.published import Draft
from fillscope.storage.store import ConcurrentWriteError
from tests.builders import (
    archive_file,
    arrow_table,
    at,
    edge_case_fills,
    block,
    event,
    fill,
    landing_row,
    smart_trader_fills,
    table,
)
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import Stopped

ARCHIVE = [
    archive_file("20250801/1.lz4", block(event(), event()), block(event("bob"))),
    archive_file("20250801/13.lz4", block(event("bob", time=at(0, 13)))),
    archive_file("20250802/2.lz4", block()),
    archive_file("20250802/3.lz4", block(event("lost")), "{"),
    archive_file(
        "20250802/4.lz4", block(event("cy", time=at(1)), event("dee", px="n/a"))
    ),
]


def add_fills(store: Store, rows: list[dict]) -> None:
    with store.transaction() as txn:
        append_fills(txn, table(store.spark, "fills", rows))


def statuses(report) -> list[str]:
    return [row.status for row in sorted(report.collect())]


def landing(spark, rows: list[dict]) -> LandingTable:
    return LandingTable(table(spark, "landing_fills", rows))


@pytest.fixture
def archive_folder(spark, tmp_path) -> ArchiveFolder:
    for file in ARCHIVE:
        path = tmp_path / "archive" / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    return ArchiveFolder(spark, str(tmp_path / "archive"), files_per_batch=3)


class TestBackfill:
    def test_rerun_skips_completed_files_and_processes_the_rest(
        self, archive_folder, store
    ):
        first_report = backfill.backfill_archive(
            archive_folder, store, [date(2025, 8, 1)], range(12)
        )
        assert statuses(first_report) == ["written"]
        second_report = backfill.backfill_archive(archive_folder, store)
        assert statuses(second_report) == [
            "skipped",
            "written",
            "empty",
            "failed",
            "written",
        ]
        expected_bytes = sum(len(file["content"]) for file in ARCHIVE[1:])
        assert_same_rows(
            backfill.backfill_totals(second_report), [(3, expected_bytes, 2, 1, 1, 1)]
        )
        assert_same_rows(
            store.read(catalog.UNREADABLE_FILES).drop("failed_at"),
            [("20250802/3.parquet", "line 2: not a JSON object")],
        )
        landing_df = store.read(catalog.LANDING)
        assert_same_rows(
            landing_df.groupBy("date", "hour").count(),
            [
                (date(2025, 8, 1), 1, 3),
                (date(2025, 8, 1), 13, 1),
                (date(2025, 8, 2), 4, 2),
            ],
        )
        assert all(path.endswith(".zstd.parquet") for path in landing_df.inputFiles())

    def test_zero_byte_file_is_reported_as_failed(self, spark, store, tmp_path):
        (tmp_path / "odd name+/20250801").mkdir(parents=True)
        (tmp_path / "odd name+/20250801/1.lz4").write_bytes(ARCHIVE[0]["content"])
        (tmp_path / "odd name+/20250801/2.lz4").touch()
        source = ArchiveFolder(spark, str(tmp_path / "odd name+"))
        assert statuses(backfill.backfill_archive(source, store)) == [
            "written",
            "failed",
        ]
        assert statuses(backfill.backfill_archive(source, store)) == [
            "skipped",
            "failed",
        ]

    def test_missing_archive_raises(self, spark, store, tmp_path):
        with pytest.raises(FileNotFoundError):
            backfill.backfill_archive(
                ArchiveFolder(spark, str(tmp_path / "typo")), store
            )

    def test_resumes_between_batches_without_data_loss_or_duplicates(
        self, archive_folder, store, stop_at_commit
    ):
        stop_at_commit(2)
        with pytest.raises(Stopped):
            backfill.backfill_archive(archive_folder, store)
        assert "skipped" in statuses(backfill.backfill_archive(archive_folder, store))
        assert store.read(catalog.LANDING).count() == 6


class TestLoad:
    def test_file_with_invalid_row_is_rejected_until_repaired(
        self, spark, store, as_if_large
    ):
        defects = [
            {"time": None},
            {"side": "Buy"},
            {"side": ""},
            {"px": " 1"},
            {"fee": "NaN"},
        ]
        valid_rows = [
            landing_row(f"20250801/1{n}.parquet") for n in range(len(defects) + 1)
        ]
        invalid_rows = [
            landing_row(f"20250801/1{n}.parquet", **defect)
            for n, defect in enumerate(defects)
        ]
        report = load.load_new_files(landing(spark, valid_rows + invalid_rows), store)
        assert statuses(report) == ["failed"] * 5 + ["loaded"]
        reasons = {row.reason for row in store.read(catalog.REJECTED_FILES).collect()}
        assert reasons >= {
            "time is missing",
            "side is not one character",
            "fee is not an amount",
        }

        report = load.load_new_files(landing(spark, valid_rows), store)
        assert statuses(report) == ["loaded"] * 5 + ["skipped"]
        assert (
            store.read(catalog.FILLS).count() == store.read(catalog.LEDGER).count() == 6
        )

    def test_largest_valid_fills_are_loaded_and_summed_exactly(self, spark, store):
        max_amount = "999999999999.99999999"
        files = {
            "20250801/10.parquet": [("100000000000", "100000000000")],
            "20250801/11.parquet": [("60000000000", "100000000000")] * 2,
            "20250801/12.parquet": [
                (max_amount, max_amount),
                ("0.00000001", "0.00000003"),
            ],
        }
        rows = [
            landing_row(name, px=px, sz=sz) for name in files for px, sz in files[name]
        ]
        volumes = [
            sum(Fraction(px) * Fraction(sz) for px, sz in fills)
            for fills in files.values()
        ]
        report = sorted(collect_rows(load.load_new_files(landing(spark, rows), store)))
        assert [(row[1], Fraction(row[3])) for row in report] == [
            ("loaded", v) for v in volumes
        ]
        refresh.refresh_stale(store)
        for snapshot in (catalog.TRADER_PROFILES, catalog.DATASET_STATS):
            assert collect_rows(store.read(snapshot).select("total_volume")) == [
                (sum(volumes),)
            ]

    def test_deduplicates_file_ids_with_padded_and_unpadded_hours(self, spark, store):
        rows = [
            landing_row("20250801/8-1.parquet", "short"),
            *[landing_row("20250801/08-1.parquet")] * 2,
        ]
        report = load.load_new_files(
            landing(spark, [*rows, landing_row("20250801/9.parquet")]), store
        )
        assert_same_rows(
            report.drop("reason"),
            [
                ("20250801/08-1.parquet", "loaded", 2, 200.0),
                ("20250801/09.parquet", "loaded", 1, 100.0),
            ],
        )
        rerun_source = landing(spark, [rows[0], landing_row("20250801/09.parquet")])
        assert statuses(load.load_new_files(rerun_source, store)) == ["skipped"] * 2
        assert_same_rows(
            store.read(catalog.FILLS).select("user_address"), [("ann",)] * 3
        )

    def test_fills_and_ledger_entries_commit_atomically(
        self, spark, store, stop_at_commit
    ):
        source = landing(
            spark, [landing_row("20250801/1.parquet", time=at(day)) for day in (0, -30)]
        )
        stop_at_commit(1)
        with pytest.raises(Stopped):
            load.load_new_files(source, store)
        assert (
            store.read(catalog.FILLS).isEmpty() and store.read(catalog.LEDGER).isEmpty()
        )
        load.load_new_files(source, store)
        assert store.snapshot().days(catalog.FILLS) == [at(-30), at(0)]
        ingest.check_ledger_total(store.snapshot())

    def test_concurrent_runs_do_not_load_a_file_twice(self, spark, store):
        landing_df = table(spark, "landing_fills", [landing_row("20250801/1.parquet")])

        class ConcurrentlyLoadedTable(LandingTable):
            def fetch(self, requested_files):
                load.load_new_files(LandingTable(landing_df), store)
                return super().fetch(requested_files)

        with pytest.raises(ConcurrentWriteError):
            load.load_new_files(ConcurrentlyLoadedTable(landing_df), store)
        assert store.read(catalog.FILLS).count() == 1

    def test_corrupt_file_does_not_block_other_files(self, spark, store, tmp_path):
        rows = arrow_table("landing_fills", [landing_row("")]).drop_columns("file_id")
        for day in ("20250801", "20250802"):
            (tmp_path / "landing" / day).mkdir(parents=True)
            pq.write_table(rows, tmp_path / "landing" / day / "1.parquet")
        pq.write_table(rows.slice(0, 0), tmp_path / "landing/20250801/2.parquet")
        (tmp_path / "landing/20250801/3.parquet").write_bytes(
            b"PAR1 and then nothing useful"
        )
        source = LandingFolder(spark, str(tmp_path / "landing"))
        report = load.load_new_files(source, store, dates=[date(2025, 8, 1)])
        assert_same_rows(
            report.select("status", "rows_loaded"),
            [("loaded", 1), ("loaded", 0), ("failed", 0)],
        )

    def test_file_id_is_derived_from_path_regardless_of_content(
        self, spark, store, tmp_path
    ):
        folder = tmp_path / "landing/20250801"
        folder.mkdir(parents=True)
        rows = arrow_table("landing_fills", [landing_row("another/id.parquet")])
        pq.write_table(rows, folder / "10.parquet")
        pq.write_table(rows.drop_columns("file_id"), folder / "11 copy+1.parquet")
        (folder / "12.parquet").touch()
        report = load.load_new_files(LandingFolder(spark, str(folder.parent)), store)
        assert statuses(report) == ["loaded", "loaded", "failed"]
        assert store.read(catalog.FILLS).count() == 2

    def test_reconciliation(self, spark):
        files = {
            "1": [1, None],
            "02": [1, 2],
            "3": [1],
            "4": [1],
            "05": [1],
            "5": [2, 2],
        }
        landing_rows = [
            landing_row(f"d/{name}", tid=tid)
            for name, tids in files.items()
            for tid in tids
        ]
        row_counts = {"01": 2, "2": 2, "4": 1, "04": 1, "5": 1, "6": 9}
        ledger_rows = [
            {"file_id": f"d/{name}", "rows_loaded": n} for name, n in row_counts.items()
        ]
        report = load.reconcile_load(
            conform_fills(table(spark, "landing_fills", landing_rows), "file_id"),
            table(spark, "load_progress", ledger_rows),
            table(spark, "fills", [fill(tid=1), fill(tid=1), fill(tid=None)]),
        )
        assert sorted(collect_rows(report)) == [
            ("d/01", 2, 2, 2, "ok"),
            ("d/02", 2, 1, 2, "mismatch"),
            ("d/03", 1, 1, None, "pending"),
            ("d/04", 1, 1, 2, "loaded_twice"),
            ("d/05", 1, 1, 1, "ok"),
            ("d/06", None, None, 9, "source_gone"),
        ]


class TestRefresh:
    @staticmethod
    def rolled_up(store: Store) -> dict[int, int]:
        totals = [
            dict(store.read(rollup).groupBy("day").sum("fill_count").collect())
            for rollup in refresh.ROLLUPS
        ]
        assert totals[0] == totals[1] == totals[2]
        return totals[0]

    def test_each_refresh_mode_updates_expected_partitions(self, store):
        add_fills(store, [fill(time=at(0))])
        refresh.refresh_rollups(store, snapshots=False)
        add_fills(store, [fill(time=at(day)) for day in (0, 3, 4, 9, 10)])
        now = at(10, ms=HOUR_MS - 1)

        assert refresh.refresh_scheduled(store, now) == [at(4)]
        assert refresh.refresh_scheduled(store, now + 1) == [at(4), at(9)]
        assert not store.snapshot().has(catalog.TRADER_PROFILES)
        refresh.refresh_recent(store, now)
        assert self.rolled_up(store) == {at(0): 1, at(4): 1, at(9): 1, at(10): 1}
        assert store.read(catalog.DATASET_STATS).first().total_fills == 4

        assert refresh.refresh_stale(store) == [at(0), at(3)]
        assert sum(self.rolled_up(store).values()) == 6
        version = store.snapshot().version
        assert (refresh.refresh_stale(store), store.snapshot().version) == ([], version)

    def test_stale_snapshots_are_rebuilt_after_rollup_only_refresh(self, store):
        for expected_count in (1, 2):
            add_fills(store, [fill()])
            refresh.refresh_scheduled(store, now_ms=at(2))
            assert refresh.refresh_stale(store) == []
            assert (
                store.read(catalog.TRADER_PROFILES).first().total_fills
                == expected_count
            )

    def test_interrupted_refresh_commits_nothing_and_can_be_retried(
        self, store, stop_at_commit
    ):
        rows = edge_case_fills(300)
        add_fills(store, rows)
        stop_at_commit(1)
        with pytest.raises(Stopped):
            refresh.refresh_rollups(store)
        assert not store.snapshot().has(catalog.TRADER_DAILY)
        refresh.refresh_stale(store)
        actual = Market(stored=store.snapshot())
        expected = Market(table(store.spark, "fills", rows))
        for name in ("trader_daily", "coin_daily", "builder_daily", "profiles"):
            assert_same_rows(
                *(
                    getattr(market, name).drop("updated_at")
                    for market in (actual, expected)
                )
            )

    def test_recomputes_profiles_only_for_traders_in_changed_partitions(self, store):
        rows = [*(fill(time=at(day)) for day in range(5)), fill("bob", time=at(9))]
        add_fills(store, rows)
        refresh.refresh_stale(store)
        before = sorted(store.read(catalog.TRADER_PROFILES).collect())
        late_rows = [fill(time=at(2), closed_pnl="7"), fill("cy", time=at(2))]
        add_fills(store, late_rows)
        refresh.refresh_stale(store)
        after = store.read(catalog.TRADER_PROFILES)
        assert sorted(after.collect())[1] == before[1]
        expected_df = Market(table(store.spark, "fills", rows + late_rows)).profiles
        assert_same_rows(after.drop("updated_at"), expected_df.drop("updated_at"))

    def test_dataset_stats_are_current_with_or_without_profile_refresh(self, store):
        rows = edge_case_fills(200)
        for count, snapshot_names in ((100, None), (200, ["dataset_stats"])):
            add_fills(store, rows[count - 100 : count])
            refresh.refresh_rollups(store, snapshots=False)
            refresh.refresh_snapshots(store, snapshot_names)
            expected_df = dataset_stats(
                Market(table(store.spark, "fills", rows[:count])).activity
            )
            assert store.read(catalog.DATASET_STATS).dtypes == expected_df.dtypes
            assert_same_rows(store.read(catalog.DATASET_STATS), expected_df)

    def test_classification_rules_are_persisted_in_store(self, store):
        def get_smart_users(rules: ClassRules | None = None) -> list[tuple]:
            return collect_rows(
                Market(stored=store.snapshot(), rules=rules).smart_users
            )

        strict_rules = ClassRules(smart_min_net_pnl=10**9)
        add_fills(store, smart_trader_fills("ann"))
        refresh.refresh_stale(store)
        assert (get_smart_users(), get_smart_users(strict_rules)) == ([("ann",)], [])
        refresh.refresh_snapshots(store, [], rules=strict_rules)
        add_fills(store, smart_trader_fills("bob"))
        refresh.refresh_stale(store)
        assert (get_smart_users(), sorted(get_smart_users(ClassRules()))) == (
            [],
            [("ann",), ("bob",)],
        )

    def test_smart_money_daily_refresh_builds_users_dependency(self, spark, store):
        fills_df = table(spark, "fills", smart_trader_fills("ann"))
        refreshed_names = refresh.refresh_snapshots(
            store, ["smart_money_daily"], fills_df
        )
        assert refreshed_names == ["smart_money_users", "smart_money_daily"]
        assert store.read(catalog.SMART_MONEY_DAILY).count() == 2
        assert not store.snapshot().has(catalog.TRADER_PROFILES)
        with pytest.raises(ValueError, match="typo"):
            refresh.refresh_snapshots(store, ["typo"])


class TestCompaction:
    def test_clusters_old_partitions_and_skips_recent_ones(self, store, stop_at_commit):
        rows = [row for row in edge_case_fills(600) if row["time"] < at(4)]
        for offset in range(3):
            add_fills(store, rows[offset::3])
        before = store.snapshot()
        stop_at_commit(2)
        with pytest.raises(Stopped):
            compact.compact_fills(store, now_ms=at(3), days_per_commit=1)
        assert compact.compact_fills(store, now_ms=at(3)) == [at(1)]

        after = store.snapshot()
        assert_same_rows(after.read(catalog.FILLS), before.read(catalog.FILLS))
        recent_days = [at(2), at(3)]
        assert after.folders(catalog.FILLS, recent_days) == before.folders(
            catalog.FILLS, recent_days
        )
        for day in (at(0), at(1)):
            (folder,) = after.folders(catalog.FILLS, [day])
            (file,) = Path(folder).glob("*.parquet")
            stored_rows = pq.ParquetFile(file).read().to_pylist()
            sort_keys = [(row["user_address"], -row["time"]) for row in stored_rows]
            assert len(sort_keys) > 10 and sort_keys == sorted(sort_keys)

    def test_partition_is_recompacted_only_after_late_fills(self, store):
        add_fills(store, [fill(time=at(0)), fill(time=at(1))])
        assert compact.compact_fills(store, at(9)) == [at(0), at(1)]
        assert compact.compact_fills(store, at(9)) == []
        add_fills(store, [fill(time=at(1))])
        assert compact.compact_fills(store, at(9)) == [at(1)]

    def test_ledger_is_compacted_into_one_folder(self, spark, store):
        for hour in (10, 11):
            load.load_new_files(
                landing(spark, [landing_row(f"20250801/{hour}.parquet")]), store
            )
        before = store.read(catalog.LEDGER)
        compact.compact_unpartitioned_tables(store)
        assert len(store.snapshot().folders(catalog.LEDGER)) == 1
        assert_same_rows(store.read(catalog.LEDGER), before)


class TestIngest:
    @pytest.mark.parametrize(
        "stage", [2, 3], ids=["before loading", "before refreshing"]
    )
    def test_rerun_completes_interrupted_ingest(
        self, spark, store, stop_at_commit, stage
    ):
        source = ArchiveTable(table(spark, "archive_files", ARCHIVE))
        stop_at_commit(stage)
        with pytest.raises(Stopped):
            ingest.ingest_archive(source, store)
        result = ingest.ingest_archive(source, store)
        assert "written" not in statuses(result.backfill_report)
        assert statuses(result.load_report)[-1] == "failed"
        profiles_df = store.read(catalog.TRADER_PROFILES).select(
            "user_address", "total_fills"
        )
        assert_same_rows(profiles_df, [("ann", 2), ("bob", 2)])

    def test_ledger_check_raises_on_row_count_mismatch(self, store):
        add_fills(store, [fill()])
        with pytest.raises(RuntimeError, match="1 rows but the ledger records 0"):
            ingest.check_ledger_total(store.snapshot())

    def test_analysis_quarantines_invalid_fills_individually(self, spark, store):
        result = ingest.analyse_archive(
            ArchiveTable(table(spark, "archive_files", ARCHIVE)), store
        )
        expected = [("ann", 100.0, 1.0), ("bob", 100.0, 1.0), ("cy", 50.0, 0.5)]
        assert_same_rows(
            result.profiles.select("user_address", "volume", "trades"), expected
        )
        assert_same_rows(
            result.bad_fills.select("user_address", "px"), [("dee", "n/a")]
        )
        assert result.unreadable_files.count() == 1


class TestPublishing:
    def test_alerts_are_upserted_and_never_deleted(self, spark, store):
        def run_merge(run_id: int, **sizes: str):
            orders = [
                fill(coin=coin, oid=1, dir="Open Short", sz=sz)
                for coin, sz in sizes.items()
            ]
            market = Market(table(spark, "fills", smart_trader_fills("ann") + orders))
            alerts_df = publish.merge_alerts(
                market, table(spark, "wallet_history", []), store, run_id
            )
            return alerts_df.drop("alert_type", "day")

        run_merge(1, GONE="20000", KEPT="30000")
        expected = [("GONE", 2e6, 1, 1), ("KEPT", 2e6, 1, 2), ("NEW", 4e6, 2, 2)]
        assert_same_rows(run_merge(2, KEPT="20000", NEW="40000"), expected)
        assert_same_rows(run_merge(2, KEPT="20000", NEW="40000"), expected)

    def test_new_smart_money_is_written_as_json_lines(self, spark, tmp_path):
        rows = [
            fill(user, time=at(day), closed_pnl=str(90_000 + pnl_swing * (day % 2)))
            for user, pnl_swing in (("steady", 1), ("wild", 50_000))
            for day in range(14)
        ]
        market = Market(table(spark, "fills", rows))
        output_dir = str(tmp_path)
        history_rows = [
            {"user_address": "steady", "time": at(0)},
            {"user_address": "wild", "error": "a\nb"},
        ]
        history_df = table(spark, "wallet_history", history_rows)

        def read_json_lines(folder: str) -> list[dict]:
            text = "".join(path.read_text() for path in Path(folder).glob("part-*"))
            return sorted(
                map(json.loads, text.splitlines()), key=lambda record: record["address"]
            )

        full_result = publish.publish_new_smart_money(
            market, history_df, output_dir, best=None
        )
        steady, volatile = read_json_lines(full_result.folder)
        assert (full_result.checked, full_result.new) == (2, 1)
        assert (steady["is_new"], "error" in steady, volatile["error"]) == (
            True,
            False,
            "a\nb",
        )
        top_result = publish.publish_new_smart_money(
            market, history_df, output_dir, best=1
        )
        assert read_json_lines(top_result.folder) == [steady]
        assert spark.read.json(f"{output_dir}/new_smart_money").count() == 1

    def test_publish_overwrites_larger_output_and_keeps_unrelated_files(
        self, spark, tmp_path
    ):
        (tmp_path / "_notes.txt").write_text("the user's own")
        Draft(spark.range(0, 90, numPartitions=3), str(tmp_path)).publish()
        staged = Draft(spark.range(100, 102, numPartitions=1), str(tmp_path))
        assert spark.read.parquet(str(tmp_path)).count() == 90
        staged.publish()
        assert_same_rows(spark.read.parquet(str(tmp_path)), [(100,), (101,)])
        assert pq.read_table(tmp_path)["id"].to_pylist() == [100, 101]
        assert [path.name for path in tmp_path.glob("_*")] == ["_notes.txt"]


class TestSql:
    @pytest.fixture
    def market(self, spark):
        return Market(table(spark, "fills", edge_case_fills(600)), reuse=True)

    def test_all_views_are_queryable_and_empty_results_keep_columns(
        self, spark, market
    ):
        for name in views.VIEWS:
            result_df = views.run_sql(
                spark, market, f"SELECT * FROM {name.upper()} WHERE false"
            )
            assert result_df.columns and result_df.isEmpty()

    def test_ranked_views_are_sorted_and_parameters_are_bound(self, spark, market):
        net_pnls = sorted(
            row.net_pnl for row in market.profiles.where("trading_days >= 7").collect()
        )
        for view, expected in (
            ("top_traders", net_pnls[::-1]),
            ("worst_traders", net_pnls),
        ):
            result_df = views.run_sql(
                spark, market, f"SELECT net_pnl FROM {view} LIMIT :n", {"n": 3}
            )
            assert [row.net_pnl for row in result_df.collect()] == expected[:3]
