"""End-to-end CLI tests, from archive ingestion to reporting."""

import pyarrow.parquet as pq
import pytest

from fillscope import Store
from fillscope.cli import main
from fillscope.queries.index import QUERIES
from fillscope.session import changed_settings, shuffle_partitions_for, size_shuffles
from fillscope.streaming.signals import WHALE_ALERTS
from tests.builders import (
    archive_file,
    arrow_table,
    at,
    block,
    event,
    fill,
    landing_row,
    lz4_frame,
    packed,
    smart_trader_fills,
    write_folder,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_cli


def test_lists_all_queries_with_descriptions(run):
    assert all(query.__doc__ for query in QUERIES.values())
    assert len(run("queries").splitlines()) == len(QUERIES)


def test_archive_pipeline_end_to_end(run, tmp_path):
    archive, landing, store = (
        tmp_path / name for name in ("archive", "landing", "store")
    )
    (archive / "20250801").mkdir(parents=True)
    content = archive_file("", block(event(), event("bob", time=at(5))))["content"]
    (archive / "20250801/0.lz4").write_bytes(content)
    # Simulate a truncated download.
    (archive / "20250801/1.lz4").write_bytes(content[:20])

    date_args = ("--dates", "2025-07-30", "2025-08-01")
    assert "Failed: 20250801/1.lz4" in run("backfill", archive, landing, *date_args)
    assert "loaded" in run("load", landing, store)
    assert "unreadable" in run("sync", archive, tmp_path / "plain", store, *date_args)
    assert "20250801" not in run("reconcile", store, landing)
    assert "Set aside 0 fills" in run("analyse", archive, landing)
    assert "Refreshed 2 days" in run("refresh", store)
    assert "Refreshed 1 days" in run("refresh", store, "--between", at(0), at(1))
    assert "Compacted 1 days" in run("compact", store)
    assert "fills/write=" in run("unused", store)
    assert "bob" in run("sql", store, "SELECT user_address FROM trader_profiles")
    run("export", store, tmp_path / "export")
    assert (
        sum(
            path.read_text().count("\tAAA\t") for path in tmp_path.glob("export/part-*")
        )
        == 2
    )


def test_watch_ingests_landing_files_and_tracks_unreadable_files(run, tmp_path):
    (tmp_path / "landing/20250801").mkdir(parents=True)
    landing_table = arrow_table("landing_fills", [landing_row("")]).drop_columns(
        "file_id"
    )
    pq.write_table(landing_table, tmp_path / "landing/20250801/7.parquet")
    assert "pending" in run("reconcile", tmp_path / "store", tmp_path / "landing")
    (tmp_path / "landing/20250801/8.parquet").touch()
    run("watch", tmp_path / "landing", tmp_path / "store")
    assert "20250801/08.parquet|unreadable" in run("retries", tmp_path / "store")
    assert "skipped" in run("load", tmp_path / "landing", tmp_path / "store")


def test_analysis_commands_run_on_adopted_table(run, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    store = tmp_path / "store"
    history_path = f"{data_dir}/wallet_history.parquet"
    run("adopt", data_dir, store)
    assert "trader_profiles" in run("snapshots", store, "--only", "trader_profiles")
    run("snapshots", store, "--rules", '{"smart_min_net_pnl": 1}')
    assert "positive_share" in run("backtest", store, "--horizons", 2, 48)
    assert "RETAIL" in run("behaviour", store)
    assert "FRESH_WALLET" in run("alerts", store, history_path, 1)
    output_dir = tmp_path / "new"
    assert str(output_dir) in run(
        "new-smart-money", store, history_path, output_dir, "--all"
    )
    run("query", "top_coins", data_dir, "--save", tmp_path / "coins")
    assert len(pq.read_table(tmp_path / "coins")) == 20


def test_coverage_and_explore_report_archive_contents(run, tmp_path):
    (tmp_path / "chain/20250801").mkdir(parents=True)
    blocks = packed([{"txs": [{"actions": [{"type": "cancel"}]}]}])
    (tmp_path / "chain/20250801/1.rmp.lz4").write_bytes(lz4_frame(blocks))
    assert "2025-08-01" in run("coverage", tmp_path)
    assert "cancel" in run(
        "explore", tmp_path / "chain", tmp_path / "store", "--view", "actions"
    )


def test_whale_stream_uses_smart_trader_profiles_from_another_store(
    run, spark, tmp_path
):
    whale_fill = fill(oid=1, dir="Open Long", sz="20000")
    run(
        "adopt",
        write_folder(tmp_path / "data", fills=smart_trader_fills("ann")),
        tmp_path / "history",
    )
    (tmp_path / "inbox").mkdir()
    pq.write_table(arrow_table("fills", [whale_fill]), tmp_path / "inbox/1.parquet")
    command = ("stream", tmp_path / "inbox", "whales", tmp_path / "alerts")
    with pytest.raises(SystemExit, match="--profiles"):
        run(*command)
    run(*command, "--profiles", tmp_path / "history")
    assert Store(spark, tmp_path / "alerts").read(WHALE_ALERTS).count() == 1


def test_live_messages_update_trader_profiles(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    messages = [{"message_id": 1, "payload": block(event("newcomer"))}]
    pq.write_table(arrow_table("live_blocks", messages), tmp_path / "inbox/1.parquet")
    run("stream", tmp_path / "inbox", "live-profiles", tmp_path / "store")
    assert "newcomer" in run("query", "classify_traders", tmp_path / "store")


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, tmp_path):
    config_key = "spark.sql.shuffle.partitions"
    assert [shuffle_partitions_for(size, 8) for size in (0, 2**40, 2**50)] == [
        16,
        8192,
        200_000,
    ]
    with changed_settings(spark, {config_key: "3"}):
        size_shuffles(spark, str(tmp_path))
        assert spark.conf.get(config_key) == "3"
        spark.conf.unset(config_key)
        size_shuffles(spark, str(tmp_path))
        assert (
            int(spark.conf.get(config_key)) == 2 * spark.sparkContext.defaultParallelism
        )


def test_query_sizes_shuffle_partitions_from_input_data(run, data_root, monkeypatch):
    captured_paths = []
    monkeypatch.setattr(
        "fillscope.cli.size_shuffles", lambda _, path: captured_paths.append(path)
    )
    run("query", "maker_taker_stats", f"{data_root}/sf0.001")
    assert captured_paths == [f"{data_root}/sf0.001"]


def test_missing_store_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        run("sql", tmp_path / "typo", "SELECT * FROM fills")
