"""Test jobs on sample tables against Python (ingestion) and SQL (analytics) references."""

from collections import Counter

import pytest

from fillscope import Market
from fillscope.jobs.report import write_analysis_report
from fillscope.queries import jobs, streams
from fillscope.queries.plain_sql import build_statement
from fillscope.storage.published import Draft
from tests import by_hand
from tests.builders import arrow_table
from tests.compare import assert_matches_sql, assert_same_rows, open_duckdb


def run_reference_sql(query_name: str, fills: list[dict], data_dir: str | None = None):
    """Run the named reference SQL query on the given fills in DuckDB."""
    return open_duckdb(data_dir, fills=arrow_table("fills", fills)).sql(
        build_statement(query_name)
    )


@pytest.fixture(scope="module")
def archive(data_dir) -> list[tuple[dict, list[dict] | None]]:
    """Pair each archive file with its normalized fills, or None if it is unreadable."""
    files = by_hand.read_stored_rows(data_dir, "archive_files")
    decoded = ((file, by_hand.parse_archive_rows(file["content"])) for file in files)
    return [
        (file, rows and list(map(by_hand.conformed, rows))) for file, rows in decoded
    ]


def test_backfill_archive(spark, data_dir, archive):
    def get_expected_result(file: dict, fills: list | None) -> tuple:
        hour = int(file["object_key"].rpartition("/")[2].partition("-")[0])
        if not fills:
            return "failed" if fills is None else "empty", len(file["content"]), 0
        if hour < 12:
            return "skipped", 0, len(fills)
        return "written", len(file["content"]), len(fills)

    expected = [
        (file["object_key"], *get_expected_result(file, fills))
        for file, fills in archive
    ]
    assert_same_rows(jobs.backfill_archive(spark, data_dir), expected)


def test_archive_to_profiles(spark, data_dir, archive):
    loaded_fills = [
        row
        for _, fills in archive
        if fills and all(map(by_hand.is_valid, fills))
        for row in fills
    ]
    actual_df = jobs.archive_to_profiles(spark, data_dir)
    assert_same_rows(
        actual_df,
        run_reference_sql("undated_trader_profiles", loaded_fills)
        .select(*actual_df.columns)
        .fetchall(),
    )


def test_archive_trader_analysis(spark, data_dir, archive):
    cleaned_fills = [
        {
            **row,
            **{
                column: "0"
                for column in ("closed_pnl", "fee")
                if not by_hand.is_amount(row[column])
            },
        }
        for _, fills in archive
        for row in fills or ()
        if by_hand.is_amount(row["px"]) and by_hand.is_amount(row["sz"])
    ]
    expected = run_reference_sql("fill_level_profile", cleaned_fills).fetchall()
    assert_same_rows(jobs.archive_trader_analysis(spark, data_dir), expected)


def test_merge_alerts(spark, data_dir):
    fills = by_hand.read_stored_rows(data_dir, "fills")
    loaded_file_ids = {
        by_hand.padded(row["file_id"])
        for row in by_hand.read_stored_rows(data_dir, "load_progress")
    }
    files = by_hand.accepted_files(by_hand.read_stored_rows(data_dir, "landing_fills"))
    new_fills = [
        row
        for file_id, rows in files.items()
        if file_id not in loaded_file_ids
        for row in rows
    ]
    expected = {}
    for run, rows in enumerate((fills, fills + new_fills), start=1):
        for *key, notional in run_reference_sql(
            "daily_alerts", rows, data_dir
        ).fetchall():
            expected[*key,] = (*key, notional, 1 if (*key,) in expected else run, run)
    assert_same_rows(jobs.merge_alerts(spark, data_dir), expected.values())


def test_analysis_report_outputs_match_reference_sql(spark, data_dir, tmp_path):
    Draft(spark.range(0, 9, numPartitions=3), f"{tmp_path}/top_coins").publish()
    manifest_df = write_analysis_report(
        Market.in_folder(spark, data_dir, reuse=True), str(tmp_path)
    )
    row_counts = dict(manifest_df.collect())
    connection = open_duckdb(data_dir)
    assert len(row_counts) == 35
    for name, row_count in row_counts.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), name, connection)
        assert row_count == len(connection.sql(build_statement(name)))


def test_stream_ingest_files(spark, data_dir):
    files = by_hand.accepted_files(by_hand.read_stored_rows(data_dir, "landing_fills"))
    loaded_fills = [row for rows in files.values() for row in rows]
    trader_types = dict(
        run_reference_sql("classify_traders", loaded_fills)
        .select("user_address", "trader_type")
        .fetchall()
    )
    actual_df = streams.stream_ingest_files(spark, data_dir)
    daily_rows = (
        run_reference_sql("trader_daily", loaded_fills)
        .select(*actual_df.columns[:-1])
        .fetchall()
    )
    assert_same_rows(actual_df, [(*row, trader_types[row[1]]) for row in daily_rows])


def test_stream_live_blocks(spark, data_dir):
    payloads = {
        row["payload"] for row in by_hand.read_stored_rows(data_dir, "live_blocks")
    }
    fills = [
        by_hand.conformed(row)
        for payload in payloads
        for row in by_hand.block_rows(payload) or ()
    ]
    hourly_stats = run_reference_sql(
        "typed_fills", list(filter(by_hand.is_valid, fills))
    ).aggregate(
        "coin, hour, count(*), count(DISTINCT user_address), sum(notional)::DOUBLE"
    )
    assert_same_rows(
        streams.stream_live_blocks(spark, data_dir), hourly_stats.fetchall()
    )


def test_stream_live_profiles(spark, data_dir):
    payloads = {
        row["payload"] for row in by_hand.read_stored_rows(data_dir, "live_blocks")
    }
    fills = (
        by_hand.conformed(row)
        for payload in payloads
        for row in by_hand.block_rows(payload) or ()
    )
    existing_fills = by_hand.read_stored_rows(data_dir, "fills")
    new_fills = list(filter(by_hand.is_valid, fills))
    previous_types = dict(
        run_reference_sql("classify_traders", existing_fills)
        .select("user_address", "trader_type")
        .fetchall()
    )
    new_fill_counts = Counter(row["user_address"] for row in new_fills)
    actual_df = streams.stream_live_profiles(spark, data_dir)
    updated_profiles = (
        run_reference_sql("undated_trader_profiles", existing_fills + new_fills)
        .select(*actual_df.columns[:-2])
        .fetchall()
    )
    assert_same_rows(
        actual_df,
        [
            (*row, previous_types.get(row[0]), new_fill_counts[row[0]])
            for row in updated_profiles
        ],
    )
