"""Tests for the daily archive sync and explorer block ingestion. Corrupt files are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fillscope.jobs import explorer
from fillscope.jobs.sync import sync_archive
from fillscope.queries import archives, jobs
from fillscope.sources.archive import ArchiveFolder, ArchiveTable
from fillscope.sources.landing import LandingFolder
from fillscope.sources.tables import read_table
from fillscope.storage import catalog
from tests.builders import block, event, lz4_frame, packed, write_files, write_folder
from tests.compare import assert_same_rows
from tests.conftest import Stopped

TWO_FILLS = lz4_frame(block(event(), event()).encode())
FIRST_DAY = [date(2025, 8, 1)]


@pytest.fixture
def sync(spark, store, tmp_path):
    """Return a helper that writes new archive files and runs the sync job."""

    def run(contents: dict[str, bytes], dates: list[date] | None = None):
        archive = ArchiveFolder(spark, write_files(tmp_path / "archive", contents))
        landing = LandingFolder(spark, str(tmp_path / "landing"))
        return sync_archive(archive, landing, store, dates).drop("object_key")

    return run


def test_requested_dates_land_at_deterministic_paths_and_load_once(
    sync, store, tmp_path
):
    archive_files = {
        "20250801/8-1.lz4": TWO_FILLS,
        "20250801/10-2.lz4": lz4_frame(block(event(sz="n/a")).encode()),
        "20250801/11-3.lz4": lz4_frame(block().encode()),
        "20250801/12-4.lz4": b"",
        "20250802/0-5.lz4": TWO_FILLS,
    }
    not_landed = [
        ("empty", None, 0, 0, None),
        ("unreadable", None, 0, 0, "not an LZ4 frame"),
    ]
    assert_same_rows(
        sync(archive_files, FIRST_DAY),
        [
            ("loaded", "20250801/08-1.parquet", 2, 2, None),
            ("rejected", "20250801/10-2.parquet", 1, 0, "sz is not an amount"),
            *not_landed,
        ],
    )
    landed_file = pq.ParquetFile(tmp_path / "landing/20250801/08-1.parquet")
    assert landed_file.read()["user"].to_pylist() == ["ann", "ann"]
    assert landed_file.metadata.row_group(0).column(0).compression == "ZSTD"

    rerun_df = sync({"20250801/9-6.lz4": TWO_FILLS}).where(
        "rows_landed + rows_loaded > 0"
    )
    expected_paths = [("20250801/09-6.parquet",), ("20250802/00-5.parquet",)]
    assert_same_rows(rerun_df.select("landing_path"), expected_paths)
    tables = (
        catalog.FILLS,
        catalog.LEDGER,
        catalog.REJECTED_FILES,
        catalog.UNREADABLE_FILES,
    )
    assert [store.read(table).count() for table in tables] == [6, 3, 1, 1]


def test_loads_exactly_once_after_crash_between_landing_and_loading(
    sync, store, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(Stopped):
        sync({"20250801/8.lz4": TWO_FILLS}, FIRST_DAY)
    assert_same_rows(
        sync({}, FIRST_DAY), [("loaded", "20250801/08.parquet", 0, 2, None)]
    )
    assert store.read(catalog.FILLS).count() == 2


def test_groups_small_files_into_fewer_tasks(sync, store, work):
    report_df = sync({f"20250801/10-{n}.lz4": TWO_FILLS for n in range(120)})
    assert work.most_tasks() <= 32
    assert_same_rows(report_df.select("status", "rows_loaded"), [("loaded", 2)] * 120)
    assert store.read(catalog.FILLS).count() == 240


def test_file_over_2gb_does_not_block_other_files(sync, tmp_path):
    write_files(tmp_path / "archive", {"20250801/2.lz4": TWO_FILLS})
    with open(tmp_path / "archive/20250801/2.lz4", "r+b") as sparse_file:
        sparse_file.truncate(2**31 + 1)
    report_df = sync({"20250801/1.lz4": TWO_FILLS}).select("status", "reason")
    assert_same_rows(
        report_df, [("loaded", None), ("unreadable", "data after LZ4 frame")]
    )


def test_explorer_block_counts_are_computed_from_store(spark, tmp_path):
    txs = [
        {"user": "a", "actions": [{}, {}]},
        {"user": "A", "error": {"code": 1}},
        {"error": None},
    ]
    contents = {
        "1.rmp.lz4": packed([{"txs": txs}] * 1_001),
        "2.rmp.lz4": packed([{"txs": txs}] * 1_002)[:-1],
        "15000000.rmp.lz4": packed([]),
    }
    files = [
        {"object_key": key, "content": lz4_frame(data)}
        for key, data in contents.items()
    ]
    assert_same_rows(
        jobs.land_explorer_blocks(spark, write_folder(tmp_path, explorer_files=files)),
        [
            ("1.rmp.lz4", "skipped", 1_001, 3_003, 2_002, 1_001, 2),
            ("2.rmp.lz4", "failed", 0, 0, 0, 0, 0),
            ("15000000.rmp.lz4", "landed", 0, 0, 0, 0, 0),
        ],
    )


def test_landing_resumes_without_reprocessing_landed_files(
    spark, store, tmp_path, stop_at_commit
):
    def land_files(**contents: bytes) -> list[str]:
        root = write_files(
            tmp_path / "chain", {f"{name}.lz4": x for name, x in contents.items()}
        )
        report = explorer.land_explorer_blocks(
            ArchiveFolder(spark, root, files_per_batch=2), store
        )
        return [row.status for row in sorted(report.collect())]

    one_block = lz4_frame(packed([{}]))
    stop_at_commit(2)
    with pytest.raises(Stopped):
        land_files(a=one_block, b=b"broken", c=one_block)
    assert land_files(a=b"broken since") == ["skipped", "failed", "landed"]
    assert store.read(explorer.UNREADABLE_FILES).count() == 1
    assert land_files(b=one_block) == ["skipped", "landed", "skipped"]
    summary_df = archives.explorer_file_summary(spark, store.root).select(
        "readable", "block_count"
    )
    assert_same_rows(summary_df, [(True, 1)] * 3)


def test_store_queries_match_file_queries_without_python_udfs(
    spark, data_dir, store, capsys
):
    files = ArchiveTable(read_table(spark, data_dir, "explorer_files"))
    explorer.land_explorer_blocks(files, store)
    for name in (
        "scan_explorer_blocks",
        "explorer_file_summary",
        "block_action_counts",
    ):
        query = getattr(archives, name)
        assert_same_rows(query(spark, store.root), query(spark, data_dir))
        query(spark, store.root).explain()
        assert "Arrow" not in capsys.readouterr().out
