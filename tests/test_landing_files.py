"""Tests for batch and streaming loads of landing files with schema drift, failures and repairs.

All file corruption and outages are simulated.
"""

import queue
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fillscope.functions.frames import create_local_dataframe
from fillscope.jobs import load
from fillscope.paths import FolderHandle
from fillscope.sources import parquet_files
from fillscope.sources.deliveries import FAILURE_CATEGORY
from fillscope.sources.landing import SMALL_FILE_BYTES, LandingFolder, read_landing
from fillscope.storage import catalog
from fillscope.streaming.ingest import start_file_ingest
from fillscope.streaming.retries import RETRY_QUEUE, Backoff, Progress
from fillscope.streaming.sweep import ListingScope, SweepSchedule
from tests.builders import landing_row, parquet_file, table, write_files
from tests.compare import assert_same_rows, collect_rows

VALID_FILE = parquet_file(landing_row(""))
INVALID_FILE = parquet_file(landing_row(""), landing_row("", sz="n/a"))
NOT_UTF8 = pa.array([b"\xff"]).view(pa.string())


def make_parquet_file(**columns: pa.Array) -> bytes:
    """Return Parquet bytes for one valid row with the given columns added or replaced."""
    base = pq.read_table(pa.BufferReader(VALID_FILE))
    modified = pa.table({**dict(zip(base.column_names, base.columns)), **columns})
    pq.write_table(modified, buffer := pa.BufferOutputStream())
    return buffer.getvalue().to_pybytes()


@pytest.fixture
def put(spark, tmp_path):
    """Return a function that writes landing files in place, generating file IDs for a list."""
    root = tmp_path / "landing [1]+"
    root.mkdir()

    def write(contents: dict[str, bytes] | list[bytes]) -> LandingFolder:
        if isinstance(contents, list):
            contents = {
                f"20250801/10-{n:03d}.parquet": data for n, data in enumerate(contents)
            }
        return LandingFolder(spark, write_files(root, contents))

    write.root = root
    return write


@pytest.fixture
def converted(monkeypatch) -> list[str]:
    """Record the object keys of files read by the Python fallback reader."""
    keys = []
    original_convert = parquet_files.ParquetFiles.convert

    def spy_convert(files, footers):
        keys.extend(footer.object_key for footer in footers)
        return original_convert(files, footers)

    monkeypatch.setattr(parquet_files.ParquetFiles, "convert", spy_convert)
    return keys


@pytest.fixture
def one_pass(put, store):
    def run(contents: dict[str, bytes], **options) -> Progress:
        progress_log = []
        options.update(refresh=False, after_pass=progress_log.append)
        start_file_ingest(put(contents), store, **options).awaitTermination()
        return progress_log[-1]

    return run


class TestReading:
    DRIFTED = [
        VALID_FILE,
        make_parquet_file(
            liquidation=pa.array(['{"method": "text"}']), oid=pa.array([7], pa.int32())
        ),
        make_parquet_file(
            liquidation=pa.array([{"method": "m", "markPx": None, "extra": 1}])
        ),
        make_parquet_file(
            coin=pa.array(["BBB"]).dictionary_encode(),
            px=pa.array(["2"], "large_string"),
        ),
        make_parquet_file(venueFee=NOT_UTF8, more=pa.array([[1.5]])),
    ]

    def test_compatible_files_skip_python_fallback(self, put, store, converted):
        report = load.load_new_files(
            put([*self.DRIFTED, INVALID_FILE, VALID_FILE[:-9], b""]), store
        )
        assert [row.status for row in sorted(report.collect())] == ["loaded"] * 5 + [
            "failed"
        ] * 3
        assert store.read(catalog.FILLS).count() == 5 and not converted

    def test_fallback_reader_matches_native_scan(
        self, spark, put, converted, monkeypatch
    ):
        put(self.DRIFTED)
        native_df = read_landing(spark, str(put.root))
        plan = native_df._jdf.queryExecution().executedPlan().toString()
        assert "Batched: true" in plan and not any(
            token in plan for token in ("Arrow", "venueFee")
        )
        monkeypatch.setattr(parquet_files, "MAX_LAYOUTS", 0)
        assert_same_rows(read_landing(spark, str(put.root)), native_df)
        assert len(converted) == len(self.DRIFTED)

    def test_only_incompatible_or_corrupt_files_use_fallback(
        self, put, store, converted
    ):
        failure_by_file = {
            make_parquet_file(px=pa.array([2.5]), venueFee=NOT_UTF8): None,
            make_parquet_file(
                COIN=pa.array(["other"]), liquidation=pa.array([{"extra": 1}])
            ): None,
            make_parquet_file(time=pa.array(["noon"])): "unreadable",
            make_parquet_file(cloid=NOT_UTF8): "unreadable",
            VALID_FILE[:4] + bytes(60) + VALID_FILE[64:]: "unreadable",
            VALID_FILE: None,
        }
        report = load.load_new_files(put(list(failure_by_file)), store).orderBy(
            "file_id"
        )
        assert collect_rows(report.selectExpr(FAILURE_CATEGORY)) == list(
            zip(failure_by_file.values())
        )
        assert len(converted) == len(failure_by_file) - 1
        assert_same_rows(
            store.read(catalog.FILLS).selectExpr("coin", "px", "liquidation IS NULL"),
            [("AAA", "2.5", True), ("AAA", "100", False), ("AAA", "100", True)],
        )

    def test_corruption_at_any_offset_does_not_block_other_files(self, put, store):
        rng = random.Random(0)
        rows = [landing_row("", f"w{n % 5}", tid=n) for n in range(300)]
        intact = parquet_file(*rows, compression="none")
        column = pq.read_metadata(pa.BufferReader(intact)).row_group(0).column(1)
        # Dictionary indices are stored near the end of the column chunk.
        offsets = [column.dictionary_page_offset + column.total_compressed_size - 9]
        offsets += rng.sample(range(len(intact)), 30)
        corrupted = [
            intact[:offset] + b"\xff" + intact[offset + 1 :] for offset in offsets
        ]
        report = sorted(load.load_new_files(put([intact, *corrupted]), store).collect())
        assert [row.rows_loaded for row in report[:2]] == [300, 0] and len(report) == 32
        assert store.read(catalog.FILLS).count() == sum(
            row.rows_loaded for row in report
        )

    def test_small_files_are_scanned_once_and_large_files_rescanned(
        self, put, store, monkeypatch
    ):
        def spy_scan(files, footers, **options):
            footers = list(footers)
            scanned_sizes.extend(footer.size_bytes for footer in footers)
            return original_scan(files, footers, **options)

        scanned_sizes = []
        original_scan = parquet_files.ParquetFiles.scan
        monkeypatch.setattr(parquet_files.ParquetFiles, "scan", spy_scan)
        long_text = random.Random(0).randbytes(SMALL_FILE_BYTES).hex()
        large_file = parquet_file(landing_row("", tid=21, cloid=long_text))
        small_files = [parquet_file(landing_row("", tid=n)) for n in range(20)]
        small_files += [make_parquet_file(px=pa.array([2.5]), tid=pa.array([20]))]
        small_files += [
            INVALID_FILE,
            make_parquet_file(cloid=NOT_UTF8),
            VALID_FILE[:4] + bytes(60) + VALID_FILE[64:],
        ]
        load.load_new_files(put([*small_files, large_file]), store)
        assert sorted(scanned_sizes) == sorted(
            map(len, [*small_files, large_file, large_file])
        )
        assert_same_rows(store.read(catalog.FILLS).select("tid"), zip(range(22)))
        assert store.read(catalog.REJECTED_FILES).count() == 3

    def test_file_modified_after_validation_is_not_committed(
        self, put, store, monkeypatch
    ):
        def rewrite_and_append(*args) -> None:
            put([parquet_file(landing_row("", sz="x"))])
            original_append(*args)

        original_append = load.append_fills
        landing = put([VALID_FILE])
        monkeypatch.setattr(load, "append_fills", rewrite_and_append)
        with pytest.raises(load.FileChangedError):
            load.load_new_files(landing, store)
        assert store.snapshot().version == 0


def test_task_and_create_dir_counts_are_bounded_for_many_files(
    spark, put, one_pass, store, work, tmp_path, monkeypatch
):
    class SpyFileSystem:
        def __init__(self, handle: FolderHandle):
            self._files = original_open(handle)

        def __getattr__(self, name: str):
            return getattr(self._files, name)

        def create_dir(self, folder: str) -> None:
            with request_log.open("a") as log_file:
                log_file.write(f"{folder}\n")
            self._files.create_dir(folder)

    request_log = tmp_path / "requests"
    original_open = FolderHandle.open
    rows = [landing_row(f"20250801/10-{n % 120}.parquet", tid=n) for n in range(240)]
    with monkeypatch.context() as patch:
        patch.setattr(FolderHandle, "open", lambda handle: SpyFileSystem(handle))
        put({}).write(table(spark, "landing_fills", rows))
    assert one_pass({}) == (120, 0)
    assert len(request_log.read_text().split()) <= work.most_tasks() <= 32
    assert_same_rows(store.read(catalog.FILLS).select("tid"), zip(range(240)))


class TestRetries:
    def test_single_zero_byte_file_is_reported_for_any_date(self, one_pass, store):
        assert one_pass(
            {"20250801/1.parquet": VALID_FILE, "20250720/1.parquet": b""}
        ) == (1, 1)
        assert one_pass({"19990101/1.parquet": b""}) == (0, 2)
        assert_same_rows(
            store.read(RETRY_QUEUE).select("file_id", "failure", "attempts"),
            [
                ("20250720/01.parquet", "unreadable", 2),
                ("19990101/01.parquet", "unreadable", 1),
            ],
        )
        assert store.read(catalog.REJECTED_FILES).count() == 2

    def test_running_stream_loads_repaired_files_without_new_arrivals(self, put, store):
        progress_queue = queue.Queue()
        landing = put([VALID_FILE, VALID_FILE[:50], INVALID_FILE])
        query = start_file_ingest(
            landing, store, "1 second", False, after_pass=progress_queue.put
        )
        try:
            assert progress_queue.get(timeout=120) == (1, 2)
            put([INVALID_FILE, VALID_FILE, VALID_FILE])
            while progress_queue.get(timeout=120).waiting:
                pass
        finally:
            query.stop()
        assert (
            store.read(catalog.FILLS).count() == store.read(catalog.LEDGER).count() == 3
        )
        assert store.read(RETRY_QUEUE).isEmpty()

    def test_task_count_is_bounded_for_many_repaired_files(self, one_pass, store, work):
        file_ids = [f"20250801/10-{n}.parquet" for n in range(120)]
        assert one_pass(dict.fromkeys(file_ids, VALID_FILE[:50])) == (0, 120)
        assert one_pass(dict.fromkeys(file_ids[1:], VALID_FILE)) == (119, 1)
        assert work.most_tasks() <= 32
        assert (
            store.read(catalog.FILLS).count()
            == store.read(catalog.LEDGER).count()
            == 119
        )

    def test_outage_delays_load_without_data_loss(self, one_pass, store, outages):
        short_outage_file = "20250801/10.parquet"
        long_outage_file = "20250801/11.parquet"
        outages.fail(short_outage_file, reads=1)
        outages.fail(long_outage_file, reads=5)
        assert one_pass(
            {short_outage_file: VALID_FILE, long_outage_file: VALID_FILE}
        ) == (1, 1)
        assert store.read(RETRY_QUEUE).first()[:2] == (long_outage_file, "unavailable")
        assert one_pass({}) == (1, 0)
        assert outages.left(short_outage_file) == outages.left(long_outage_file) == 0
        assert store.read(catalog.FILLS).count() == 2

    def test_invalid_file_stays_queued_until_modified_or_deleted(
        self, one_pass, put, store
    ):
        backoff = Backoff(prompt_attempts=1)
        file_ids = ["20250801/10.parquet", "20250801/11.parquet"]
        assert one_pass(dict.fromkeys(file_ids, INVALID_FILE), backoff=backoff) == (
            0,
            2,
        )
        version = store.snapshot().version
        assert (one_pass({}, backoff=backoff), store.snapshot().version) == (
            (0, 2),
            version,
        )
        Path(put.root, file_ids[0]).unlink()
        assert one_pass({file_ids[1]: VALID_FILE}, backoff=backoff) == (1, 0)

    def test_backoff_delay_doubles_up_to_maximum(self, spark):
        next_attempt = Backoff().next_attempt("id")
        delays_df = spark.range(1, 5_000).selectExpr(
            f"unix_seconds({next_attempt}) - unix_seconds(now())"
        )
        expected = [0, 0, 60, 120, 240, 480, 960, 1_920] + [3_600] * 4_991
        assert [delay for (delay,) in delays_df.collect()] == expected

    def test_crash_before_retry_queue_commit_loses_no_data(
        self, one_pass, store, stop_at_commit
    ):
        stop_at_commit(2)
        with pytest.raises(Exception, match="Stopped"):
            one_pass({"20250801/10.parquet": VALID_FILE, "20250801/11.parquet": b""})
        assert one_pass({"20250801/11.parquet": VALID_FILE}) == (0, 0)
        assert (
            store.read(catalog.FILLS).count() == store.read(catalog.LEDGER).count() == 2
        )


class TestSweep:
    TODAY = date(2025, 8, 1)
    YEAR = [f"{date(2025, 8, 1) - timedelta(days):%Y%m%d}" for days in range(365)]

    def test_lists_old_dates_once_per_sweep_and_other_folders_every_pass(self, spark):
        def make_files_df(*folders: str):
            file_ids = [(f"{name}/1.parquet",) for name in folders]
            return create_local_dataframe(spark, file_ids, "file_id string")

        always_listed = {*self.YEAR[:3], "20250101", "20991231", "undated"}
        folders, listed = sorted({*self.YEAR, *always_listed}), []
        for pass_number in range(1, 9):
            scope = SweepSchedule(passes=8).scope(
                pass_number, self.TODAY, make_files_df("20250101", "undated")
            )
            in_scope = [name for name in folders if not scope.skips(name)]
            assert_same_rows(
                scope.of(make_files_df(*folders)), make_files_df(*in_scope)
            )
            assert len(in_scope) < len(folders) / 5
            listed += in_scope
        assert all(
            listed.count(name) == (8 if name in always_listed else 1)
            for name in folders
        )
        assert (
            SweepSchedule(passes=8).scope(0, self.TODAY, make_files_df())
            == ListingScope()
        )

    def test_skipped_folder_is_not_listed(self, spark, put):
        landing = put(
            {"20250801/1.parquet": VALID_FILE, "20250720/1.parquet": VALID_FILE}
        )
        listing_df = landing.listings(
            spark.range(1, numPartitions=1), "20250720".__eq__
        )
        assert_same_rows(listing_df.select("file_id"), [("20250801/1.parquet",)])

    def test_late_files_load_once_within_sweep_and_repaired_files_on_next_pass(
        self, put, store
    ):
        sweep = SweepSchedule(passes=2)
        progress_queue = queue.Queue()
        progress_log = []
        old_dates = ["20250701", "20250704"]
        assert {ListingScope(0, 2, "9").skips(name) for name in old_dates} == {
            True,
            False,
        }

        def after_pass(progress: Progress) -> None:
            if not progress_log:
                put(
                    {
                        **{f"{name}/2.parquet": VALID_FILE for name in old_dates},
                        **dict.fromkeys(corrupt_ids, VALID_FILE),
                    }
                )
            progress_log.append(progress)
            progress_queue.put(progress)

        corrupt_ids = ["20250601/1.parquet", "20250604/1.parquet"]
        landing = put(
            {
                **{f"{name}/1.parquet": VALID_FILE for name in old_dates},
                **dict.fromkeys(corrupt_ids, b""),
            }
        )
        options = {"refresh": False, "after_pass": after_pass, "sweep": sweep}
        query = start_file_ingest(landing, store, "0 seconds", **options)
        try:
            assert [progress_queue.get(timeout=120) for _ in range(4)] == [
                (2, 2),
                (3, 0),
                (1, 0),
                (0, 0),
            ]
        finally:
            query.stop()
        assert (
            store.read(catalog.FILLS).count() == store.read(catalog.LEDGER).count() == 6
        )
