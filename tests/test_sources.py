"""Tests for archive decoding, landing files with schema drift, and TSV export.

The corrupt files and malformed lines used here are synthetic.
"""

import io
import re
import struct
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from fillscope.queries import archives, jobs
from fillscope.schemas import FILL_COLUMNS, LIQUIDATION_KEYS, SOURCE_NAMES
from fillscope.session import changed_settings
from fillscope.sources import explorer, exports, listing, messagepack, parquet_files
from fillscope.sources.archive import DecodedArchive
from fillscope.sources.files import list_files
from fillscope.sources.landing import read_landing
from fillscope.sources.lz4 import open_frame
from tests import by_hand
from tests.builders import (
    archive_file,
    block,
    event,
    fill,
    landing_row,
    lz4_frame,
    packed,
    parquet_file,
    table,
    write_files,
)
from tests.compare import assert_same_rows

VALID_LINE = block(event())
VALID_FRAME = lz4_frame(VALID_LINE.encode())
RECORD = pa.struct({"id": pa.int64(), "tags": pa.list_(pa.string())})
ANY_VALUE = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**63), 2**63 - 1)
    | st.floats()
    | st.text(),
    lambda inner: st.lists(inner)
    | st.dictionaries(st.text() | st.integers(0, 9), inner),
    max_leaves=12,
)


def read_records(data: bytes, schema: pa.StructType) -> list[dict]:
    return pa.array(
        list(messagepack.read_records(io.BytesIO(data), schema)), schema
    ).to_pylist()


class TestArchive:
    def test_corruption_marks_only_affected_file_unreadable(self, spark):
        frames = {
            "empty": b"",
            "plain": VALID_LINE.encode(),
            "cut": VALID_FRAME[:-3],
            "two frames": VALID_FRAME * 2,
            "scrambled": VALID_FRAME[:6] + b"\xff" + VALID_FRAME[7:],
            "latin-1": lz4_frame(b'{"block_time": "\xe9"}'),
        }
        lines = [
            '{"events": [',
            "[]",
            "null",
            "7",
            "{} x",
            "{} {}",
            "{},{}",
            "{'a': 1}",
        ]
        lines += ['{"events": null}', '{"events": {}}', '{"events": [null]}']
        lines += [
            block(bad)
            for bad in (["a"], ["a", {}, 1], [1, {}], ["a", "{}"], ["a", None], "a")
        ]
        files = [
            {"object_key": name, "content": content} for name, content in frames.items()
        ]
        files += [archive_file(line, VALID_LINE, line, VALID_LINE) for line in lines]
        files += [archive_file("good", VALID_LINE)]

        archive = DecodedArchive(table(spark, "archive_files", files))
        report = archive.report().collect()
        assert len(report) == len(files)
        assert [row.object_key for row in report if not row.problem] == [
            "fills/hourly/good"
        ]
        assert sum(row.fill_count for row in report) == archive.fills().count() == 1

    def test_tolerates_blank_lines_extra_fields_and_type_mismatches(self, spark):
        raw_event = [
            "ann",
            {"user": "x", "block_time": "y", "px": "n/a", "route": {"px": "1"}},
        ]
        raw_event[1].update(time="noon", liquidation="none", oid=[])
        unicode_separator_line = block(event(coin="A")).replace('"A"', '"A\u2028\x85"')
        lines = ["", " \t\r", "{}", block(block_number="x")]
        lines += [block(raw_event, raw_event) + "\r", unicode_separator_line]
        files = [archive_file("odd", *lines), archive_file("blank", "")]
        archive = DecodedArchive(table(spark, "archive_files", files))
        assert_same_rows(
            archive.report().select("fill_count", "problem"), [(3, None), (0, None)]
        )
        assert_same_rows(
            archive.fills().select("user", "block_time", "px", "coin"),
            [("ann", "T", "n/a", None)] * 2 + [("ann", "T", "100", "A\u2028\x85")],
        )

    def test_reads_all_batches_of_large_file(self, spark):
        lines = [block(event(cloid="x" * 50_000))] * 200
        files = [
            archive_file("whole", *lines),
            archive_file("broken at the end", *lines, "{"),
        ]
        fills_df = DecodedArchive(table(spark, "archive_files", files)).fills()
        assert_same_rows(
            fills_df.groupBy("object_key").count(), [("fills/hourly/whole", 200)]
        )

    def test_accepts_duplicate_json_keys_and_very_long_strings(self, spark):
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
        long_string = "x" * 21_000_000
        lines = [
            VALID_LINE.replace('"px"', '"px": "1", "other": 1, "other": 2, "px"'),
            VALID_LINE.replace(
                '"events"', f'"deep": {"[" * 2_000}{"]" * 2_000}, "events"'
            ),
            block(event(), note=long_string),
            block(event(cloid=long_string)),
        ]
        files = [archive_file(str(i), line) for i, line in enumerate(lines)]
        fills_df = DecodedArchive(table(spark, "archive_files", files)).fills()
        expected = [("100", None)] * 3 + [("100", len(long_string))]
        assert_same_rows(fills_df.selectExpr("px", "length(cloid)"), expected)

    def test_reads_lz4_frame_with_content_size_and_checksums(self):
        xxhash = pytest.importorskip("xxhash")
        data = b"stored without compression"
        checksum = struct.pack("<I", xxhash.xxh32_intdigest(data))
        header = struct.pack("<BBQ", 0x7C, 0x40, len(data))
        header += bytes([xxhash.xxh32_intdigest(header) >> 8 & 0xFF])
        body = struct.pack("<I", len(data) | 1 << 31) + data + checksum
        frame = VALID_FRAME[:4] + header + body + bytes(4) + checksum
        assert open_frame(io.BytesIO(frame)).read() == data

    def test_sample_archive_matches_reference_decoder(self, spark, data_dir):
        files = by_hand.read_stored_rows(data_dir, "archive_files")
        decoded = {
            row["object_key"]: by_hand.parse_archive_rows(row["content"])
            for row in files
        }
        fields = [field for field in SOURCE_NAMES.values() if field != "liquidation"]
        expected = [
            (
                key,
                *map(row.get, fields),
                *map((row.get("liquidation") or {}).get, LIQUIDATION_KEYS),
            )
            for key, rows in decoded.items()
            for row in rows or ()
        ]
        assert_same_rows(archives.decode_archive_fills(spark, data_dir), expected)
        blocks_df = archives.archive_blocks(spark, data_dir)
        assert blocks_df.selectExpr("sum(fill_count)").first()[0] == len(expected)
        reported = {
            row.object_key
            for row in archives.unreadable_files(spark, data_dir).collect()
        }
        assert reported & set(decoded) == {
            key for key, rows in decoded.items() if rows is None
        }


class TestMessagePack:
    @settings(database=None, deadline=None)
    @given(ANY_VALUE, st.integers(-(2**63), 2**63 - 1), st.lists(st.text()))
    def test_reads_schema_fields_and_skips_unknown_fields(self, extra, record_id, tags):
        data = packed(
            [{"before": extra, "id": record_id, 5: extra, "tags": tags, "after": extra}]
        )
        assert read_records(data, RECORD) == [{"id": record_id, "tags": tags}]

    @pytest.mark.parametrize(
        ("encoded", "value"),
        [
            *[
                ("7f", 127),
                ("e0", -32),
                ("ccff", 255),
                ("cd0100", 256),
                ("ceffffffff", 2**32 - 1),
            ],
            *[
                ("d080", -128),
                ("d1ff00", -256),
                ("d2ffffffff", -1),
                ("cf" + "ff" * 8, None),
            ],
            *[
                (other, None)
                for other in ("c0", "c3", "ca00000000", "a161", "d90161", "da000161")
            ],
            *[(other, None) for other in ("c40100", "c5000100", "c7010500")],
            *[(other, None) for other in ("d40500", "d6" + "05" * 5)],
            *[
                (other, None)
                for other in ("920102", "810102", "dc000101", "de00010102")
            ],
        ],
    )
    def test_decodes_or_skips_every_encoding(self, encoded, value):
        data = packed([{"id": bytes.fromhex(encoded), "tags": ["next"]}])
        assert read_records(data, RECORD) == [{"id": value, "tags": ["next"]}]

    def test_reads_records_across_chunk_boundaries(self, monkeypatch):
        monkeypatch.setattr(messagepack, "READ_BYTES", 7)
        records = [{"id": i, "tags": ["é" * i]} for i in range(40)]
        assert read_records(packed(records), RECORD) == records

    def test_deep_nesting_does_not_exceed_recursion_limit(self):
        data = packed([{"deep": b"\x91" * 50_000 + b"\xc0", "id": 1}])
        assert read_records(data, RECORD) == [{"id": 1, "tags": None}]

    def test_requires_single_complete_array_of_maps(self):
        valid = packed([{"id": 1, "tags": ["text"], "other": 2.5}])
        malformed = [valid[:size] for size in range(len(valid))]
        malformed += [
            valid + b"\x00",
            packed({}),
            packed([{}, 1]),
            packed([{"id": b"\xc1"}]),
        ]
        for data in malformed:
            with pytest.raises(ValueError):
                read_records(data, RECORD)


class TestExplorer:
    def test_treats_missing_fields_as_empty(self, spark):
        actions = [
            {"type": "order", "inner": {"type": "x"}},
            {"type": "Order"},
            {"type": None},
            {},
        ]
        record = {
            "header": {"height": 9, "block_time": "T"},
            "txs": [{"actions": actions}, {}],
        }
        contents = {
            "blocks": packed([record, {"txs": None}]),
            "none": packed([]),
            "cut": b"\x91",
        }
        contents["cut late"] = packed([record] * 2_000)[:-1]
        files = [
            {"object_key": key, "content": lz4_frame(data)}
            for key, data in contents.items()
        ]
        decoded = explorer.decode_explorer_files(table(spark, "explorer_files", files))
        assert_same_rows(
            explorer.explorer_blocks(decoded),
            [("blocks", 1, 9, "T", 2, 4), ("blocks", 2, None, None, 0, 0)],
        )
        assert_same_rows(
            explorer.explorer_file_summary(decoded),
            [
                ("blocks", True, 2, 9, None, "T"),
                ("none", True, 0, None, None, None),
                ("cut", False, None, None, None, None),
                ("cut late", False, None, None, None, None),
            ],
        )
        expected_counts = [("order", 1), ("Order", 1), ("unknown", 2)]
        assert_same_rows(explorer.block_action_counts(decoded), expected_counts)

    def test_sample_files_match_reference_decoder(self, spark, data_dir):
        blocks = []
        file_summaries = []
        action_counts = Counter()
        for key, content in map(
            dict.values, by_hand.read_stored_rows(data_dir, "explorer_files")
        ):
            try:
                decoded = by_hand.unpack_messagepack(by_hand.decompress(content))
            except (ValueError, OSError, struct.error):
                decoded = None
            file_summaries.append(
                (key, decoded is not None, None if decoded is None else len(decoded))
            )
            for position, record in enumerate(decoded or (), start=1):
                txs, header = record.get("txs") or [], record["header"]
                types = [
                    action.get("type")
                    for tx in txs
                    for action in tx.get("actions") or ()
                ]
                blocks.append(
                    (
                        key,
                        position,
                        header["height"],
                        header["block_time"],
                        len(txs),
                        len(types),
                    )
                )
                action_counts.update(
                    "unknown" if name is None else name for name in types
                )
        summary_df = archives.explorer_file_summary(spark, data_dir)
        assert_same_rows(
            summary_df.select("object_key", "readable", "block_count"), file_summaries
        )
        assert_same_rows(archives.scan_explorer_blocks(spark, data_dir), blocks)
        assert_same_rows(
            archives.block_action_counts(spark, data_dir), action_counts.items()
        )


class TestListing:
    def test_parses_date_and_hour_from_object_key(self, spark):
        cases = {
            "fills/hourly/20250801/08-1.lz4": (date(2025, 8, 1), 8),
            "fills/hourly/20250803/0.lz4": (date(2025, 8, 3), 0),
            "fills/hourly/20250801/24-1.lz4": (date(2025, 8, 1), None),
            "fills/hourly/20250229/3-1.lz4": (None, None),
            "market_data/20250801/23/book/A-1.lz4": (date(2025, 8, 1), 23),
            "contexts/20250801-7.csv.lz4": (date(2025, 8, 1), None),
            "commands/2025-08-01T05:00:00Z/5.lz4": (date(2025, 8, 1), None),
            "blocks/0/20250801/1.rmp.lz4": (None, None),
            "alone.lz4": (None, None),
        }
        keys = [
            *cases,
            "fills/hourly/20250801/1.lz4.tmp",
            "fills/hourly/20250801/1.LZ4",
        ]
        objects = table(
            spark,
            "archive_listing",
            [{"object_key": key, "size_bytes": 1} for key in keys],
        )
        df = listing.build_file_manifest(objects).select(
            "object_key", "file_date", "file_hour"
        )
        assert_same_rows(df, [(key, *parts) for key, parts in cases.items()])
        assert (
            listing.build_file_manifest(objects, "fills", date(2025, 8, 1)).count() == 2
        )
        assert_same_rows(
            listing.compute_archive_coverage(
                listing.build_file_manifest(objects, "fills")
            ),
            [("fills", 4, 4, date(2025, 8, 1), date(2025, 8, 3), 2, 1, 39)],
        )

    def test_lists_files_with_keys_relative_to_root(self, spark, tmp_path):
        root = tmp_path / "with space"
        (root / "fills/hourly/20250801").mkdir(parents=True)
        (root / "fills/hourly/20250801/7.lz4").write_bytes(b"abc")
        manifest_df = listing.build_file_manifest(list_files(spark, str(root)))
        key = "fills/hourly/20250801/7.lz4"
        assert_same_rows(
            manifest_df, [(key, "fills", "20250801/7.lz4", date(2025, 8, 1), 7, 3)]
        )

    def test_prunes_directories_outside_requested_dates(self, spark, tmp_path):
        keys = [f"set-{n}/2025080{day}/1.lz4" for n in range(40) for day in (1, 2)]
        root = write_files(
            tmp_path, dict.fromkeys([*keys, "set-0/20250801/.1.lz4"], b"")
        )
        # The symlink loop makes the listing fail if this directory is not pruned.
        (tmp_path / "set-0/20250802/loop").symlink_to("loop")
        files_df = list_files(spark, root, ".lz4", [date(2025, 8, 1)])
        assert_same_rows(files_df, [(key, 0) for key in keys[::2]])


class TestLanding:
    @pytest.fixture
    def tree(self, tmp_path):
        """Write landing files with schemas inferred per file, so unset columns are null-typed."""
        files = {
            "20250801/1.parquet": {
                "liquidation": {"method": "m", "liquidatedUser": None}
            },
            "20250801/2.parquet": {"liquidation": '{"method": "text"}', "twapId": 5},
            "20250802/3.parquet": {"venueFee": "0.1"},
        }
        for name, overrides in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            rows = pa.Table.from_pylist(
                [{**landing_row(name), **overrides}]
            ).drop_columns("file_id")
            pq.write_table(rows, tmp_path / name)
        pq.write_table(
            rows.drop_columns(["liquidation", "twapId"]),
            tmp_path / "20250802/4.parquet",
        )
        return tmp_path

    def test_normalizes_schema_drift(self, spark, tree):
        landing_df = read_landing(spark, str(tree))
        assert landing_df.dtypes == [("file_id", "string"), *FILL_COLUMNS.items()]
        assert_same_rows(
            landing_df.select("file_id", "user_address", "twap_id", "liquidation"),
            [
                (
                    "20250801/1.parquet",
                    "ann",
                    None,
                    '{"liquidatedUser":null,"markPx":null,"method":"m"}',
                ),
                ("20250801/2.parquet", "ann", 5, '{"method": "text"}'),
                ("20250802/3.parquet", "ann", None, None),
                ("20250802/4.parquet", "ann", None, None),
            ],
        )

    def test_reads_single_file_single_date_and_dates_without_files(self, spark, tree):
        (tree / "20250803").mkdir()
        assert read_landing(spark, str(tree / "20250801/2.parquet")).count() == 1
        assert read_landing(spark, str(tree), date(2025, 8, 2)).count() == 2
        for day in (3, 4):
            empty_df = read_landing(spark, str(tree), date(2025, 8, day))
            assert (empty_df.count(), len(empty_df.columns)) == (0, 22)

    def test_raises_on_corrupt_file(self, spark, tree):
        (tree / "20250802/5.parquet").write_bytes(b"not Parquet")
        with pytest.raises(SparkRuntimeException, match="20250802/5.parquet"):
            read_landing(spark, str(tree)).count()

    @pytest.mark.parametrize("px", ["100", 100], ids=["scanned", "converted"])
    def test_splits_large_file_row_groups_across_tasks(
        self, spark, tmp_path, monkeypatch, px
    ):
        rows = [landing_row("", tid=tid, px=px) for tid in range(200)]
        content = parquet_file(*rows, row_group_size=10)
        monkeypatch.setattr(parquet_files, "BYTES_PER_TASK", len(content) // 5)
        with changed_settings(
            spark, {"spark.sql.files.maxPartitionBytes": len(content) // 20}
        ):
            df = read_landing(
                spark, write_files(tmp_path, {"20250801/1.parquet": content})
            )
            partitions = dict(df.selectExpr("tid", "spark_partition_id()").collect())
        assert (df.count(), len(partitions)) == (200, 200) and len(
            set(partitions.values())
        ) >= 5


class TestExport:
    @staticmethod
    def parse(line: str) -> tuple:
        def parse_field(text: str, dtype: str) -> object:
            if text == "\\N":
                return None
            if dtype == "string":
                escapes = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}
                return re.sub(r"\\(.)", lambda match: escapes[match[1]], text)
            return int(text) if dtype == "bigint" else {"t": True, "f": False}[text]

        return tuple(
            parse_field(*pair)
            for pair in zip(line.split("\t"), FILL_COLUMNS.values(), strict=True)
        )

    def test_special_characters_round_trip_and_every_file_has_header(
        self, spark, tmp_path
    ):
        texts = [
            "",
            " ",
            " padded ",
            "\\N",
            "a\tb\nc\r\\",
            '"{""a"":1}"',
            '"',
            "\0x",
            "#",
            "é\u2028",
        ]
        rows = [
            fill(cloid=text, liquidation=text, crossed=len(text) > 1, oid=-5)
            for text in texts
        ]
        rows += [fill(), fill()]
        out_dir = tmp_path / "export"
        exports.write_fills_tsv(
            table(spark, "fills", rows).repartition(3), str(out_dir)
        )
        files = [
            path.read_bytes().decode().split("\n") for path in out_dir.glob("part-*")
        ]
        assert [lines[0] for lines in files] == [exports.HEADER] * 3
        lines = [line for lines in files for line in lines[1:-1]]
        assert_same_rows(map(self.parse, lines), [tuple(row.values()) for row in rows])
        assert_same_rows(
            exports.read_tsv_lines(spark, str(out_dir)), [(line,) for line in lines]
        )

    def test_sample_table_round_trips(self, spark, data_dir):
        lines = jobs.export_fills_tsv(spark, data_dir).collect()
        rows = by_hand.read_stored_rows(data_dir, "fills")
        assert_same_rows(
            (self.parse(row.line) for row in lines), (tuple(r.values()) for r in rows)
        )
