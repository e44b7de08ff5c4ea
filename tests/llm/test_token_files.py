import io
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fillscope.functions.frames import create_local_dataframe
from fillscope.llm import queries
from fillscope.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from fillscope.llm.token_files import read_token_files, write_token_files
from fillscope.llm.vocabularies import BYTE_BPE, read_vocabulary
from tests.llm.rows import EDGE_CASE_ROWS, to_multiset, documents, generate_text

CONTENTS = [b"first frame", b"", b"third " * 1_000]


def expected_concatenation(rows: list[tuple], end_id: int = 0) -> list[tuple]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))
    offset = 0
    expected = []
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return expected


@pytest.fixture
def seekable() -> bytes:
    writer = SeekableWriter(sink := io.BytesIO())
    for content in CONTENTS:
        writer.add(content)
    writer.finish(b"a note")
    return sink.getvalue()


def test_frames_support_random_access_and_standard_zstd_decoding(seekable):
    reader = SeekableReader(io.BytesIO(seekable))
    assert (reader.frame_count, reader.note) == (3, b"a note")
    assert list(reader.frames([0, 2])) == [[(0, CONTENTS[0])], [(2, CONTENTS[2])]]
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        seekable, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(CONTENTS)


def test_detects_corrupt_and_truncated_files(seekable):
    # Corrupt the first frame to trigger a checksum mismatch.
    reader = SeekableReader(io.BytesIO(seekable.replace(b"first", b"frist")))
    with pytest.raises(CorruptFileError, match="checksum"):
        list(reader.frames([0]))
    for truncated in (seekable[:-1], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


def test_sample_corpus_digests_match_reference(spark, data_dir, corpus_sql):
    rows = corpus_sql.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_concatenation(rows)]
    assert to_multiset(queries.token_file_digests(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    rows = EDGE_CASE_ROWS[:-1]
    output_dir = str(tmp_path / "with space")
    write_token_files(documents(spark, reversed(rows)), output_dir, end_id=end_id)
    sorted_rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    assert to_multiset(read_token_files(spark, output_dir)) == to_multiset(
        expected_concatenation(sorted_rows, end_id)
    )


def test_reads_only_requested_frames_and_indexed_files(spark, tmp_path):
    rows = [(n, generate_text(n, 200)) for n in range(80)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, rows), output_dir)
    # Corrupt the first document's frame and simulate an orphan file left by a lost task.
    first_file = min(Path(output_dir, "data").iterdir())
    content = first_file.read_bytes()
    first_file.write_bytes(content[:40] + bytes(8) + content[48:])
    Path(output_dir, "data", "000000000-lost.zst").write_bytes(content[:100])

    doc_ids_df = create_local_dataframe(
        spark, [(1,), (2,), (2,), (77,), (None,), (500,)], "doc_id bigint"
    )
    expected = [row for row in expected_concatenation(rows) if row[0] in (1, 2, 77)]
    assert to_multiset(read_token_files(spark, output_dir, doc_ids_df)) == to_multiset(
        expected
    )
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, output_dir).collect()


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir)


def test_file_and_task_sizes_are_bounded_with_skewed_text_lengths(spark, tmp_path):
    texts = [generate_text(n, 2_000 if 500 <= n < 600 else 2) for n in range(2_000)]
    output_dir = str(tmp_path / "tokens")
    target_bytes = 100_000
    write_token_files(
        documents(spark, enumerate(texts)), output_dir, text_bytes_per_file=target_bytes
    )
    index_pdf = spark.read.parquet(f"{output_dir}/index").toPandas()
    text_sizes = index_pdf.doc_id.map(lambda doc_id: len(texts[doc_id]))
    assert (
        text_sizes.groupby(index_pdf.file).sum().max()
        <= target_bytes + text_sizes.max()
    )
    assert text_sizes.groupby(index_pdf.file.str[:9]).sum().max() <= 3 * target_bytes
    assert to_multiset(read_token_files(spark, output_dir)) == to_multiset(
        expected_concatenation(list(enumerate(texts)))
    )
