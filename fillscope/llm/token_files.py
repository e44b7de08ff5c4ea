"""Store a corpus as compressed token ids with random access to individual documents.

A token directory contains:

- ``data/*.zst``: seekable Zstandard files with one frame of little-endian token ids per document.
  Each file's metadata records the token dtype and the document id of each frame.
- ``index``: Parquet index mapping each document to its file and frame.
- ``files``: Parquet manifest of data files and their global token offsets, written last. Each task
  attempt uses unique file names, so orphaned files from a lost executor are never listed.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.frames import arrow_schema
from fillscope.functions.notionals import Notional
from fillscope.llm.batches import MAX_BATCH_BYTES, TEXT_OR_EMPTY, split_batches_by_size
from fillscope.llm.seekable import SeekableReader, SeekableWriter
from fillscope.llm.vocabularies import BYTE_BPE, read_vocabulary
from fillscope.llm.word_encoder import WordEncoder
from fillscope.paths import Location
from fillscope.plans.ordering import with_running_total
from fillscope.session import changed_settings

INDEX_SCHEMA = "doc_id bigint, file string, frame int, n_tokens bigint"
FILES_SCHEMA = "file string, start bigint, n_tokens bigint"
TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
WRITE_BUFFER_BYTES = 1024 * 1024
# Per-document overhead added to the text size when estimating bytes.
ROW_BYTES = 64
# A write task already holds its sorted texts in memory, so send them to Python in small batches.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES * 9 // 10)
}

_TOKEN_COUNT = Notional("0", "n_tokens")


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer: str = BYTE_BPE,
    end_id: int = 0,
    text_bytes_per_file: int = 64 * 1024 * 1024,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``token_dir`` must not exist yet and must be on a file system that all executors can access
    through PyArrow. No file exceeds ``text_bytes_per_file`` by more than one document.

    A null or empty text encodes to just ``end_id``, and texts are never truncated. Duplicate rows
    are preserved, null ids sort first, and ties are broken by text hash. Empty input produces a
    directory with no documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    if Location(spark, token_dir).exists():
        raise FileExistsError(token_dir)
    tokenizer_json = read_vocabulary(tokenizer)
    data_dir = Location(spark, f"{token_dir}/data")
    data_dir.create()
    tree = data_dir.tree()
    schema = arrow_schema(INDEX_SCHEMA)

    def write_files(
        input_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        fs = tree.open()
        id_type = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        end_bytes = np.array(end_id, id_type).tobytes()
        for file_index, batches in groupby(
            _split_batches_by_file(input_batches, text_bytes_per_file), itemgetter(0)
        ):
            file_name = f"{TaskContext.get().partitionId():09d}-{file_index:09d}-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(file_name, None, WRITE_BUFFER_BYTES) as sink:
                writer, doc_ids = SeekableWriter(sink), []
                for _, batch in batches:
                    encoded = encoder.encode(batch["text"])
                    frames = [
                        writer.add(ids.astype(id_type).tobytes() + end_bytes)
                        for ids in encoded
                    ]
                    token_counts, file_names = [len(ids) + 1 for ids in encoded], [
                        file_name
                    ] * len(encoded)
                    doc_ids += batch["doc_id"].to_pylist()
                    yield pa.record_batch(
                        [batch["doc_id"], file_names, frames, token_counts], schema
                    )
                writer.finish(
                    json.dumps({"id_type": id_type, "doc_ids": doc_ids}).encode()
                )

    sorted_docs = _range_partition_by_bytes(docs, text_bytes_per_file)
    with changed_settings(spark, SMALL_BATCH_SETTINGS):
        sorted_docs.mapInArrow(write_files, INDEX_SCHEMA).write.parquet(
            f"{token_dir}/index"
        )
    tokens_per_file = (
        _read_index(spark, token_dir)
        .groupBy("file")
        .agg(*aliased_columns(n_tokens="sum(n_tokens)"))
    )
    totals = with_running_total(
        tokens_per_file.selectExpr("*", "0 AS corpus"), ["corpus"], "file", _TOKEN_COUNT
    )
    start_offset = aliased_columns(start="bigint(running_total.rest) - n_tokens")
    totals.select("file", *start_offset, "n_tokens").write.parquet(f"{token_dir}/files")


def read_token_files(
    spark: SparkSession, token_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read the documents whose ``doc_id`` is in ``doc_ids``, or all documents by default.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``. Only the
    requested frames are decompressed. Null, duplicate or unknown ids in ``doc_ids`` add no rows.
    A frame checksum mismatch fails the read.
    """
    tree = Location(spark, f"{token_dir}/data").tree()
    schema = arrow_schema(TOKENS_SCHEMA)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = tree.open()
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(request["file"]) as source:
                reader = SeekableReader(source)
                frames = request.get("frames", range(reader.frame_count))
                for rows in _read_documents(reader, frames, request["start"]):
                    yield pa.record_batch(list(zip(*rows)), schema)

    requests = spark.read.schema(FILES_SCHEMA).parquet(f"{token_dir}/files")
    if doc_ids is not None:
        index_entries = _read_index(spark, token_dir).join(
            doc_ids.select("doc_id").distinct(), "doc_id"
        )
        frames = index_entries.groupBy("file").agg(
            *aliased_columns(frames="sort_array(collect_list(frame))")
        )
        requests = requests.join(frames, "file")
    return requests.repartition(max(requests.count(), 1)).mapInArrow(
        read_files, TOKENS_SCHEMA
    )


def _range_partition_by_bytes(docs: DataFrame, bytes_per_partition: int) -> DataFrame:
    """Range-partition and sort documents by id, balancing the partitions by byte size.

    Spark balances ranges by row count, so each document is weighted with one null-text padding row
    per multiple of the mean document size. The padding rows remain in the result.
    """
    texts = docs.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT_OR_EMPTY))
    size_expr = f"(octet_length(text) + {ROW_BYTES})"
    total_bytes, mean_bytes = texts.selectExpr(
        f"coalesce(sum({size_expr}), 0)", f"ceil(avg({size_expr}))"
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / bytes_per_partition))
    padded_expr = f"concat(array(text), array_repeat(string(NULL), int({size_expr} DIV {mean_bytes or 1})))"
    return (
        texts.selectExpr("*", "xxhash64(text) AS tie")
        .selectExpr("doc_id", "tie", f"explode({padded_expr}) AS text")
        .repartitionByRange(num_partitions, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], bytes_per_file: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Drop padding rows and yield ``(file_index, batch)`` pairs by each document's start offset."""
    byte_offset = 0
    for input_batch in split_batches_by_size(batches):
        batch = input_batch.filter(input_batch["text"].is_valid())
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        file_indices = (byte_offset + np.cumsum(sizes) - sizes) // bytes_per_file
        byte_offset += sizes.sum()
        for file_index, first_row, num_rows in zip(
            *np.unique(file_indices, return_index=True, return_counts=True)
        ):
            yield int(file_index), batch.slice(first_row, num_rows)


def _read_documents(
    reader: SeekableReader, frames: Iterable[int], start_offset: int
) -> Iterator[list[tuple]]:
    metadata = json.loads(reader.note)
    id_type = np.dtype(metadata["id_type"])
    for frame_batch in reader.frames(frames):
        yield [
            (
                metadata["doc_ids"][frame],
                start_offset + reader.starts[frame] // id_type.itemsize,
                len(content) // id_type.itemsize,
                np.frombuffer(content, id_type).astype("<u4").tobytes(),
            )
            for frame, content in frame_batch
        ]


def _read_index(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{token_dir}/index")
