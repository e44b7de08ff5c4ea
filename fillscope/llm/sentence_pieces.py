"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A large document is split into chunks, and each chunk yields a transfer matrix between the states
at its two boundaries. A max-plus scan over these small matrices determines every boundary state,
after which each chunk is backtraced independently. See :mod:`fillscope.llm.piece_lattice`.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.frames import arrow_schema
from fillscope.llm.batches import TEXT_OR_EMPTY, Kernel, map_arrow_kernel
from fillscope.llm.piece_lattice import Chunk, PieceLattice, find_viterbi_path
from fillscope.llm.vocabularies import SENTENCE_PIECES, read_vocabulary
from fillscope.plans.parallel import repartition_for_decoding
from fillscope.plans.scratch import checkpoint

IDS_SCHEMA = "piece_ids array<int>"


def encode_pieces(
    docs: DataFrame,
    model: str = SENTENCE_PIECES,
    chunk_chars: int = 32_768,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Encode ``text`` with a BPE or unigram model and return the ``keep`` columns and ``piece_ids``.

    A text of up to ``chunk_chars`` characters is a single chunk and skips the scan. The ids do not
    depend on the chunk size. With ``verify``, the ids are decoded right after encoding, and
    ``round_trip`` indicates whether the result matches the original text.

    Null and empty texts produce no ids, and long texts are never truncated. Duplicate rows and rows
    with null document ids each produce an output row. Empty input returns no rows, and other
    columns are ignored.
    """
    model_proto = read_vocabulary(model)

    def create_kernel() -> Kernel:
        tokenizer = SentencePieceProcessor(model_proto=model_proto)

        def kernel(texts: pa.Array) -> list[pa.Array]:
            encoded = tokenizer.encode_as_numpy(texts.to_pylist(), num_threads=1)
            id_lists = pa.array(encoded, pa.list_(pa.int32()))
            return (
                [id_lists, pc.equal(_decode_batch(tokenizer, id_lists), texts)]
                if verify
                else [id_lists]
            )

        return kernel

    schema = f"{IDS_SCHEMA}, round_trip boolean" if verify else IDS_SCHEMA
    added_cols = arrow_schema(schema).names
    passthrough = F.struct(*(f"`{name}`" for name in keep if name not in added_cols))
    texts = docs.select(passthrough.alias("kept"), *aliased_columns(text=TEXT_OR_EMPTY))
    is_large = F.length("text") > chunk_chars
    unchunked = map_arrow_kernel(
        repartition_for_decoding(texts.where(~is_large)),
        "text",
        create_kernel,
        schema,
        keep=["kept"],
    )
    chunked = _encode_by_scan(texts.where(is_large), model_proto, chunk_chars)
    if verify:
        decoded = decode_pieces(chunked, model, keep=chunked.columns)
        chunked = decoded.withColumn(
            "round_trip", F.xxhash64("text") == F.col("text_hash")
        )
    return unchunked.union(chunked.select(unchunked.columns)).select(
        "kept.*", *added_cols
    )


def decode_pieces(
    encoded: DataFrame, model: str = SENTENCE_PIECES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``piece_ids`` and return the ``keep`` columns and ``text``.

    The result is the original text after model normalization; a literal U+2581 (the SentencePiece
    whitespace marker) decodes to a space. Null and empty lists decode to an empty string, and null
    or out-of-vocabulary ids decode to the unknown piece. Rows are otherwise handled as in
    :func:`encode_pieces`.
    """
    model_proto = read_vocabulary(model)

    def create_kernel() -> Kernel:
        tokenizer = SentencePieceProcessor(model_proto=model_proto)
        return lambda id_lists: [_decode_batch(tokenizer, id_lists)]

    return map_arrow_kernel(encoded, "piece_ids", create_kernel, "text string", keep)


def _decode_batch(tokenizer: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(tokenizer)), ids, tokenizer.unk_id()).astype(
        np.int32
    )
    ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    return pa.array(
        [tokenizer.decode(row) if row.size else "" for row in np.split(ids, ends[:-1])]
    )


def _encode_by_scan(
    texts: DataFrame, model_proto: bytes, chunk_chars: int
) -> DataFrame:
    """Encode in chunks, gathering only a document's matrices and final ids into a single task."""

    def map_with_lattice(
        df: DataFrame, input_expr: str, func: Callable, schema: str, *keep: str
    ) -> DataFrame:
        (data_type,) = arrow_schema(schema).types

        def create_kernel() -> Kernel:
            lattice = PieceLattice(model_proto)
            return lambda values: [
                pa.array(
                    [func(lattice, value) for value in values.to_pylist()], data_type
                )
            ]

        return map_arrow_kernel(df, input_expr, create_kernel, schema, keep)

    def split_text(lattice: PieceLattice, text: str) -> list[Chunk]:
        return lattice.chunks(text, chunk_chars)

    def compute_matrices(lattice: PieceLattice, chunk: dict) -> list[list[list[float]]]:
        scores_and_ranks = lattice.transfer_matrix(Chunk(**chunk)), lattice.tie_ranks(
            Chunk(**chunk)
        )
        return np.stack(scores_and_ranks).tolist()

    def backtrace(lattice: PieceLattice, task: dict) -> list[int]:
        return lattice.backtrace(Chunk(**task["chunk"]), *task["states"])

    def collect_in_order(column: str) -> str:
        return f"sort_array(collect_list(struct(place, {column}))).{column}"

    large_docs = checkpoint(texts.withColumn("row", F.monotonically_increasing_id()))
    chunks = (
        map_with_lattice(
            large_docs, "text", split_text, f"chunks array<{Chunk.SCHEMA}>", "row"
        )
        .selectExpr("row", "posexplode(chunks) AS (place, chunk)")
        .repartition("row", "place")
    )
    matrices = (
        map_with_lattice(
            chunks,
            "chunk",
            compute_matrices,
            "matrix array<array<array<double>>>",
            "row",
            "place",
        )
        .groupBy("row")
        .agg(*aliased_columns(matrices=collect_in_order("matrix")))
    )
    paths = map_arrow_kernel(
        matrices, "matrices", lambda: _scan, "path array<array<int>>", ["row"]
    )
    states = paths.selectExpr("row", "posexplode(path) AS (place, states)")
    tasks = chunks.join(states, ["row", "place"])
    return (
        map_with_lattice(
            tasks, "struct(chunk, states)", backtrace, "ids array<int>", "row", "place"
        )
        .groupBy("row")
        .agg(*aliased_columns(piece_ids=f"flatten({collect_in_order('ids')})"))
        .join(
            large_docs.select(
                "row", "kept", *aliased_columns(text_hash="xxhash64(text)")
            ),
            "row",
        )
    )


def _scan(documents: pa.Array) -> list[pa.Array]:
    """Compute each chunk's entry and exit states from its document's transfer matrices."""
    doc_matrices = (
        [np.array(matrix.as_py()) for matrix in row.values] for row in documents
    )
    paths = (
        find_viterbi_path(*zip(*scores_and_ranks)) for scores_and_ranks in doc_matrices
    )
    return [
        pa.array(
            [list(pairwise(path)) for path in paths], pa.list_(pa.list_(pa.int32()))
        )
    ]
