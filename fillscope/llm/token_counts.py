"""Incrementally update token counts after edits without re-encoding whole documents.

:func:`count_tokens` builds a segment tree for each document, with short runs of pre-tokens as
leaves. Storing the tree with the text lets :func:`apply_edits` re-encode only the leaves that
overlap an edit or its boundary context, then update their ancestors' sums.
:func:`apply_edits_to_stored_counts` does the same for a table of edits without shuffling documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.frames import arrow_schema
from fillscope.llm.batches import (
    TEXT_OR_EMPTY,
    Kernel,
    split_batches_by_size,
    map_arrow_kernel,
)
from fillscope.llm.screening import BitmapFilteredLookup
from fillscope.llm.segment_tree import Leaf, LeafSpan, SegmentTree
from fillscope.llm.vocabularies import BYTE_BPE, read_vocabulary
from fillscope.llm.word_encoder import CONTEXT_AFTER, CONTEXT_BEFORE, WordEncoder
from fillscope.paths import Location
from fillscope.plans.parallel import repartition_for_decoding

WORDS_PER_LEAF = 32
ROWS_PER_READ = 2_048
COUNT_SCHEMA = "n_tokens bigint, tree struct<chars: array<int>, tokens: array<int>>"
EDITED_SCHEMA = (
    f"text string, {COUNT_SCHEMA}, n_tokens_before bigint, reencoded_chars bigint"
)

Edit = tuple[int, int, str]


def count_tokens(docs: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the segment ``tree`` for each row of ``docs``.

    Null and empty texts have no tokens, and texts are never truncated. Duplicate rows and rows with
    null ids are preserved. Empty input returns no rows, and extra columns are ignored.
    """
    definition = read_vocabulary(tokenizer)
    output_schema = arrow_schema(COUNT_SCHEMA)

    def create_kernel() -> Kernel:
        encoder = WordEncoder(definition)

        def kernel(texts: pa.Array) -> list[pa.Array]:
            trees = map(SegmentTree.of, _build_leaves(encoder, texts))
            return _to_arrow_arrays(
                [(tree.total_tokens, tree) for tree in trees], output_schema
            )

        return kernel

    texts_df = repartition_for_decoding(docs.select("doc_id", "text"))
    return map_arrow_kernel(
        texts_df, TEXT_OR_EMPTY, create_kernel, COUNT_SCHEMA, keep=texts_df.columns
    )


def with_edits(counted: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a table of ``doc_id``, ``start``, ``end``, ``replacement``."""
    return BitmapFilteredLookup(_group_edits_by_document(edits), "doc_id").attach(
        counted.drop("edits")
    )


def apply_edits(counted: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and ``tree`` (built with the same tokenizer).

    An edit replaces the code points in ``[start, end)`` with ``replacement``. All offsets refer to
    the original text. Returns the columns of :func:`count_tokens`, ready for further edits, plus
    ``n_tokens_before`` and the ``reencoded_chars`` count.

    Out-of-range offsets are clamped. An edit with a null start is ignored, a null end means an
    insertion, and a null replacement means a deletion. Edits are deduplicated and applied in order
    of start, end and replacement; an overlapping edit starts where the previous one ended. Null
    text is treated as empty and null edits are no-ops. Other cases follow :func:`count_tokens`.
    """
    definition = read_vocabulary(tokenizer)
    output_schema = arrow_schema(EDITED_SCHEMA)

    def create_kernel() -> Kernel:
        encoder = WordEncoder(definition)
        return lambda rows: _to_arrow_arrays(
            list(_apply_edits_to_rows(encoder, rows.to_pylist())), output_schema
        )

    return map_arrow_kernel(
        counted,
        f"struct({TEXT_OR_EMPTY} AS text, tree, edits)",
        create_kernel,
        EDITED_SCHEMA,
    )


def apply_edits_to_stored_counts(
    folder: str, edits: DataFrame, tokenizer: str = BYTE_BPE
) -> DataFrame:
    """Apply ``edits`` to token counts stored as Parquet files in ``folder``.

    Equivalent to :func:`with_edits` followed by :func:`apply_edits`, but avoids shuffling every
    edited text when the edits are too large to broadcast. Only the ids are joined. The edits are
    then partitioned into one task per file, and each task reads the texts directly from its file.
    Rows with the same id get the same edits; edits with null or unmatched ids are ignored.
    """
    spark = edits.sparkSession
    stored_df = spark.read.parquet(folder)
    file_tree = Location(spark, folder).tree()
    definition = read_vocabulary(tokenizer)
    edited_arrow_schema = arrow_schema(EDITED_SCHEMA)
    output_schema = StructType(
        [stored_df.schema["doc_id"], *StructType.fromDDL(EDITED_SCHEMA)]
    )

    def apply_partition_edits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        filesystem = file_tree.open()
        edit_rows = (
            row for batch in split_batches_by_size(batches) for row in batch.to_pylist()
        )
        for file_name, rows in groupby(edit_rows, itemgetter("file")):
            with pq.ParquetFile(file_name, filesystem=filesystem) as parquet_file:
                stored_batches = parquet_file.iter_batches(
                    ROWS_PER_READ, columns=["doc_id", "text", "tree"]
                )
                for stored_batch in split_batches_by_size(stored_batches):
                    docs = [
                        doc | row for doc, row in zip(stored_batch.to_pylist(), rows)
                    ]
                    edited_columns = _to_arrow_arrays(
                        list(_apply_edits_to_rows(encoder, docs)), edited_arrow_schema
                    )
                    yield pa.record_batch(
                        [stored_batch["doc_id"], *edited_columns], output_schema.names
                    )

    location_columns = aliased_columns(
        file="_metadata.file_name", place="_metadata.row_index"
    )
    # Spark's part-file numbers distribute files across partitions more evenly than a hash.
    partition_id = F.expr(
        r"coalesce(try_cast(regexp_extract(file, r'^part-(\d+)') AS INT), hash(file))"
    )
    return (
        stored_df.select("doc_id", *location_columns)
        .join(_group_edits_by_document(edits).hint("merge"), "doc_id", "left")
        .repartitionById(len(stored_df.inputFiles()), partition_id)
        .sortWithinPartitions("file", "place")
        .select("file", "edits")
        .mapInArrow(apply_partition_edits, output_schema)
    )


def _group_edits_by_document(edits: DataFrame) -> DataFrame:
    return edits.groupBy("doc_id").agg(
        *aliased_columns(edits="collect_set(struct(start, end, replacement))")
    )


@dataclass
class _EditRegion:
    """Contiguous leaves affected by edits. Both outer token boundaries stay valid after editing."""

    first: LeafSpan
    last: LeafSpan
    edits: list[Edit] = field(default_factory=list)


def _apply_edits_to_rows(encoder: WordEncoder, rows: list[dict]) -> Iterator[tuple]:
    """Apply edits and yield ``EDITED_SCHEMA`` rows, encoding all edited regions in one batch."""
    pending_updates = []
    for row in rows:
        text, tree = row["text"] or "", SegmentTree(**row["tree"])
        edits = _normalize_edits(row["edits"] or [], len(text))
        regions = _find_edit_regions(tree, edits)
        region_texts = [
            _splice_edits(
                text, edit_region.edits, edit_region.first.start, edit_region.last.end
            )
            for edit_region in regions
        ]
        pending_updates.append(
            (_splice_edits(text, edits, 0, len(text)), tree, regions, region_texts)
        )

    all_region_texts = pa.array(
        [
            region_text
            for *_, region_texts in pending_updates
            for region_text in region_texts
        ],
        pa.string(),
    )
    new_leaves = iter(_build_leaves(encoder, all_region_texts))
    for text, tree, regions, region_texts in pending_updates:
        n_tokens_before = tree.total_tokens
        for region, leaves in reversed(
            list(zip(regions, islice(new_leaves, len(regions))))
        ):
            tree.replace(region.first.leaf, region.last.leaf, leaves)
        yield text, tree.total_tokens, tree, n_tokens_before, sum(
            map(len, region_texts)
        )


def _normalize_edits(edits: list[dict | None], text_length: int) -> list[Edit]:
    """Deduplicate, sort and clamp edits so that they are in bounds and do not overlap."""
    distinct_edits = {
        (edit["start"], edit["end"] or 0, edit["replacement"] or "")
        for edit in edits
        if edit is not None and edit["start"] is not None
    }
    normalized, last_end = [], 0
    for start, end, replacement in sorted(distinct_edits):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        normalized.append((start, last_end, replacement))
    return normalized


def _find_edit_regions(tree: SegmentTree, edits: list[Edit]) -> list[_EditRegion]:
    regions = []
    for start, end, replacement in edits:
        first = tree.locate(start - CONTEXT_AFTER)
        last = tree.locate(end + CONTEXT_BEFORE - 1)
        if not regions or first.leaf > regions[-1].last.leaf:
            regions.append(_EditRegion(first, last))
        regions[-1].last = last
        regions[-1].edits.append((start, end, replacement))
    return regions


def _splice_edits(
    text: str, edits: list[Edit], position: int, end_position: int
) -> str:
    """Return ``text[position:end_position]`` with ``edits`` applied. Edits must be in range."""
    parts = []
    for start, end, replacement in edits:
        parts += text[position:start], replacement
        position = end
    return "".join([*parts, text[position:end_position]])


def _build_leaves(encoder: WordEncoder, texts: pa.Array) -> list[list[Leaf]]:
    """Split each text into leaves of ``WORDS_PER_LEAF`` words.

    The last leaf includes the remainder, so a region that grows slightly still fits its leaf slots.
    """
    words = encoder.words(texts)
    word_counts = np.diff(words.firsts)
    leaf_counts = np.maximum(word_counts // WORDS_PER_LEAF, word_counts > 0)
    leaf_offsets = np.r_[0, np.cumsum(leaf_counts)]
    local_leaf_indices = np.arange(leaf_offsets[-1]) - np.repeat(
        leaf_offsets[:-1], leaf_counts
    )
    word_offsets = (
        np.repeat(words.firsts[:-1], leaf_counts) + local_leaf_indices * WORDS_PER_LEAF
    )
    char_counts, token_counts = (
        np.add.reduceat(lengths.to_numpy(), word_offsets).tolist()
        for lengths in (pc.utf8_length(words.spellings), words.ids.value_lengths())
    )
    leaves = list(zip(char_counts, token_counts))
    return [leaves[start:end] for start, end in pairwise(leaf_offsets.tolist())]


def _to_arrow_arrays(rows: list[tuple], layout: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(values, data_type)
        for values, data_type in zip(zip(*rows), layout.types)
    ]
