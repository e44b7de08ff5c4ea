"""Align the output of two tokenizers, A and B, by byte offset.

A token from A and a token from B are *linked* if they end at the same byte offset. Both sequences
are split at each link, and the tokens between two splits form a *group* that covers the same bytes
on both sides, as required for distillation between models with different vocabularies. Corpus-wide
link counts give the best-matching id in A for each id in B.

Texts are tokenized once, in the task that reads them. Only id pair counts are shuffled.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns
from fillscope.llm.batches import Kernel, map_arrow_kernel
from fillscope.llm.lockstep import TokenBatch, find_aligned_tokens
from fillscope.llm.token_bytes import (
    ByteLevelTokenizer,
    PieceTokenizer,
    prepend_space,
    join_token_pieces,
)
from fillscope.llm.vocabularies import BYTE_BPE, SENTENCE_PIECES, read_vocabulary
from fillscope.plans.scratch import StagingTable, checkpoint

ARRAY_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes", "a_linked", "b_linked")
# Building the tokens, links and groups uses about 30 times the size of the text in memory.
TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024
# Spark reads thousands of rows per batch, but a batch never spans row groups.
ROW_GROUP_BYTES = 4 * 1024 * 1024

# Delimiter after an id in ``groups``: within a side, end of side A, end of side B, end of document.
_DELIMITERS = (",", "|", ";", "")


class ScoredLinks(NamedTuple):
    """Corpus-wide counts of id ``pairs``, and the ``documents`` scored against those counts."""

    pairs: DataFrame
    documents: DataFrame


def align_tokens(
    docs: DataFrame, a_tokenizer: str = BYTE_BPE, b_tokenizer: str = SENTENCE_PIECES
) -> DataFrame:
    """Align the byte-level BPE (A) and SentencePiece (B) tokens of each space-prefixed text.

    Returns ``doc_id``, the token ids ``a_ids`` and ``b_ids``, and four arrays with one element per
    group: its token counts (``a_sizes``, ``b_sizes``) and linked ids (``a_linked``, ``b_linked``).
    ``groups`` holds the same alignment as a string, such as ``7,8|1;9|2,3``.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip through
    both tokenizers. Special token strings are treated as plain text, and texts are never truncated.
    Duplicate rows and rows with null ids are preserved. Empty input returns no rows, and extra
    columns are ignored.
    """
    a_definition = read_vocabulary(a_tokenizer)
    b_definition = read_vocabulary(b_tokenizer)

    def create_kernel() -> Kernel:
        return _Aligner(ByteLevelTokenizer(a_definition), PieceTokenizer(b_definition))

    schema = ", ".join(
        [*(f"{name} array<int>" for name in ARRAY_COLUMNS), "groups string"]
    )
    text_expr = "coalesce(try_validate_utf8(text), '')"
    return map_arrow_kernel(
        docs, text_expr, create_kernel, schema, slice_bytes=TEXT_BYTES_PER_BATCH
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the ``links`` for each (``a_id``, ``b_id``) pair across all rows.

    ``is_best`` flags the highest count for each ``b_id``, including ties. In a linked pair, one
    token is a suffix of the other, so the number of pairs is roughly bounded by the combined byte
    size of the two vocabularies, regardless of corpus size.
    """
    links_df = aligned_df.selectExpr(
        "inline(arrays_zip(a_linked, b_linked)) AS (a_id, b_id)"
    )
    pair_counts_df = links_df.groupBy("a_id", "b_id").agg(
        *aliased_columns(links="count(*)")
    )
    return pair_counts_df.select(
        "*", *aliased_columns(is_best="links = max(links) OVER (PARTITION BY b_id)")
    )


def score_links(aligned_df: DataFrame) -> ScoredLinks:
    """Count the links in the output of :func:`align_tokens` and score each row against the counts.

    Replaces ``a_linked`` and ``b_linked`` with ``n_links``, ``n_best`` (links whose pair is flagged
    ``is_best``) and ``count_sum`` (the sum of its links' pair counts). All three are 0 for rows
    without links. Other columns are preserved unless they have one of those names. The input is
    written to a staging table, so select only the columns you need.
    """
    staged_df = StagingTable(aligned_df, ROW_GROUP_BYTES).rows
    pair_counts_df = checkpoint(count_links(staged_df))
    broadcast_pairs = aligned_df.sparkSession.sparkContext.broadcast(
        pair_counts_df.toArrow()
    )

    def create_kernel() -> Kernel:
        pair_columns = {
            name: broadcast_pairs.value[name].to_numpy()
            for name in broadcast_pairs.value.column_names
        }
        pair_index = pd.Index(_pair_keys(pair_columns["a_id"], pair_columns["b_id"]))

        def kernel(rows: pa.StructArray) -> list[pa.Array]:
            a_linked, b_linked = rows.flatten()
            keys = _pair_keys(
                a_linked.flatten().to_numpy(), b_linked.flatten().to_numpy()
            )
            positions = pair_index.get_indexer(keys)
            link_counts = a_linked.value_lengths().fill_null(0).to_numpy()
            sums = (
                _segment_sums(pair_columns[name][positions], link_counts)
                for name in ("is_best", "links")
            )
            return [pa.array(column, pa.int64()) for column in (link_counts, *sums)]

        return kernel

    schema = "n_links bigint, n_best bigint, count_sum bigint"
    passthrough_columns = staged_df.drop("a_linked", "b_linked").columns
    scored_df = map_arrow_kernel(
        staged_df,
        "struct(a_linked, b_linked)",
        create_kernel,
        schema,
        passthrough_columns,
    )
    return ScoredLinks(pair_counts_df, scored_df)


class _Aligner:
    """Maps a batch of texts to the output columns of :func:`align_tokens`."""

    def __init__(self, *tokenizers: ByteLevelTokenizer | PieceTokenizer):
        self._tokenizers = tokenizers
        ids = range(max(len(tokenizer.spellings) for tokenizer in tokenizers))
        self._marked_ids = pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in _DELIMITERS],
            "large_binary",
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        a, b = self._tokens(texts)
        a_indices, b_indices = find_aligned_tokens(a, b)
        group_offsets = np.searchsorted(a_indices, a.firsts).astype(np.int32)
        group_sizes = [
            np.diff(indices, prepend=np.int32(-1)) for indices in (a_indices, b_indices)
        ]
        group_columns = (*group_sizes, a.ids[a_indices], b.ids[b_indices])
        return [
            *(pa.ListArray.from_arrays(batch.firsts, batch.ids) for batch in (a, b)),
            *(
                pa.ListArray.from_arrays(group_offsets, values)
                for values in group_columns
            ),
            self._as_text(a, b, np.column_stack(group_sizes)),
        ]

    def _tokens(self, texts: pa.Array) -> list[TokenBatch]:
        """Encode with both tokenizers, keeping tokens only for texts that round-trip in both."""
        expected_bytes = prepend_space(texts).cast(pa.large_binary())
        is_valid = pc.not_equal(texts, "")
        encoded = []
        for tokenizer in self._tokenizers:
            ids_per_text = tokenizer.encode(texts)
            ids = np.concatenate(ids_per_text).astype(np.int32)
            token_counts = [*map(len, ids_per_text)]
            decoded_bytes = join_token_pieces(
                tokenizer.spellings, ids, np.cumsum([0, *token_counts])
            )
            is_valid = pc.and_(is_valid, pc.equal(decoded_bytes, expected_bytes))
            encoded.append(
                (ids, token_counts, pc.binary_length(tokenizer.spellings).to_numpy())
            )
        valid_mask, batches = np.asarray(is_valid), []
        for all_ids, token_counts, byte_lengths in encoded:
            ids = all_ids[np.repeat(valid_mask, token_counts)]
            doc_offsets = np.append(0, np.cumsum(valid_mask * token_counts)).astype(
                np.int32
            )
            batches.append(TokenBatch(ids, np.cumsum(byte_lengths[ids]), doc_offsets))
        return batches

    def _as_text(
        self, a: TokenBatch, b: TokenBatch, group_sizes: np.ndarray
    ) -> pa.Array:
        """Format the ``groups`` column. ``group_sizes`` has each group's A and B token counts."""
        is_b = np.repeat(np.tile([False, True], len(group_sizes)), group_sizes.ravel())
        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[~is_b], lookup_indices[is_b] = a.ids * len(
            _DELIMITERS
        ), b.ids * len(_DELIMITERS)
        side_ends = np.cumsum(group_sizes) - 1
        doc_offsets = a.firsts + b.firsts
        # Side, group and document boundaries are nested. Each level advances to the next delimiter.
        for ends in (side_ends, side_ends[1::2], np.unique(doc_offsets)[1:] - 1):
            lookup_indices[ends] += 1
        return join_token_pieces(self._marked_ids, lookup_indices, doc_offsets).cast(
            pa.string()
        )


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` whose lengths are given by ``sizes``."""
    sums = np.zeros(len(sizes), np.int64)
    sums[sizes > 0] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[sizes > 0], dtype=np.int64
    )
    return sums
