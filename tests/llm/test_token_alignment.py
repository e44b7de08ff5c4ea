import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fillscope.llm import lockstep, queries
from fillscope.llm.token_alignment import ARRAY_COLUMNS, align_tokens, score_links
from fillscope.llm.vocabularies import BYTE_BPE, SENTENCE_PIECES, read_vocabulary
from tests.llm.rows import EDGE_CASE_ROWS, to_multiset, documents, table

FRAGMENTS = [
    "the",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "ing",
    "É",
    "ß",
    "😀",
    "漢",
    "'s",
    "12",
    "<s>",
]
FRAGMENTS += ["\x00", ".", "<|endoftext|>", "<0x41>", "<unk>", "\r\n", "\xa0", "\ufffd"]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    a_tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))
    a_tokenizer.encode_special_tokens = True
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }
    return (
        a_tokenizer,
        SentencePieceProcessor(model_proto=read_vocabulary(SENTENCE_PIECES)),
        char_to_byte,
    )


def align_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both reference tokenizers and split at shared token end offsets."""
    if not text:
        return []
    a_tokenizer, b_tokenizer, char_to_byte = libraries()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    a_bytes = [bytes(map(char_to_byte.get, token)) for token in encoding.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in b_tokenizer.id_to_piece(b_ids)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_index, b_index = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, token_bytes), initial=0))
        }
        for token_bytes in (a_bytes, b_bytes)
    )
    a_ids = encoding.ids
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in spans
    ]


def format_groups(groups: list[tuple]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def brute_force_alignment(rows: list[tuple]) -> list[tuple]:
    aligned = [(doc_id, align_token_groups(text)) for doc_id, text in rows]
    pair_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(pair_counts.most_common())}
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(pair_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(pair_counts[a[-1], b[-1]] for a, b in groups),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in aligned
    ]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(0)
    sizes = [1, 2, 5, 40] * 60 + [20_000]
    rows = [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=size)))
        for n, size in enumerate(sizes)
    ]
    rows += [(50, "a literal ▁ is lost"), (51, " " * 9_000), (52, "x" * 30_001)]
    return EDGE_CASE_ROWS + rows


def test_alignment_matches_reference_on_sample_corpus(spark, data_dir, corpus_sql):
    rows = corpus_sql.sql("SELECT doc_id, text FROM documents").fetchall()
    assert to_multiset(queries.token_alignments(spark, data_dir)) == to_multiset(
        brute_force_alignment(rows)
    )


def test_alignment_matches_reference_on_edge_case_and_random_texts(
    spark, as_if_large, tmp_path, odd_rows
):
    documents(spark, odd_rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.token_alignments(spark, str(tmp_path))
    assert {dtype for _, dtype in result_df.dtypes[:-1]} == {"bigint"}
    assert to_multiset(result_df) == to_multiset(brute_force_alignment(odd_rows))
    assert result_df.where("doc_id = 50").first() == (50, 0, 0, 0, 0, 0, 0, "")


def test_array_columns_contain_token_ids_group_sizes_and_links(spark, odd_rows):
    texts = dict(odd_rows)
    for row in align_tokens(documents(spark, texts.items())).collect():
        groups = align_token_groups(texts[row.doc_id])
        for side, grouped_ids in zip(
            "ab", ([a for a, _ in groups], [b for _, b in groups])
        ):
            assert row[f"{side}_ids"] == [
                token_id for ids in grouped_ids for token_id in ids
            ]
            assert row[f"{side}_sizes"] == [len(ids) for ids in grouped_ids]
            assert row[f"{side}_linked"] == [ids[-1] for ids in grouped_ids]
        assert row.groups == format_groups(groups)


def test_pairs_tied_for_max_count_are_all_marked_best(spark):
    rows = [
        (1, [1, 2, 3], [9, 9, 9]),
        (1, [1, 2, 1], [9, 9, 8]),
        (None, [], []),
        (4, None, None),
    ]
    aligned_df = table(
        spark, rows, "doc_id bigint, a_linked array<int>, b_linked array<int>"
    )
    pairs_df, scored_df = score_links(aligned_df.selectExpr("*", "'clash' AS n_best"))
    assert to_multiset(pairs_df) == to_multiset(
        [(1, 9, 2, True), (2, 9, 2, True), (3, 9, 1, False), (1, 8, 1, True)]
    )
    assert to_multiset(
        scored_df.select("doc_id", "n_links", "n_best", "count_sum")
    ) == to_multiset([(1, 3, 2, 5), (1, 3, 3, 5), (None, 0, 0, 0), (4, 0, 0, 0)])


def test_handles_empty_input_and_invalid_utf8(spark):
    assert score_links(align_tokens(documents(spark, []))).documents.isEmpty()
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert align_tokens(invalid_utf8_df).first() == (1, *[[]] * len(ARRAY_COLUMNS), "")
    assert score_links(align_tokens(invalid_utf8_df)).documents.first().count_sum == 0


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "ab"]), max_size=30), min_size=1))
def test_lockstep_merge_finds_all_shared_token_boundaries(boundary_markers):
    """Model each document as one marker per byte, naming the tokenizers that end a token there."""
    docs = [[*doc, "ab"] if doc else [] for doc in boundary_markers]
    flat_markers = [marker for doc in docs for marker in doc]

    def build_token_batch(side: str) -> lockstep.TokenBatch:
        ends = np.array(
            [end for end, marker in enumerate(flat_markers, 1) if side in marker], int
        )
        counts = [sum(side in marker for marker in doc) for doc in docs]
        return lockstep.TokenBatch(ends, ends, np.cumsum([0, *counts]))

    a = build_token_batch("a")
    b = build_token_batch("b")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lockstep, "LANE_TOKENS", 4)
        in_a, in_b = lockstep.find_aligned_tokens(a, b)
    shared_ends = [end for end, marker in enumerate(flat_markers, 1) if marker == "ab"]
    assert a.ends[in_a].tolist() == b.ends[in_b].tolist() == shared_ends
