from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fillscope.llm import queries
from fillscope.llm.piece_lattice import PieceLattice, find_viterbi_path
from fillscope.llm.sentence_pieces import decode_pieces, encode_pieces
from fillscope.llm.vocabularies import SENTENCE_PIECES, read_vocabulary
from tests.llm.rows import EDGE_CASE_ROWS, to_multiset, documents, generate_text, table

# Appending these bytes to a serialized model sets its type to unigram, keeping its pieces and scores.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
FRAGMENTS = [
    *"ae -=\n▁😀𐍈é",
    "the",
    "tion",
    "ing",
    "inter",
    "national",
    "aaaaaaa",
    " " * 9,
    "<s>",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(SENTENCE_PIECES))


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(read_vocabulary(SENTENCE_PIECES))


def scanned(lattice: PieceLattice, text: str, chunk_chars: int) -> list[int]:
    chunks = lattice.chunks(text, chunk_chars)
    states = find_viterbi_path(
        [*map(lattice.transfer_matrix, chunks)], [*map(lattice.tie_ranks, chunks)]
    )
    return sum(map(lattice.backtrace, chunks, states, states[1:]), [])


@given(st.lists(st.integers(1, 3), max_size=6), st.integers(0, 99))
def test_viterbi_finds_highest_scoring_path(inner_sizes, seed):
    sizes = [1, *inner_sizes, 1]
    rng = np.random.default_rng(seed)
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]

    def score_path(path):
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(path))
        )

    assert tuple(find_viterbi_path(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=60), st.integers(32, 40)
)
def test_chunked_encoding_matches_full_text_encoding(
    library, lattice, parts, chunk_chars
):
    assert scanned(lattice, "".join(parts), chunk_chars) == library.encode(
        "".join(parts)
    )


@pytest.mark.parametrize(
    "text", ["a" * 301, "-" * 150, "ab" * 99, "x" + " " * 130, "𐍈" * 70, ""]
)
def test_chunked_encoding_handles_runs_with_long_range_dependencies(
    library, lattice, text
):
    assert scanned(lattice, text, 37) == library.encode(text)


def test_unigram_encoding_matches_sentencepiece_including_ties(spark, tmp_path):
    model = read_vocabulary(SENTENCE_PIECES) + UNIGRAM_MODEL_OVERRIDE
    rng = np.random.default_rng(0)
    unigram = SentencePieceProcessor(model_proto=model)
    lattice = PieceLattice(model)
    texts = [generate_text(seed, 40) + " 𐍈𐍈 é" * 9 for seed in range(20)]
    texts += [f"x{char * length}" for char in " -=.a" for length in (70, 151, 402)]
    texts += [
        "".join(rng.choice([*"ae-=𐍈", "the", "-----", "aaaaaaa"], 60))
        for _ in range(100)
    ]
    for text in texts:
        assert scanned(lattice, text, 33) == unigram.encode(text)

    (tmp_path / "unigram.model").write_bytes(model)
    long_text = "x" + " " * 40_002
    encoded_df = encode_pieces(
        documents(spark, [(1, long_text)]), str(tmp_path / "unigram.model")
    )
    assert encoded_df.first().piece_ids == unigram.encode(long_text)


def test_encoding_matches_sentencepiece_on_sample_corpus(
    spark, data_dir, corpus_sql, library
):
    texts = dict(corpus_sql.sql("SELECT doc_id, text FROM documents").fetchall())
    actual = queries.sentence_pieces(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        expected = library.encode(texts[row.doc_id])
        assert row[1:] == (expected, len(expected), True)


def test_edge_case_rows_round_trip(spark, as_if_large, library):
    rows = [
        *EDGE_CASE_ROWS,
        *[(40, generate_text(1, 500))] * 2,
        (None, generate_text(2, 500)),
    ]
    encoded_df = encode_pieces(documents(spark, rows), chunk_chars=1_000)
    actual = decode_pieces(encoded_df, keep=encoded_df.columns).collect()
    expected = [
        (doc_id, tuple(library.encode(text or "")), text or "") for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.piece_ids), row.text) for row in actual
    ) == to_multiset(expected)


def test_verify_flags_round_trip_failures(spark):
    texts = [None, "plain", "a▁b", "plain " * 50, "a▁b " * 50]
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)), chunk_chars=99, verify=True
    )
    assert [row.round_trip for row in sorted(encoded_df.collect())] == [
        True,
        True,
        False,
        True,
        False,
    ]


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, library):
    rows = [(1, None), (2, []), (3, [None, -1, 10**6])]
    actual = dict(
        decode_pieces(table(spark, rows, "doc_id int, piece_ids array<int>")).collect()
    )
    assert actual == {1: "", 2: "", 3: library.decode([library.unk_id()] * 3)}


def test_handles_empty_input(spark):
    assert decode_pieces(encode_pieces(documents(spark, []))).collect() == []
