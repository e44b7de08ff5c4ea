import random
import re

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fillscope.functions.frames import create_local_dataframe
from fillscope.llm import token_counts
from fillscope.llm.segment_tree import SegmentTree
from fillscope.llm.token_counts import (
    apply_edits,
    count_tokens,
    apply_edits_to_stored_counts,
    with_edits,
)
from fillscope.llm.vocabularies import BYTE_BPE, read_vocabulary
from fillscope.llm.word_encoder import WordEncoder
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    to_multiset,
    documents,
)

EDIT_SCHEMA = "doc_id bigint, start int, end int, replacement string"
FRAGMENTS = [*" \n\t'.<1é😀  \x1c", "  ", "s", "ll", "the", " word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_vocabulary(BYTE_BPE))


@settings(max_examples=300, deadline=None)
@example(["ends in white space\n\n", "next text"])
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_word_encoder_matches_full_text_tokenization(encoder, ids_of, texts):
    actual = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert [ids.tolist() for ids in actual] == list(map(ids_of, texts))


def test_word_encoder_matches_word_bpe_tokenizer():
    tokenizer_json = read_vocabulary("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = WordEncoder(tokenizer_json).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@given(st.data())
def test_segment_tree_updates_sums_after_leaf_replacement(data):
    leaves_strategy = st.lists(
        st.tuples(st.integers(1, 9), st.integers(1, 9)), max_size=9
    )
    old_leaves = data.draw(leaves_strategy.filter(bool))
    new_leaves = data.draw(leaves_strategy)
    first, last = sorted(
        data.draw(st.integers(0, len(old_leaves) - 1)) for _ in range(2)
    )
    tree = SegmentTree.of(old_leaves)
    tree.replace(first, last, new_leaves)
    leaves = old_leaves[:first] + new_leaves + old_leaves[last + 1 :]
    offset = 0
    assert tree.total_tokens == sum(num_tokens for _, num_tokens in leaves)
    for num_chars, _ in leaves:
        assert tree.locate(offset + num_chars - 1)[1:] == (offset, offset + num_chars)
        offset += num_chars


def test_token_counts_for_edge_case_rows_without_edits(spark, ids_of):
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS))
    expected = to_multiset(
        (doc_id, len(ids_of(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == expected
    unedited_df = apply_edits(
        with_edits(counts_df, create_local_dataframe(spark, [], EDIT_SCHEMA))
    )
    assert (
        to_multiset(
            unedited_df.where("reencoded_chars = 0").select("doc_id", "n_tokens")
        )
        == expected
    )


@pytest.mark.parametrize("words_per_leaf", [1, 32])
def test_incremental_counts_match_full_recount(
    spark, ids_of, monkeypatch, words_per_leaf
):
    monkeypatch.setattr(token_counts, "WORDS_PER_LEAF", words_per_leaf)
    rng = random.Random(words_per_leaf)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 400))) for _ in range(300)]
    counts_df = count_tokens(documents(spark, enumerate(texts)))
    for _ in range(3):
        edits = []
        for doc_id in range(len(texts)):
            offsets = sorted({rng.randint(0, len(texts[doc_id])) for _ in range(8)})
            for start, max_end in reversed(
                list(zip(offsets[::2], offsets[1::2] + offsets[-1:]))
            ):
                end = min(start + rng.choice([0, 1, 2, 500]), max_end)
                replacement = "".join(
                    rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 300]))
                )
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
                edits.append((doc_id, start, end, replacement))
        counts_df = apply_edits(
            with_edits(counts_df, create_local_dataframe(spark, edits, EDIT_SCHEMA))
        )
    expected = [(doc_id, text, len(ids_of(text))) for doc_id, text in enumerate(texts)]
    assert to_multiset(counts_df.select("doc_id", "text", "n_tokens")) == to_multiset(
        expected
    )


def test_apply_edits_handles_edge_cases_and_limits_reencoding(spark, ids_of):
    rows = [(1, "0123456789"), (2, None), (3, "all gone"), (4, LONG_TEXT)]
    edits = [
        (1, -5, 1, "a"),
        (1, 2, 5, "b"),
        (1, 2, 5, "b"),
        (1, 3, 7, "c"),
        (1, 8, None, "d"),
        (1, None, 9, "void"),
        (1, 50, 60, "e"),
        (2, 0, 0, "new text"),
        (3, 0, 99, None),
        (4, 100_000, 100_001, "?"),
        (None, 0, 1, "nowhere"),
    ]
    counts_df = with_edits(
        count_tokens(documents(spark, rows)),
        create_local_dataframe(spark, edits, EDIT_SCHEMA),
    )
    actual = sorted(apply_edits(counts_df).collect())
    edited_long_text = f"{LONG_TEXT[:100_000]}?{LONG_TEXT[100_001:]}"
    assert [row.text for row in actual] == [
        "a1bc7d89e",
        "new text",
        "",
        edited_long_text,
    ]
    assert [row.n_tokens for row in actual] == [len(ids_of(row.text)) for row in actual]
    assert [row.n_tokens_before for row in actual] == [
        len(ids_of(text)) for _, text in rows
    ]
    assert actual[3].reencoded_chars < 600


def test_applies_edits_to_stored_counts_without_shuffling_text(
    spark, ids_of, tmp_path, capsys
):
    bulk_rows = [(doc_id, f"line {doc_id} of many") for doc_id in range(1_000, 6_000)]
    rows = [*EDGE_CASE_ROWS, *bulk_rows, (1_000, "the same id again")]
    counts_dir = str(tmp_path / "counted")
    counts_df = count_tokens(documents(spark, rows)).selectExpr(
        "*", "1 AS edits", "2 AS file"
    )
    counts_df.repartition(2).write.parquet(counts_dir)
    edited_ids = {doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 3}
    edits = [(doc_id, 2, 4, f"<{doc_id}>") for doc_id in [*edited_ids, None, -7] * 2]

    def build_expected_row(doc_id: int | None, text: str) -> tuple:
        edited_text = (
            f"{text[:2]}<{doc_id}>{text[4:]}" if doc_id in edited_ids else text
        )
        return doc_id, edited_text, len(ids_of(edited_text)), len(ids_of(text))

    result_df = apply_edits_to_stored_counts(
        counts_dir, create_local_dataframe(spark, edits, EDIT_SCHEMA)
    )
    actual_df = result_df.select("doc_id", "text", "n_tokens", "n_tokens_before")
    assert to_multiset(actual_df) == to_multiset(
        [build_expected_row(doc_id, text or "") for doc_id, text in rows]
    )
    result_df.explain("formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert set(re.findall(r"(\w+):", read_schema)) & set(counts_df.columns) == {
        "doc_id"
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    counts_df = count_tokens(documents(spark, []))
    edits_df = create_local_dataframe(spark, [], EDIT_SCHEMA)
    assert apply_edits(with_edits(counts_df, edits_df)).collect() == []
    counts_df.write.parquet(str(tmp_path / "counted"))
    assert (
        apply_edits_to_stored_counts(str(tmp_path / "counted"), edits_df).collect()
        == []
    )
