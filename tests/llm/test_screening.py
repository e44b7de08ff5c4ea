import pytest

from fillscope.llm import screening
from fillscope.llm.screening import BitmapFilteredLookup
from fillscope.plans.lookup import LookupTable
from tests.llm.rows import to_multiset, documents


def notes(spark, count: int, key_type: str = "bigint"):
    """Build a lookup DataFrame with a `note` value for every tenth doc_id."""
    ids_df = spark.range(0, 10 * count, 10)
    return ids_df.selectExpr(f"CAST(id AS {key_type}) AS doc_id", "-id AS note")


@pytest.mark.parametrize(
    ("count", "key_type"),
    [(0, "bigint"), (300, "int"), (20_000, "bigint"), (40_000, "bigint")],
    ids=[
        "no keys",
        "keys of another type",
        "a half-full bitmap",
        "more keys than bits",
    ],
)
def test_bitmap_filter_preserves_join_results(
    spark, as_if_large, monkeypatch, count, key_type
):
    monkeypatch.setattr(screening, "MAX_BLOCKS", 1)
    ids = [*range(-5, 4_000), 10, 11, None]
    docs = documents(spark, [(doc_id, "text") for doc_id in ids])
    notes_by_id = {doc_id: -doc_id for doc_id in range(0, 10 * count, 10)}
    lookup = BitmapFilteredLookup(notes(spark, count, key_type), "doc_id")
    joined_df = lookup.attach(docs).select("doc_id", "note", "bits")
    assert to_multiset(joined_df) == to_multiset(
        (n, notes_by_id.get(n), "extra") for n in ids
    )
    assert to_multiset(lookup.matching(docs).select("doc_id")) == to_multiset(
        (n,) for n in ids if n in notes_by_id
    )
    assert to_multiset(lookup.missing(docs).select("doc_id")) == to_multiset(
        (n,) for n in ids if n not in notes_by_id
    )


def test_few_unmatched_rows_are_shuffled(spark, as_if_large, monkeypatch):
    shuffled_counts = []
    original_join = LookupTable._join

    def count_and_join(lookup, df, how):
        shuffled_counts.append(df.count())
        return original_join(lookup, df, how)

    monkeypatch.setattr(LookupTable, "_join", count_and_join)
    docs = spark.range(50_000).toDF("doc_id")
    assert (
        BitmapFilteredLookup(notes(spark, 5_000), "doc_id").missing(docs).count()
        == 45_000
    )
    assert 5_000 <= sum(shuffled_counts) < 5_000 + 0.04 * 45_000
