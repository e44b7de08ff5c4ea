"""Document sampling and filtering by id."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns
from fillscope.llm.screening import BitmapFilteredLookup
from fillscope.plans.scratch import checkpoint

# Maps ``doc_id`` and ``text`` to ``doc_id`` and the column that identifies a text in the verdicts.
Signature = Callable[[DataFrame], DataFrame]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample at most ``size`` labels by hash and return ``text`` and ``label_col`` for each.

    The sample is deterministic, and ``size`` bounds both the broadcast and the result: an id with
    multiple rows contributes only its first text in sort order. A prefilter limits the final sort
    to about ``2 * size`` labels, regardless of the input size.
    """
    valid_labels = labels.select("doc_id", label_col).dropna()
    sample_key = F.expr(f"shiftrightunsigned(xxhash64(doc_id), 11) / {2**53}")
    candidates = valid_labels.where(sample_key * valid_labels.count() < 2 * size + 100)
    sampled = F.broadcast(candidates.orderBy(sample_key, label_col).limit(size))
    matches = docs.select("doc_id").join(sampled, "doc_id")
    match_counts = checkpoint(matches.groupBy("doc_id", label_col).count())

    def join_texts(condition: str) -> DataFrame:
        return docs.select("doc_id", "text").join(
            F.broadcast(match_counts.where(condition)), "doc_id"
        )

    deduplicated = (
        join_texts("count > 1")
        .groupBy("doc_id", label_col)
        .agg(*aliased_columns(text="min(text)"))
    )
    return (
        join_texts("count = 1")
        .select("text", label_col)
        .union(deduplicated.select("text", label_col))
    )


def filter_kept_documents(
    docs: DataFrame, verdicts: DataFrame, signature_fn: Signature
) -> DataFrame:
    """Return the rows of ``docs`` whose verdict is ``kept``, preserving all columns.

    Rows with duplicate ids are matched to their verdicts using ``signature_fn`` and deduplicated
    by id and signature. Rows with a null id cannot be matched and are all kept. Only rejected and
    duplicate ids are joined, which avoids shuffling most texts.
    """
    by_id = verdicts.where("doc_id IS NOT NULL").groupBy("doc_id")
    id_verdicts = by_id.agg(
        *aliased_columns(kept="bool_or(kept)", repeated="count(*) > 1")
    )
    flagged_lookup = BitmapFilteredLookup(
        id_verdicts.where("repeated OR NOT kept").drop("repeated"), "doc_id"
    )
    kept_docs = flagged_lookup.missing(docs).select(
        [f"`{name}`" for name in docs.columns]
    )
    duplicate_ids = flagged_lookup.table.where("kept").drop("kept")
    if duplicate_ids.isEmpty():
        return kept_docs
    duplicate_lookup = BitmapFilteredLookup(duplicate_ids, "doc_id")
    signatures = signature_fn(
        duplicate_lookup.matching(docs).selectExpr("struct(*) AS doc_id", "text")
    )
    join_keys = signatures.columns
    grouped = signatures.selectExpr(
        "doc_id.doc_id", join_keys[1], "doc_id AS row"
    ).groupBy(join_keys)
    deduplicated = grouped.agg(
        *aliased_columns(row="min_by(row, coalesce(row.text, ''))")
    )
    kept_keys = (
        duplicate_lookup.matching(verdicts.where("kept")).select(join_keys).distinct()
    )
    return kept_docs.union(deduplicated.join(kept_keys, join_keys).select("row.*"))
