import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillscope.functions.frames import create_local_dataframe
from fillscope.llm import queries, recipes
from fillscope.llm.additive_model import BoostingParams, fit_additive_model
from fillscope.llm.quality import fit_quality_classifier
from fillscope.llm.sampling import sample_labelled_documents
from fillscope.llm.tables import read_table
from tests.llm.rows import EDGE_CASE_ROWS, to_multiset, documents, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return queries.quality_scores(spark, data_dir).collect()


def accuracy(label_fn, params: BoostingParams) -> float:
    train, test = np.random.default_rng(0).normal(size=(2, 3_000, 4))
    model = fit_additive_model(train, label_fn(train).astype(float), params)
    return np.mean((model.probabilities(test) >= 0.5) == label_fn(test))


def test_main_effects_learn_nonlinear_boundary():
    params = BoostingParams(bins=128, pairs=0)
    assert accuracy(lambda x: x[:, 0] ** 2 + np.sin(2 * x[:, 1]) > 1, params) > 0.95


def test_learning_an_interaction_requires_pairwise_terms():
    def xor(x):
        return (x[:, 1] > 0) != (x[:, 3] > 0)

    assert accuracy(xor, BoostingParams(pairs=0)) < 0.6
    assert accuracy(xor, BoostingParams(pairs=1)) > 0.95


def test_held_out_accuracy_on_sample_corpus(scores, corpus_sql):
    labels = dict(corpus_sql.sql("SELECT doc_id, quality FROM labels").fetchall())
    assert len(scores) == len(corpus_sql.sql("SELECT doc_id FROM documents").fetchall())
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [row for row in scores if row.held_out]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out if labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, data_dir, scores, tmp_path
):
    flipped = F.expr(f"IF({recipes.IS_HELD_OUT}, 1 - quality, quality)")
    labels_df = read_table(spark, data_dir, "labels").withColumn("quality", flipped)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = (
        recipes.documents(spark, data_dir).select("doc_id", "text").repartition(3)
    )
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores
    )


def test_handles_edge_case_rows_and_labels(spark):
    good = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 140)]
    spam = [(doc_id, "BUY!! $$$ " * doc_id) for doc_id in range(200, 240)]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in good[5:] + spam[5:]]
    labels += [(0, None), (1, 7), (None, 1), (999, 0), labels[0]]
    rows = [*EDGE_CASE_ROWS, *good, *spam]
    docs = documents(spark, rows)
    classifier = fit_quality_classifier(
        docs, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )

    scored = classifier.score(docs).collect()
    by_id = {row.doc_id: row for row in scored}
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows
    )
    assert (
        all(0 <= row.score <= 1 for row in scored) and by_id[0].score == by_id[1].score
    )
    assert [by_id[doc_id].predicted for doc_id, _ in good[:5] + spam[:5]] == [1] * 5 + [
        0
    ] * 5
    accepted_df = classifier.accepted(docs)
    assert accepted_df.columns == docs.columns
    assert to_multiset(accepted_df.select("doc_id")) == to_multiset(
        row[:1] for row in scored if row.predicted
    )


def test_score_defaults_to_half_without_training_data(spark):
    empty_df = documents(spark, [])
    classifier = fit_quality_classifier(
        empty_df, create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert classifier.score(empty_df).collect() == []
    assert to_multiset(
        classifier.score(documents(spark, [(1, "text")]))
    ) == to_multiset([(1, 0.5, 1)])


def test_training_sample_size_is_bounded(spark, data_dir):
    docs = recipes.documents(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    assert sample_labelled_documents(docs, labels_df, "quality", 25).count() == 25
    duplicate_ids_df = documents(
        spark, [(1, "once"), *((2, f"copy {n}") for n in range(1_000))]
    )
    two_labels_df = spark.createDataFrame([(1, 0), (2, 1)], LABEL_SCHEMA)
    sample_df = sample_labelled_documents(
        duplicate_ids_df, two_labels_df, "quality", 25
    )
    assert to_multiset(sample_df) == to_multiset([("once", 0), ("copy 0", 1)])


def test_additive_model_matches_reference_boosted_trees():
    rng = np.random.default_rng(5)
    features = rng.normal(size=(300, 3))
    labels = (
        np.sin(2 * features[:, 0]) + features[:, 1] > rng.normal(size=300)
    ).astype(float)
    model = fit_additive_model(
        features, labels, BoostingParams(bins=4, pairs=0, rounds=5)
    )
    log_odds = np.full(300, np.log((labels.sum() + 1) / (301 - labels.sum())))

    def grow_leaves(
        mask: np.ndarray, column: np.ndarray, thresholds: list, depth: int
    ) -> list[np.ndarray]:
        if not (depth and thresholds):
            return [mask]
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for threshold in thresholds
        ]
        best = np.argmax(
            [
                sum(newton_step(child) * residuals[child].sum() for child in split)
                for split in splits
            ]
        )
        children = zip(splits[best], (thresholds[:best], thresholds[best + 1 :]))
        return [
            leaf
            for child, remaining in children
            for leaf in grow_leaves(child, column, remaining, depth - 1)
        ]

    def newton_step(mask: np.ndarray) -> float:
        return residuals[mask].sum() / (hessians[mask].sum() + 2)

    for term in model.terms * 5:
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        for leaf in grow_leaves(
            np.ones(300, bool), features[:, term.features[0]], [*term.edges[0]], 2
        ):
            log_odds[leaf] += 0.1 * newton_step(leaf)
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))
