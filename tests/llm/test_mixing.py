import numpy as np
import pytest

from fillscope.functions.frames import create_local_dataframe
from fillscope.llm import queries
from fillscope.llm.domains import fit_domain_classifier
from fillscope.llm.mixing import fit_mix
from fillscope.llm.recipes import TARGET_WEIGHTS
from tests.llm.rows import EDGE_CASE_ROWS, to_multiset, documents, generate_text, table

MEMBERSHIP_SCHEMA = "doc_id bigint, n_tokens bigint, membership map<string, double>"
EXAMPLE_SCHEMA = "text string, domain string"
SYLLABLES = {"soft": "ba ne ri to lu", "it's hard": "kr zt px gk wq"}


def make_one_hot_memberships(spark, **doc_counts: int):
    domains = [domain for domain, count in doc_counts.items() for _ in range(count)]
    return table(
        spark,
        [(n, 10, {domain: 1.0}) for n, domain in enumerate(domains)],
        MEMBERSHIP_SCHEMA,
    )


def rates_by_domain(mix) -> set[tuple]:
    return {(*row.membership, round(row.rate, 3)) for row in mix.rates.collect()}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(n, 300, syllables), domain)
        for domain, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    return fit_domain_classifier(
        table(spark, [*rows, (None, "empty"), ("text", None)], EXAMPLE_SCHEMA)
    )


def test_sample_corpus_meets_target_weights(spark, data_dir, corpus_sql):
    actual = queries.mixing_rates(spark, data_dir).toPandas().set_index("doc_id")
    shares = actual[[f"share_{name}" for name in TARGET_WEIGHTS]]
    for multiplier, tolerance in ((actual.rate, 0.001), (actual.copies, 0.04)):
        totals = (multiplier * actual.n_tokens) @ shares / actual.n_tokens.sum()
        assert totals.tolist() == pytest.approx(
            list(TARGET_WEIGHTS.values()), abs=tolerance
        )
    held_out = corpus_sql.sql(
        "SELECT doc_id, lang FROM documents ANTI JOIN labels USING (doc_id)"
    )
    predicted = shares.idxmax(axis=1)
    assert (
        np.mean([predicted[i] == f"share_{lang}" for i, lang in held_out.fetchall()])
        > 0.95
    )


def test_soft_memberships_meet_targets_with_clipped_rates(spark):
    rng = np.random.default_rng(0)
    shares = rng.dirichlet([1.0, 0.4, 0.2], 600)
    doc_lengths = rng.integers(1, 500, 600)
    rows = [(n, doc_lengths[n], dict(zip("abc", shares[n]))) for n in range(600)]
    total = 0.3 * doc_lengths.sum()
    mix = fit_mix(
        table(spark, rows, MEMBERSHIP_SCHEMA),
        dict(a=1, b=1, c=1),
        total,
        1.0,
        tolerance=1e-3,
    )
    rates = np.array([row.rate for row in sorted(mix.rates.collect())])
    assert (rates.min(), rates.max()) == (0, 1)
    assert (rates * doc_lengths) @ shares == pytest.approx(
        [total / 3] * 3, abs=1e-3 * total
    )
    assert (rates * doc_lengths) @ shares == pytest.approx(list(mix.expected.values()))


def test_loss_matches_coordinate_descent(spark):
    rng = np.random.default_rng(1)
    shares = rng.dirichlet([1.0, 0.4, 0.2], 40)
    doc_lengths = rng.integers(1, 500, 40)
    tokens = doc_lengths[:, None] * shares
    targets = np.full(3, 0.3 * doc_lengths.sum())
    weights = 1 / tokens.sum(axis=0)
    rates = np.zeros(40)
    for n in list(range(40)) * 2_000:
        step = (
            (targets - rates @ tokens)
            * weights
            @ tokens[n]
            / (tokens[n] ** 2 @ weights)
        )
        rates[n] = np.clip(rates[n] + step, 0, 1)

    rows = [(n, doc_lengths[n], dict(zip("abc", shares[n]))) for n in range(40)]
    with pytest.warns(UserWarning, match="The mix gives"):
        mix = fit_mix(
            table(spark, rows, MEMBERSHIP_SCHEMA),
            dict(a=1, b=1, c=1),
            targets.sum(),
            1.0,
        )
    loss = (np.array(list(mix.expected.values())) - targets) ** 2 @ weights
    assert loss == pytest.approx((rates @ tokens - targets) ** 2 @ weights, rel=0.005)


def test_drops_unweighted_domains_and_ignores_absent_domains(spark):
    mix = fit_mix(
        make_one_hot_memberships(spark, a=30, b=10, c=20), {"a": 1, "b": 1, "absent": 5}
    )
    assert rates_by_domain(mix) == {("a", 1.0), ("b", 3.0), ("c", 0.0)}


def test_warns_on_infeasible_targets(spark):
    with pytest.warns(UserWarning, match="The mix gives"):
        mix = fit_mix(
            make_one_hot_memberships(spark, a=30, b=1),
            {"a": 1, "b": 1},
            total_tokens=300,
        )
    assert rates_by_domain(mix) == {("a", 0.5), ("b", 4.0)}


def test_resampling_repeats_and_drops_whole_rows(spark, as_if_large):
    mix = fit_mix(make_one_hot_memberships(spark, a=3, b=1, c=2), {"a": 1, "b": 1})
    docs_df = documents(
        spark, [*((n, "text") for n in range(6)), (0, "text"), (None, None)]
    )
    resampled_df = mix.resample(docs_df)
    assert resampled_df.columns == docs_df.columns
    expected = [(doc_id, "extra") for doc_id in (0, 0, 1, 2, 3, 3, 3, None)]
    assert to_multiset(resampled_df.select("doc_id", "copies")) == to_multiset(expected)


def test_memberships_for_edge_case_and_mixed_domain_texts(spark, classifier):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(50, 99, SYLLABLES["soft"])),
        (21, "ba ne kr zt"),
    ]
    actual = {
        row.doc_id: row
        for row in classifier.memberships(documents(spark, rows)).collect()
    }
    assert set(actual) == {doc_id for doc_id, _ in rows} - {None}
    assert all(
        sum(row.membership.values()) == pytest.approx(1) for row in actual.values()
    )
    assert actual[0][1:] == actual[1][1:] == (0, dict.fromkeys(SYLLABLES, 0.5))
    assert (actual[3].n_tokens, actual[10].n_tokens) == (2, 30_000)
    assert actual[20].membership["soft"] > 0.99
    assert 0.2 < actual[21].membership["soft"] < 0.8


def test_handles_empty_input_and_empty_training_set(spark, classifier):
    empty_df = documents(spark, [])
    assert (
        fit_mix(classifier.memberships(empty_df), {"soft": 1})
        .resample(empty_df)
        .collect()
        == []
    )
    untrained = fit_domain_classifier(create_local_dataframe(spark, [], EXAMPLE_SCHEMA))
    mix = fit_mix(
        untrained.memberships(documents(spark, [(1, "some text")])), {"soft": 1}
    )
    assert mix.rates.collect() == [(1, 2, {}, 1.0, 1)]


def test_resampling_duplicate_ids_matches_reported_token_counts(spark):
    rows = [(1, 10, {"a": 1.0})] * 4 + [(2, 10, {"b": 1.0})] * 2
    schema = "doc_id bigint, n_tokens bigint, membership map<string, double>"
    mix = fit_mix(
        spark.createDataFrame(rows, schema), {"a": 1, "b": 1}, total_tokens=80
    )
    resampled_df = mix.resample(
        documents(spark, [(doc_id, "text") for doc_id, *_ in rows])
    )
    assert mix.expected == {"a": 40, "b": 40}
    assert to_multiset(resampled_df.select("doc_id")) == to_multiset([(1,), (2,)] * 4)
