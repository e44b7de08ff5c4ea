import math

import numpy as np
import pytest

from fillscope.llm import queries
from fillscope.llm.whitening import fit_whitening
from tests.llm.rows import table

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan] * 3,
    [0.0, math.inf, 1.0],
    [-math.inf] * 3,
]


def vectors(spark, rows, element_type: str = "double"):
    embeddings = rows.tolist() if isinstance(rows, np.ndarray) else rows
    return table(
        spark, enumerate(embeddings), f"vec_id bigint, embedding array<{element_type}>"
    )


def assert_matches_numpy(
    spark, data_dir: str, valid_rows: list[tuple], components: int
) -> None:
    valid_rows = sorted(valid_rows)
    count = len(valid_rows)
    quantized = (
        np.floor(64 * np.array([vector for _, vector in valid_rows])).astype(int)
        + 1_000_000
    )
    scaled_deviations = count * quantized - quantized.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        (scaled_deviations / count).T @ (scaled_deviations / count) / count
    )
    top_indices = np.argsort(-variances)[:components]
    whitened = (
        scaled_deviations
        / count
        @ eigenvectors[:, top_indices]
        / np.sqrt(variances[top_indices])
    )

    result_df = queries.whitened_embeddings(spark, data_dir)
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_dtypes
    result_pdf = result_df.toPandas().sort_values(["component", "vec_id"])
    actual = {
        column: result_pdf[column].to_numpy().reshape(components, count).T
        for column in result_pdf
    }
    assert (actual["vec_id"].T == [vec_id for vec_id, _ in valid_rows]).all()
    assert (actual["component"] == np.arange(components) + 1).all() and (
        actual["n"] == count
    ).all()
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * whitened).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - whitened).max() < 1e-10
    assert np.allclose(
        actual["explained"], variances[top_indices] / variances.sum(), 1e-13, 0
    )
    assert (
        result_pdf.identity_error.nunique() == 1
        and result_pdf.identity_error.max() < 1e-13
    )


def test_whitened_sample_embeddings_match_numpy(spark, data_dir, corpus_sql):
    rows = corpus_sql.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    assert_matches_numpy(spark, data_dir, rows, components=32)


def test_drops_invalid_vectors_and_keeps_duplicate_rows(spark, as_if_large, tmp_path):
    valid_rows = list(
        enumerate(np.random.default_rng(0).normal(size=(40, 3)).astype("f4").tolist())
    )
    valid_rows += valid_rows[:1] * 20
    invalid_vectors = [*INVALID_VECTORS, [1.0, 2.0], [3e38, 0.0, 0.0]]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=100)]
    embeddings_df = table(spark, rows, "vec_id bigint, embedding array<float>")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_numpy(spark, str(tmp_path), valid_rows, components=3)


def test_preserves_low_variance_components_of_ill_conditioned_data(spark):
    rng = np.random.default_rng(1)
    scales = np.logspace(0, -11, 12)
    rows = (
        rng.normal(size=(3_000, 12))
        * scales
        @ np.linalg.qr(rng.normal(size=(12, 12))).Q
    )
    expected = np.linalg.svd(rows - rows.mean(axis=0), compute_uv=False) ** 2 / len(
        rows
    )
    assert not np.allclose(
        np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1], expected, 0.5, 0
    )

    model = fit_whitening(vectors(spark, rows))
    assert np.allclose(model.variances, expected, 1e-5, 0)
    assert model.identity_error(vectors(spark, rows)) < 1e-4
    assert model.passes > 3


@pytest.mark.parametrize("count", [3, 500])
def test_component_count_equals_rank_for_rank_deficient_data(spark, count):
    independent = np.random.default_rng(2).normal(size=(count, 3))
    rows = np.column_stack(
        [
            independent,
            independent[:, 0] - 2 * independent[:, 1],
            np.tile([0.1, 0], (count, 1)),
        ]
    )
    model = fit_whitening(vectors(spark, rows))
    rank = min(count - 1, 3)
    expected = np.linalg.svd(rows - rows.mean(axis=0), compute_uv=False) ** 2 / count
    assert len(model.variances) == rank and np.allclose(
        model.variances, expected[:rank], 1e-13, 0
    )
    assert model.identity_error(vectors(spark, rows)) < 1e-13


def test_model_transforms_unseen_vectors_and_preserves_columns(spark):
    rng = np.random.default_rng(3)
    train, holdout = rng.normal(5, [1, 2, 3], (2, 200, 3))
    model = fit_whitening(vectors(spark, train), max_components=2)
    assert model.passes == 3 and (model.components.max(axis=1) > 0.9).all()
    holdout_df = vectors(spark, [*holdout.tolist(), *INVALID_VECTORS]).selectExpr(
        "*", "0 AS whitened"
    )
    result_df = model.apply(holdout_df.replace(0, None, "vec_id")).orderBy("vec_id")
    expected = (
        (holdout - train.mean(axis=0)) @ model.components.T / np.sqrt(model.variances)
    )
    assert result_df.columns == holdout_df.columns
    assert np.allclose([row.whitened for row in result_df.collect()], expected)
    expected_error = np.abs(np.cov(expected.T, bias=True) - np.eye(2)).max()
    assert model.identity_error(holdout_df) == pytest.approx(expected_error)
    assert model.identity_error(holdout_df.limit(0)) == 1


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [[0.1, 0.7]], [[0.1, 0.7]] * 49])
def test_zero_variance_yields_no_components(spark, tmp_path, rows):
    assert not len(fit_whitening(vectors(spark, rows)).variances)
    vectors(spark, rows, "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_whitening_handles_repeated_eigenvalues(spark):
    unit_vectors_df = vectors(spark, np.vstack([np.eye(4), -np.eye(4)]))
    model = fit_whitening(unit_vectors_df)
    assert (
        np.allclose(model.explained, 0.25)
        and model.identity_error(unit_vectors_df) < 1e-14
    )
