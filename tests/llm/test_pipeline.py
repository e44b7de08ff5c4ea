import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fillscope.llm import recipes
from fillscope.llm.mixing import fit_mix
from fillscope.llm.tables import read_table
from fillscope.plans.scratch import StagingTable
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    to_multiset,
    documents,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus_dir(spark, data_dir, tmp_path_factory) -> str:
    """Write the sample corpus plus a near-duplicate of each long document and return the path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    docs = recipes.documents(spark, data_dir)
    column_updates = {
        "doc_id": docs.doc_id + 10**9,
        "text": F.concat("text", F.lit(" end.")),
    }
    near_duplicates_df = docs.where("length(text) > 10000").withColumns(column_updates)
    docs.union(near_duplicates_df).write.parquet(f"{output_dir}/documents.parquet")
    read_table(spark, data_dir, "labels").write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    """Return the input and each stage's output as pandas DataFrames indexed by doc_id."""
    dfs = [recipes.documents(spark, corpus_dir)]
    for stage in STAGES.values():
        dfs.append(StagingTable(stage(spark, dfs[-1], corpus_dir)).rows)
    assert all(df.columns == dfs[0].columns for df in dfs[:-1])
    return [df.toPandas().set_index("doc_id", verify_integrity=True) for df in dfs]


def test_stages_filter_deduplicate_mix_and_encode(outputs, corpus_sql):
    source, accepted, exact_deduped, near_deduped, mixed, encoded = outputs
    assert (
        set(source.index)
        > set(accepted.index)
        > set(exact_deduped.index)
        > set(near_deduped.index)
    )
    assert set(near_deduped.index) > set(mixed.index) == set(encoded.index)
    assert mixed.equals(source.loc[mixed.index])

    labels = (
        corpus_sql.sql("SELECT doc_id, quality FROM labels")
        .df()
        .set_index("doc_id")
        .quality
    )
    assert (labels.index.isin(accepted.index) == labels).mean() > 0.97
    assert exact_deduped.text.is_unique and set(exact_deduped.text.str.lower()) == set(
        accepted.text.str.lower()
    )
    word_counts = mixed.text.str.split().str.len().groupby(mixed.lang).sum()
    assert dict(word_counts / word_counts.sum()) == pytest.approx(
        recipes.TARGET_WEIGHTS, abs=0.05
    )
    assert encoded.round_trip.all()


def test_run_matches_stage_by_stage_output(spark, corpus_dir, outputs):
    result_df = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "n_pieces")
    assert to_multiset(result_df) == to_multiset(outputs[-1].n_pieces.items())


def test_cli_writes_each_stage_as_plain_parquet(
    spark, corpus_dir, outputs, tmp_path, capsys
):
    corpus_pipeline.main([corpus_dir, str(tmp_path)], spark)
    lines = capsys.readouterr().out.splitlines()
    for line, name, before, after in zip(
        lines, STAGES, outputs[:-1], outputs[1:], strict=True
    ):
        summary, output_dir = line.split(" rows in ")
        assert summary == f"{name}: {len(after):,} of {len(before):,}"
        assert to_multiset(
            spark.read.parquet(output_dir).select("doc_id")
        ) == to_multiset(zip(after.index))


def expected_rows(spark, stage: str, docs, data_dir: str) -> list:
    """Return the edge-case rows a filtering stage must keep, based on the models' own outputs."""
    rows = docs.collect()
    if stage == "quality_classifier":
        reindexed_df = documents(spark, enumerate(row.text for row in rows))
        scores = sorted(
            recipes.quality_classifier(spark, data_dir).score(reindexed_df).collect()
        )
        return [row for row, scored in zip(rows, scores) if scored.score >= 0.5]
    if stage == "mix_to_target_weights":
        memberships = recipes.train_language_classifier(spark, data_dir).memberships(
            docs
        )
        rates_df = fit_mix(memberships, recipes.TARGET_WEIGHTS, max_rate=1.0).rates
        copies_by_id = dict(rates_df.select("doc_id", "copies").collect())
        return [row for row in rows if copies_by_id.get(row.doc_id, 1)]
    # The first texts are null, empty and blank. Two count as exact duplicates, and none has a word.
    dropped_ids = {"exact_dedup": (0,), "simhash_near_dedup": (1, 2)}[stage]
    return [row for row in set(rows) if row.doc_id not in dropped_ids]


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, data_dir, side_by_side, name
):
    def check_stage(name: str) -> None:
        docs = documents(spark, EDGE_CASE_ROWS).withColumns(
            {"lang": F.lit(None).cast("string"), "odd.name": F.lit(1)}
        )
        result_df = STAGES[name](spark, docs, data_dir)
        if name == "sentencepiece":
            assert to_multiset(result_df.select("doc_id")) == to_multiset(
                docs.select("doc_id")
            )
        else:
            assert result_df.columns == docs.columns
            assert to_multiset(result_df) == to_multiset(
                expected_rows(spark, name, docs, data_dir)
            )
        assert STAGES[name](spark, docs.limit(0), data_dir).collect() == []

    side_by_side(check_stage)


def test_dedup_keeps_one_row_per_duplicate_group(spark, data_dir, as_if_large):
    rows = [
        (1, LONG_TEXT),
        (2, LONG_TEXT.upper()),
        (3, LONG_TEXT + " more"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, generate_text(6, 50))] * 2 + [(None, generate_text(7, 50))]
    exact_deduped_df = StagingTable(
        corpus_pipeline.drop_exact_copies(spark, documents(spark, rows), data_dir)
    ).rows
    assert to_multiset(exact_deduped_df.select("doc_id")) == to_multiset(
        [(2,), (3,), (5,), (6,), (None,)]
    )
    near_deduped_df = corpus_pipeline.drop_near_copies(
        spark, exact_deduped_df, data_dir
    )
    assert to_multiset(near_deduped_df.select("doc_id")) == to_multiset(
        [(2,), (5,), (6,), (None,)]
    )


def test_rows_with_same_id_are_deduplicated_by_text(spark, data_dir):
    rows = [(1, "same text"), (1, "other text"), (2, "same text"), (2, "a third")]
    docs = documents(spark, [*rows, (5, "Case"), (5, "case")])
    for stage, dropped_row in (
        ("exact_dedup", rows[0]),
        ("simhash_near_dedup", rows[2]),
    ):
        result_df = STAGES[stage](spark, docs, data_dir).select("doc_id", "text")
        assert to_multiset(result_df) == to_multiset(
            [*rows, (5, "Case")]
        ) - to_multiset([dropped_row])
