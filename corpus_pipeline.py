"""Corpus preprocessing pipeline: filter, deduplicate, resample and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return a subset of ``docs`` with the same schema, so extra input columns cannot cause
name collisions. Every stage treats null text as empty, never truncates text, and returns an empty
DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fillscope import Store, build_session
from fillscope.llm import recipes
from fillscope.llm.exact_dedup import find_exact_duplicates, text_digests
from fillscope.llm.mixing import fit_mix
from fillscope.llm.sampling import filter_kept_documents
from fillscope.llm.simhash import hex_fingerprints, find_near_duplicates
from fillscope.llm.stages import run_stages
from fillscope.plans.scratch import StagingTable
from fillscope.session import size_shuffles


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier for ``sf_dir``, regardless of ID.

    Duplicate rows are either all kept or all dropped.
    """
    return recipes.quality_classifier(spark, sf_dir).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ID and all rows with a null ID."""
    return filter_kept_documents(docs, find_exact_duplicates(docs), text_digests)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each SimHash group.

    One row is kept per fingerprint of that ID. Rows with a null ID are always kept.
    """
    duplicate_groups = find_near_duplicates(
        docs, recipes.SHINGLE_WORDS, recipes.MAX_HAMMING_DISTANCE
    )
    fingerprint_fn = partial(hex_fingerprints, shingle_words=recipes.SHINGLE_WORDS)
    return filter_kept_documents(docs, duplicate_groups, fingerprint_fn)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains to match the target weights.

    Sampling rates are capped at 1 because upsampling would undo the two deduplication stages. Rows
    with the same ID are sampled together, and rows with a null ID are always kept.
    """
    memberships = recipes.train_language_classifier(spark, sf_dir).memberships(docs)
    return fit_mix(memberships, recipes.TARGET_WEIGHTS, max_rate=1.0).resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece IDs and flag whether it round-trips."""
    return recipes.encode_and_verify_pieces(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_to_target_weights", mix_to_targets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Outputs are staged under ``spark.checkpoint.dir``. Only the final output is retained.
    """
    docs = recipes.documents(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        staging_table = StagingTable(stage(spark, docs, sf_dir))
        if previous_table is not None:
            previous_table.discard()
        docs = staging_table.rows
        previous_table = staging_table
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline, saving each stage's output to a store. A rerun resumes the previous run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("store", help="folder for the results")
    options = parser.parse_args(arguments)

    spark = spark or build_session()
    size_shuffles(spark, options.corpus)
    for result in run_stages(STAGES, options.corpus, Store(spark, options.store)):
        print(
            f"{result.name}: {result.rows_out:,} of {result.rows_in:,} rows in {result.folder}"
        )


if __name__ == "__main__":
    main()
