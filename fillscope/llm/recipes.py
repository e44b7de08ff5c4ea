"""Corpus preparation settings and models shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns
from fillscope.llm.domains import DomainClassifier, fit_domain_classifier
from fillscope.llm.quality import QualityClassifier, fit_quality_classifier
from fillscope.llm.sampling import sample_labelled_documents
from fillscope.llm.sentence_pieces import encode_pieces
from fillscope.llm.tables import read_table
from fillscope.llm.url_rules import Rule

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_COSINE = 0.93
WHITENED_COMPONENTS = 32
# Quantize an embedding element to units of 1/64, with an offset of one million.
FIXED_POINT = "IF(abs(entry) < 1.4e17D, floor(64 * double(entry)) + 1000000, NULL)"
# Hold out a third of the documents for evaluation; their labels are never used for training.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Target fraction of tokens for each language in the mix.
TARGET_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the corpus's quality labels, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({IS_HELD_OUT})")
    return fit_quality_classifier(documents(spark, data_dir), labels)


def train_language_classifier(
    spark: SparkSession, data_dir: str, max_examples: int = 10_000
) -> DomainClassifier:
    """Train a language classifier on at most ``max_examples`` reviewed documents.

    Reviewed documents are those with a row in ``labels``; only their ``lang`` is trusted. Languages
    without a target weight are grouped into a single 'other' domain.
    """
    docs = documents(spark, data_dir)
    domain = F.when(~docs.lang.isin(list(TARGET_WEIGHTS)), "other").otherwise(docs.lang)
    reviewed = docs.select("doc_id", domain.alias("domain")).join(
        read_table(spark, data_dir, "labels"), "doc_id", "left_semi"
    )
    return fit_domain_classifier(
        sample_labelled_documents(docs, reviewed, "domain", max_examples)
    )


def encode_and_verify_pieces(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``round_trip`` decoding check."""
    count_cols = aliased_columns(n_pieces="bigint(size(piece_ids))")
    return encode_pieces(docs, verify=True).select(
        "doc_id", "piece_ids", *count_cols, "round_trip"
    )
