"""Document quality scoring with an additive model over document-level text statistics."""

import math
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from fillscope.llm.batches import TEXT_OR_EMPTY, map_arrow_kernel
from fillscope.llm.sampling import sample_labelled_documents
from fillscope.plans.parallel import repartition_for_decoding

ACCEPTANCE_THRESHOLD = 0.5

# The fraction of a text's bytes in each class is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "markup": b"|<>[]{}\\/",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_lines",
    "finished_lines",
    "compressed_size",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model that uses only the text. Its terms index into ``FEATURES``."""

    model: AdditiveModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) per row.

        Null text is treated as empty, and texts are never truncated. Duplicate rows and null ids
        are scored normally. Empty input returns no rows, and other columns are ignored.
        """
        scored = repartition_for_decoding(docs.select("doc_id", "text")).select(
            "doc_id", self._score_column()
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to rows that :meth:`score` predicts as good, keeping all columns, with no shuffle."""
        return docs.where(self._score_column() >= ACCEPTANCE_THRESHOLD)

    def _score_column(self) -> Column:
        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(extract_text_features(texts)))

        return quality_score(F.expr(TEXT_OR_EMPTY)).alias("score")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> QualityClassifier:
    """Train a classifier for ``labels.quality`` (0 or 1) on at most ``max_examples`` documents.

    Features are extracted on the executors, so the texts are never collected to the driver. Labels
    that are null, have another value or match no document are ignored. With no training examples,
    every text scores 0.5.
    """

    def feature_kernel(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(column) for column in extract_text_features(texts).T]

    examples = sample_labelled_documents(
        docs, labels.where("quality IN (0, 1)"), "quality", max_examples
    )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    table = map_arrow_kernel(
        examples, TEXT_OR_EMPTY, lambda: feature_kernel, schema, keep=["quality"]
    ).toArrow()
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    # Sort the rows so that the fit does not depend on how the input is partitioned.
    rows = rows[np.lexsort(rows.T)]
    return QualityClassifier(fit_additive_model(rows[:, 1:], rows[:, 0], params))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All are language-agnostic and need no word list."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [
        _extract_features(text.as_py(), compressor) for text in texts.cast(pa.binary())
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _extract_features(text: bytes, compressor: zstandard.ZstdCompressor) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    size, word_count, line_count = (
        max(len(sequence), 1) for sequence in (text, words, lines)
    )
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    word_frequencies = Counter(words)
    return [
        *(byte_counts @ _BYTE_CLASS_MATRIX / size),
        math.log1p(len(words)),
        word_lengths.sum() / word_count,
        np.count_nonzero(word_lengths <= 3) / word_count,
        len(word_frequencies) / word_count,
        max(word_frequencies.values(), default=0) / word_count,
        sum(map(eq, words, words[1:])) / word_count,
        len(set(lines)) / line_count,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / line_count,
        min(len(compressor.compress(text)), len(text)) / size,
    ]
