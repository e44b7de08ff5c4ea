"""Small test DataFrames and brute-force helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.frames import create_local_dataframe

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "bits bucket carried component copies count fingerprint kept matches membership n_tokens node"
    " piece_ids rate row salt scope score site tree value verdict word"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ne ri to lu ka mi so de fa"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 30_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    "it's   we'll 'quoted'\n\n\tend  ",
    "ÄÖÜ äöü ß İ É é non-breaking wide   \u0085 x",
    "emoji 😀😀 漢字かな \x00 nul ​",
    "a  <|endoftext|>b <s> </s> <0x0A>",
    "x" * 3_000,
    LONG_TEXT,
]
# The edge-case texts, followed by a duplicate row and two rows with a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (None, "no id here"),
    (None, None),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    df = create_local_dataframe(spark, list(rows), schema)
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for comparisons that ignore order but not duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
