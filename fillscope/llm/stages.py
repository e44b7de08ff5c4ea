"""Pipeline runner that resumes an interrupted job after its last completed stage."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fillscope.llm.tables import read_table
from fillscope.paths import Location
from fillscope.storage.store import Store, Table

StageFunction = Callable[[SparkSession, DataFrame, str], DataFrame]

# Store metadata key. Its value is the corpus directory followed by the completed stage names.
_HISTORY_KEY = "corpus_history"


@dataclass(frozen=True)
class StageResult:
    """A stage's input and output row counts, and the ``folder`` with its plain Parquet output."""

    name: str
    rows_in: int
    rows_out: int
    folder: str


def run_stages(
    stages: Sequence[tuple[str, StageFunction]], data_dir: str, store: Store
) -> list[StageResult]:
    """Run the stages on the documents in ``data_dir``, committing each output under its stage name.

    Stages that are already committed are skipped, so the corpus must not change between attempts.
    Raises ``ValueError`` if the store holds a run with a different directory or different stages.
    """
    spark = store.spark
    stage_names = [name for name, _ in stages]
    if len(set(stage_names)) < len(stage_names):
        raise ValueError("Every stage needs a name of its own")
    expected_history = [Location(spark, data_dir).qualified(), *stage_names]
    history = store.snapshot().notes.get(_HISTORY_KEY, [])
    if any(actual != expected for actual, expected in zip(history, expected_history)):
        raise ValueError(f"{store.root} holds another run: {', '.join(history)}")

    docs = read_table(spark, data_dir, "documents")
    results = []
    rows_in = docs.count()
    for stage_number, (name, stage) in enumerate(stages, start=1):
        table = Table(name)
        with store.transaction() as txn:
            if stage_number >= len(history):
                txn.replace(table, stage(spark, docs, data_dir))
                txn.notes[_HISTORY_KEY] = expected_history[: stage_number + 1]
        docs = txn.read(table)
        results.append(StageResult(name, rows_in, docs.count(), *txn.folders(table)))
        rows_in = results[-1].rows_out
    return results
