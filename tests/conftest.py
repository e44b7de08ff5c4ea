import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import count

import pyarrow.dataset as ds
import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from fillscope import Store, build_session
from fillscope.paths import Location
from fillscope.plans.lookup import BROADCAST_LIMIT_SETTING
from fillscope.session import changed_settings
from fillscope.storage.store import Snapshot, Transaction
from tests.outages import Outages

# Force small tables through the large-data code paths: many partitions and no lookup broadcast.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m -XX:TieredStopAtLevel=1"
        " -XX:ReservedCodeCacheSize=400m",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with changed_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def finished_checks() -> dict[str, dict[str, Future]]:
    return {}


@pytest.fixture
def side_by_side(request, finished_checks):
    """Run a check concurrently across the cases of a test parametrized by ``name``.

    A single small query leaves most cores idle, so the first case runs the check for all selected
    cases in a thread pool. Each case then reports its own result.
    """

    def run(check: Callable[[str], None]) -> None:
        test_name = request.function.__name__
        if test_name not in finished_checks:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                finished_checks[test_name] = {
                    name: pool.submit(check, name) for name in names
                }
        finished_checks[test_name][request.node.callspec.params["name"]].result()

    return run


class Stopped(Exception):
    """Simulates a job being killed."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that injects a single failure just before the n-th commit from now."""

    def inject_failure(n: int) -> None:
        original_publish = Location.publish_text
        commit_counter = count(1)

        def publish_or_fail(*args) -> None:
            if next(commit_counter) == n:
                raise Stopped
            original_publish(*args)

        monkeypatch.setattr(Location, "publish_text", publish_or_fail)

    return inject_failure


@pytest.fixture
def outages(tmp_path, monkeypatch) -> Outages:
    return Outages(tmp_path / "outages", monkeypatch)


class Work:
    """Tracks the Spark stages run since this object was created."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._start = self._new_stage()

    def most_tasks(self) -> int:
        """Return the maximum task count of any tracked stage."""
        stage_ids = range(self._start, self._new_stage())
        stages = map(self._context.statusTracker().getStageInfo, stage_ids)
        return max(stage.numTasks for stage in stages if stage)

    def _new_stage(self) -> int:
        return (
            self._context.range(1, numSlices=1)
            .map(lambda _: TaskContext.get().stageId())
            .sum()
        )


@pytest.fixture
def work(spark) -> Iterator[Work]:
    """Track task counts, using a cluster's parallel listing threshold and small input partitions."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "32",
        "spark.sql.files.maxPartitionBytes": "4m",
    }
    with changed_settings(spark, settings):
        yield Work(spark)


class Reads:
    """Tracks the row counts (``rows``) and day partitions (``days``) of folders read, per table."""

    def __init__(self):
        self.rows, self.days = Counter(), defaultdict(set)

    def forget(self) -> None:
        self.rows.clear()
        self.days.clear()


@pytest.fixture
def reads(monkeypatch) -> Reads:
    tracker, original_read = Reads(), Snapshot._read

    def record_and_read(snapshot, table, folders):
        for folder in folders:
            tracker.rows[table.name] += ds.dataset(
                f"{snapshot.root}/{folder}"
            ).count_rows()
            if (day := folder.partition("/day=")[2]).isdigit():
                tracker.days[table.name].add(int(day))
        return original_read(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "_read", record_and_read)
    return tracker


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[set[str]]:
    """Record the input columns of each shuffle planned for a checkpoint or a store write."""
    shuffle_columns = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = Transaction._write

    def record_shuffles(df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan):
            shuffle_columns.append(set(re.findall(r"(\w+)#", columns)))
        return df

    def record_and_write(txn, table, df, *args):
        return original_write(txn, table, record_shuffles(df), *args)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_shuffles(df))
    )
    monkeypatch.setattr(Transaction, "_write", record_and_write)
    return shuffle_columns
