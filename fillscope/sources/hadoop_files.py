"""List and read files through Spark's built-in file source, using the full session configuration.

Used for requester-pays buckets and other locations PyArrow cannot access. Spark holds all paths
for a read on the driver, so folders are listed and files are read in bounded batches.
"""

import re
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns, quoted
from fillscope.functions.frames import create_local_dataframe
from fillscope.paths import Location, input_files
from fillscope.plans.scratch import checkpoint
from fillscope.session import changed_settings

FOLDERS_PER_LISTING = 200
# With at least this many files, listing their folder takes fewer requests than per-file lookups.
MIN_FILES_FOR_LISTING = 8
# Spark loads each file into a single byte array.
MAX_FILE_BYTES = 2_000_000_000

_DATE_FOLDER = re.compile(r"\d{8}")
# Threads share the session, and must not restore each other's settings.
_LISTING_SETTINGS_LOCK = threading.Lock()


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def load_paths(
    spark: SparkSession, paths: Iterable[str], locality: bool = True, **options
) -> DataFrame:
    """Call ``spark.read.load`` on literal paths, using one listing task per core.

    By default Spark starts a task per path, which costs far more than the lookup itself. Setting
    ``locality=False`` also skips fetching each file's block locations.
    """
    num_tasks = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        **({} if locality else {"spark.sql.sources.ignoreDataLocality": "true"}),
    }
    with _LISTING_SETTINGS_LOCK, changed_settings(spark, settings):
        return spark.read.load([*map(literal_path, paths)], **options)


def list_through_hadoop(
    spark: SparkSession, root: str, suffix: str, is_excluded: Callable[[str], bool]
) -> DataFrame:
    """List ``object_key`` and ``size_bytes`` of files under ``root``, skipping excluded entries."""
    root_location = Location(spark, root)
    cores = spark.sparkContext.defaultParallelism
    listings = [
        create_local_dataframe(spark, [], "object_key string, size_bytes bigint")
    ]
    for folders in batched(
        _find_listing_roots(spark, root, suffix, is_excluded), FOLDERS_PER_LISTING
    ):
        binary_files = _read_binary_files(spark, root_location, folders).coalesce(cores)
        # Empty files appear in Spark's file index but produce no rows.
        keys = create_local_dataframe(
            spark, list(zip(_indexed_keys(root_location, binary_files))), "key string"
        )
        file_sizes = keys.join(
            binary_files, keys.key == binary_files.object_key, "left"
        ).select(*aliased_columns(object_key="key", size_bytes="coalesce(length, 0)"))
        listings.append(
            checkpoint(file_sizes.where(F.col("object_key").endswith(suffix)))
        )
    return reduce(DataFrame.union, listings)


def read_through_hadoop(
    root: str, files: DataFrame, num_tasks: int, batch_size: int
) -> DataFrame:
    """Read ``object_key`` and ``content`` for a batch of files. Oversized files get null content.

    Spark pushes the key filter down to its file index, so no other files in a folder are opened.
    """
    spark = files.sparkSession
    has_readable_size = f"size_bytes BETWEEN 1 AND {MAX_FILE_BYTES}"
    skipped_files = files.where(f"NOT {has_readable_size}").select(
        "object_key", *aliased_columns(content="IF(size_bytes = 0, X'', NULL)")
    )
    keys = [
        key for (key,) in files.where(has_readable_size).select("object_key").collect()
    ]
    if not keys:
        return skipped_files
    root_location = Location(spark, root)
    binary_files = _read_binary_files(
        spark, root_location, [f"{root}/{key}" for key in _covering(keys, batch_size)]
    )
    indexed_keys = set(_indexed_keys(root_location, binary_files))
    if missing_keys := set(keys) - indexed_keys:
        raise FileNotFoundError(f"{root}/{min(missing_keys)}")
    if indexed_keys.difference(keys):
        binary_files = binary_files.where(
            f"object_key IN ({', '.join(map(quoted, keys))})"
        )
    return (
        binary_files.select(skipped_files.columns)
        .coalesce(num_tasks)
        .union(skipped_files)
    )


def _covering(keys: Iterable[str], batch_size: int) -> Iterator[str]:
    """Yield the paths to load, collapsing keys into their date folder when enough share one.

    A folder that fills the entire batch is not collapsed, as it would be relisted for every batch.
    """
    keys_by_folder = defaultdict(list)
    for key in keys:
        keys_by_folder[key.rpartition("/")[0]].append(key)
    for folder, folder_keys in keys_by_folder.items():
        is_date_folder = _DATE_FOLDER.fullmatch(folder.rpartition("/")[2])
        if is_date_folder and MIN_FILES_FOR_LISTING <= len(folder_keys) < batch_size:
            yield folder
        else:
            yield from folder_keys


def _find_listing_roots(
    spark: SparkSession, folder: str, suffix: str, is_excluded: Callable[[str], bool]
) -> Iterator[str]:
    """Yield the non-excluded date folders, leaf folders and standalone files under ``folder``."""
    names = Location(spark, folder).names()
    is_file = {name: name.endswith(suffix) and "." in name for name in names}
    if all(is_file.values()) or Location(spark, folder).is_file():
        yield folder
        return
    for name in names:
        if is_excluded(name):
            continue
        if is_file[name] or _DATE_FOLDER.fullmatch(name):
            yield f"{folder}/{name}"
        else:
            yield from _find_listing_roots(
                spark, f"{folder}/{name}", suffix, is_excluded
            )


def _read_binary_files(
    spark: SparkSession, root_location: Location, paths: Iterable[str]
) -> DataFrame:
    files = load_paths(
        spark, paths, locality=False, format="binaryFile", recursiveFileLookup=True
    )
    path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    relative_path = (
        f"substring({path}, {len(root_location.qualified().rstrip('/')) + 2})"
    )
    return files.select("*", *aliased_columns(object_key=relative_path))


def _indexed_keys(root_location: Location, files: DataFrame) -> list[str]:
    root_path = unquote(urlsplit(root_location.tree().uri).path).rstrip("/")
    return [
        unquote(urlsplit(uri).path)[len(root_path) + 1 :] for uri in input_files(files)
    ]
