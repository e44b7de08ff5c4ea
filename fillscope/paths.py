"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop configuration, so they work on any storage Spark can access. Only
:class:`FolderHandle`, which is used inside tasks, goes through PyArrow.
"""

import uuid
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem, S3FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession

from fillscope.access import S3_PREFIX, S3_SCHEMES, BucketSettings

# Non-S3 schemes that PyArrow supports, mapped to their Hadoop credential config prefixes.
_ARROW_SCHEMES = {
    "file": (),
    "hdfs": (),
    "gs": ("fs.gs.auth.", "google.cloud.auth."),
    "abfs": ("fs.azure.account.",),
    "abfss": ("fs.azure.account.",),
}
_CREDENTIAL_PROVIDER_SETTING = "hadoop.security.credential.provider.path"


@dataclass(frozen=True)
class FolderHandle:
    """A handle for opening a folder in a task. Contains credentials; never store it in a column."""

    uri: str
    bucket_options: dict | None = field(default=None, repr=False)

    def open(self) -> FileSystem:
        """Return a PyArrow file system rooted at the folder."""
        if self.bucket_options is None:
            fs, path = FileSystem.from_uri(self.uri)
        else:
            fs = S3FileSystem(**self.bucket_options)
            path = unquote(self.uri.partition("://")[2])
        return SubTreeFileSystem(path, fs)


class Location:
    """A file or folder on a local file system, distributed file system or object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._to_path(self._path, name))

    def qualified(self) -> str:
        """Return the fully qualified path, as it appears in Spark's file listings."""
        return self._files.makeQualified(self._path).toString()

    def tree(self) -> FolderHandle:
        """Return a handle for use in tasks, with the session's bucket endpoint and credentials."""
        bucket = self._bucket()
        return FolderHandle(
            quote(self.qualified(), safe=":/@"), bucket and bucket.arrow_options()
        )

    def needs_hadoop(self) -> bool:
        """Return whether access requires a file system or setting that PyArrow does not support."""
        if bucket := self._bucket():
            return bucket.needs_hadoop() or bool(
                self._settings.get(_CREDENTIAL_PROVIDER_SETTING)
            )
        prefixes = _ARROW_SCHEMES.get(self._files.getUri().getScheme())
        return prefixes is None or any(map(self._settings.getPropsWithPrefix, prefixes))

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def size_bytes(self) -> int:
        """Return the file size or recursive folder size, or 0 if the path does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children; empty if it does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Concatenate in the JVM to avoid three Py4J calls per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(line.rpartition("/")[2] for line in listing.splitlines())

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._to_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the folder, or raise ``FileExistsError`` if the target exists."""
        source, target = (
            self._to_path(self._path, entry) for entry in (name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())

    def _bucket(self) -> BucketSettings | None:
        uri = self._files.getUri()
        if uri.getScheme() not in S3_SCHEMES:
            return None
        settings = dict(self._settings.getPropsWithPrefix(S3_PREFIX))
        return BucketSettings(settings, uri.getAuthority())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


class OwnedFolder(Location):
    """A folder that did not exist before this run. Only these locations can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path
        self._new_array = spark.sparkContext._gateway.new_array

    def hand_over(self, name: str, target: str) -> None:
        """Move a file from this folder to ``target``, overwriting any existing file."""
        options = self._new_array(self._java("org.apache.hadoop.fs.Options$Rename"), 1)
        options[0] = self._java("org.apache.hadoop.fs.Options$Rename").OVERWRITE
        paths = self._to_path(self._path, name), self._to_path(target)
        self._java("org.apache.hadoop.fs.FileUtil").rename(self._files, *paths, options)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark process exits."""
        self._files.deleteOnExit(self._path)


def input_files(df: DataFrame) -> list[str]:
    """Fetch ``df.inputFiles()`` from the JVM in bulk, avoiding two Py4J calls per file."""
    predef = getattr(df.sparkSession._jvm, "scala.Predef")
    listing = predef.genericWrapArray(df._jdf.inputFiles()).mkString("\n")
    return listing.split("\n") if listing else []
