"""File system access through Hadoop on the driver and Arrow on executors."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from barloom.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


class Folder:
    """A path resolved using the Spark session's Hadoop file system configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme, which resolves identically on every executor."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._hadoop_path))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.location}")


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to an Arrow file system and path. Does not require a Spark session."""
    scheme, _, path = (
        ("file", "", location) if location.startswith("/") else location.partition(":")
    )
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for binary reading without decompressing it."""
    file_system, path = resolve_file_system(location)
    return file_system.open_input_file(path)


def create_file(location: str) -> pa.NativeFile:
    """Open an output stream to a file, creating its parent directory if needed."""
    file_system, path = resolve_file_system(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)
