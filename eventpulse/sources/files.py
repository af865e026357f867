"""File system helpers for any Hadoop-compatible file system."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventpulse.session import configured

# Spark's default, INT96, is slower to write and has no statistics for predicate pushdown.
PARQUET_TIMESTAMP_OPTIONS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class Folder:
    """A path on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden staging folder, which is deleted on exit unless it was moved."""
        staging_dir = self / f"_staged-{uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    @property
    def uri(self) -> str:
        """The fully qualified URI, with the scheme and host resolved by Hadoop."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def file_size(self) -> int | None:
        """Return the size in bytes if the path is a file, otherwise None."""
        status = self._system.getFileStatus(self._location)
        return status.getLen() if status.isFile() else None

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system, such as a disk or NFS."""
        return self._system.getUri().getScheme() == "file"

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden ones as Spark's readers do."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        statuses = self._system.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`, making all of its files visible to readers at once."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise FileExistsError(
                f"cannot publish {target.path}; is another job writing there?"
            )

    def remove(self) -> None:
        """Recursively delete the folder. Use only on folders the caller created in this run."""
        self._system.delete(self._location, True)

    def write_parquet(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write `rows` as Parquet to this folder, which must not exist yet."""
        with configured(rows.sparkSession, PARQUET_TIMESTAMP_OPTIONS):
            rows.write.options(**(options or {})).partitionBy(*partition_by).parquet(
                self.path
            )

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str | None:
        location = (self / name)._location
        if not self._system.exists(location):
            return None
        stream = self._system.open(location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)
