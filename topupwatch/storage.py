"""Shared storage utilities: scratch folders, checkpointing and file operations that Spark has no API for.

Paths are resolved through the session's Hadoop configuration, so they can refer to any file system
that Spark can read.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark's placeholder for a null or empty value in a partition folder name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint folder is configured, only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="topupwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_root(spark)}/topupwatch-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it on exit."""
    folder = Folder(spark, scratch_folder(spark))
    folder.create()
    try:
        yield folder.path
    finally:
        folder._files.delete(folder._root, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table inside ``folder``, or in shared storage, and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else scratch_folder(spark)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that is safe to use on a folder where an earlier write was killed."""
    # With Hadoop's default attempt ID, this commit would also publish the killed write's leftover files.
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + uuid.uuid4().int % 10**9
    )


def get_partition_folder_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the Hive-style partition folder name that Spark writes for ``column`` and ``value``."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def partition_value(folder: str) -> str:
    """Parse the value from a partition folder name; the inverse of :func:`get_partition_folder_name`."""
    value = unquote(folder.partition("=")[2])
    return "" if value == _HIVE_DEFAULT_PARTITION else value


class Folder:
    """Hadoop file system operations on a folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List the entry names in ascending order."""
        if not self._files.exists(self._root):
            return []
        # Concatenate the paths in the JVM to avoid two Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._root)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not use Hadoop's defaults."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def create(self, name: str = "") -> None:
        """Create the folder or the named subfolder, including any missing parents."""
        self._files.mkdirs(self._entry(name))

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders. The file must not already exist."""
        self._files.create(self._entry(name), False).close()

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system."""
        if not self._files.rename(self._entry(name), target._entry(name)):
            raise OSError(f"Cannot move {self.path}/{name} to {target.path}.")

    def moves_atomically(self) -> bool:
        """Return whether folder renames are atomic. Object stores copy the files one by one."""
        return self._files.getUri().getScheme() in ("file", "hdfs")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
