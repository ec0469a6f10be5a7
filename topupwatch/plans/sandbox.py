"""An isolated environment for running jobs against a folder of captured tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from topupwatch.reports.broker import current_offsets
from topupwatch.sinks.base import TableSpec
from topupwatch.sinks.parquet import ParquetStore
from topupwatch.sinks.tables import OFFSETS
from topupwatch.sources.archive import Archive
from topupwatch.storage import scratch_folder, temporary_folder
from topupwatch.streaming.runtime import Run

CONSUMER_GROUP = "monitor"


class Sandbox:
    """An empty store and checkpoint location in a new shared folder. The captured tables are never modified."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.archive = Archive(spark, folder)
        self.path = scratch_folder(spark)
        self.store = ParquetStore(spark, f"{self.path}/tables")

    @contextmanager
    def log_files(self, condition: Column | str = "true") -> Iterator[str]:
        """Yield a temporary folder of JSON Lines files containing the lines that match ``condition``."""
        with temporary_folder(self.spark) as folder:
            yield self.archive.export_log_files(f"{folder}/logs", condition)

    @cached_property
    def province_file(self) -> str:
        """Path to a text export of the captured province lines."""
        return self.archive.export_province_file(f"{self.path}/provinces")

    def stream(self) -> DataFrame:
        """Return all captured messages as a streaming DataFrame."""
        return self.archive.message_source().stream(self.spark)

    def run(self) -> Run:
        """Return a run configuration that processes all available input and then stops."""
        return Run(f"{self.path}/checkpoint", batch_seconds=None)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table from the sandbox store."""
        return self.store.table(spec).read()

    def copy_stored(self, source_table: str, spec: TableSpec) -> None:
        """Seed a sandbox table from a table captured from an earlier deployment."""
        self.store.table(spec).replace(
            self.archive.table(source_table).withColumnRenamed("hour_key", "hour")
        )

    def copy_offsets(self) -> None:
        """Seed the offset store with each consumer group's latest captured commits."""
        committed_offsets = current_offsets(
            self.archive.table("offset_commits")
        ).withColumn("written_by", lit(None))
        self.store.table(OFFSETS).replace(committed_offsets)
