"""The message landing table, which supports streaming appends concurrently with batch compaction."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topupwatch.sinks.arrivals import ArrivalLog
from topupwatch.sinks.parquet import ParquetStore, PartitionedParquetTable
from topupwatch.sinks.tables import LANDED_COLUMNS, COMPACTED_MESSAGES

# Row kinds in the compacted table: a message, totals of expired messages, or a compacted source file's name.
MESSAGE = "message"
TOTALS = "totals"
FILE = "file"


@dataclass(frozen=True)
class LandedMessagesTable(ArrivalLog):
    """A table made up of appended files and their compacted data under ``_settled``.

    One atomic write stores a date's retained messages, the totals of its expired messages and the names of
    the compacted source files, keeping all three consistent. Files appended during compaction are not included.
    """

    columns: str = LANDED_COLUMNS

    @property
    def settled(self) -> PartitionedParquetTable:
        """The compacted table, partitioned by arrival date."""
        return self._store().table(COMPACTED_MESSAGES)

    def dates(self) -> list[str]:
        return sorted({*super().dates(), *self.settled.slices()})

    def settled_rows(self, kind: str, dates: list[str]) -> DataFrame:
        """Read the compacted rows of one kind for the given dates."""
        df = self.settled.read_slices(dates).where(col("kind") == kind)
        return df.withColumn("arrival_date", col("arrival_date").cast("date"))

    def appended_files(self, dates: list[str]) -> tuple[list[str], list[str]]:
        """Return the paths of the appended files for the given dates as ``(uncompacted, compacted)``."""
        paths = (
            super()._read_dates(sorted(set(dates) & set(super().dates()))).inputFiles()
        )
        compacted_names = {
            name
            for (name,) in self.settled_rows(FILE, dates).select("file_name").collect()
        }
        uncompacted_paths = [
            path for path in paths if relative_name(path) not in compacted_names
        ]
        return uncompacted_paths, [
            path for path in paths if relative_name(path) in compacted_names
        ]

    def superseded_paths(self) -> list[str]:
        """List files and directories that new reads no longer need. Deletion is left to a retention job."""
        return self.appended_files(self.dates())[1] + self._store().superseded_paths()

    def _read_dates(self, dates: list[str]) -> DataFrame:
        if not set(dates) & set(self.settled.slices()):
            return super()._read_dates(dates)
        uncompacted_df = self.read_paths(self.appended_files(dates)[0])
        return uncompacted_df.unionByName(
            self.settled_rows(MESSAGE, dates).select(*uncompacted_df.columns)
        )

    def _store(self) -> ParquetStore:
        return ParquetStore(self.spark, f"{self.path}/_settled")


def relative_name(path: str) -> str:
    """Return a file's partition directory and name, since one write reuses a file name across partitions."""
    return "/".join(path.split("/")[-2:])
