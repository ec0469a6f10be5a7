"""An append-only Parquet dataset partitioned by arrival date, compatible with any Parquet reader."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topupwatch.storage import Folder, create_append_writer

_DATE_PREFIX = "arrival_date="


def get_arrival_range(df: DataFrame) -> tuple[datetime, datetime] | None:
    """Return the minimum and maximum ``arrived_at``, or ``None`` if there are no values."""
    start, end = df.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    return None if start is None else (start, end)


@dataclass(frozen=True)
class ArrivalLog:
    """A table partitioned by ``arrival_date``. Its schema, ``columns``, must include ``arrived_at``.

    Duplicates of a message have the same arrival time, so deduplicating a batch against stored rows
    only requires reading that batch's time range.
    """

    spark: SparkSession
    path: str
    columns: str

    def append(self, df: DataFrame) -> None:
        """Append rows. Not atomic: an interrupted write may leave partial output."""
        dated_df = df.withColumn("arrival_date", col("arrived_at").cast("date"))
        create_append_writer(dated_df).partitionBy("arrival_date").parquet(self.path)

    def is_empty(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self.dates()

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read_dates(self.dates())

    def during(
        self, time_range: tuple[datetime, datetime], margin: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read rows that arrived within the inclusive time range, extended by ``margin`` on both sides.

        Other date partitions are pruned before file listing, and Parquet statistics skip out-of-range files.
        """
        start, end = time_range
        start, end = start - min(margin, start - datetime.min), end + min(
            margin, datetime.max - end
        )
        dates = [
            date
            for date in self.dates()
            if start.date().isoformat() <= date <= end.date().isoformat()
        ]
        return self._read_dates(dates).where(
            col("arrived_at").between(start.isoformat(), end.isoformat())
        )

    def dates(self) -> list[str]:
        """List the arrival dates in ascending order, as ``yyyy-MM-dd``."""
        names = Folder(self.spark, self.path).names()
        return [
            name.removeprefix(_DATE_PREFIX)
            for name in names
            if name.startswith(_DATE_PREFIX)
        ]

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given data files or partition directories."""
        reader = self.spark.read.schema(f"{self.columns}, arrival_date date")
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def _read_dates(self, dates: list[str]) -> DataFrame:
        return self.read_paths([f"{self.path}/{_DATE_PREFIX}{date}" for date in dates])
