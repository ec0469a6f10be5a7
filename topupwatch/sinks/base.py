"""Shared sink interfaces and write helpers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETED = "is_deleted"

WriteMode = Literal["append", "upsert", "replace"]


@dataclass(frozen=True)
class TableSpec:
    """A store-independent table definition: name, schema and non-null key columns.

    The remaining fields mainly apply to file-based stores. ``partition_by`` lists the partition columns.
    ``bulky`` marks a table that grows with the log and must not be fully rewritten just to compact small files.
    In a ``sliced`` table, the first partition column is a string and each of its values (a slice)
    can be processed independently.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bulky: bool = False
    sliced: bool = False


class Table(ABC):
    """A table with a single writer.

    Every write accepts an optional idempotency ``token``. A write with the same token as the previous
    write is a no-op, so a stream can safely replay its last micro-batch.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""

    @abstractmethod
    def last_token(self) -> str | None:
        """Return the most recently committed idempotency token, if any."""

    def read_slices(self, partition_values: Collection[str]) -> DataFrame:
        """Read the current rows for the given values of the first partition column."""
        return self.read().where(
            col(self.spec.partition_by[0]).isin(list(partition_values))
        )

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append all rows."""
        self._write_once("append", df, token)

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Insert or update one row per key. A row whose ``is_deleted`` is true deletes its key."""
        self._write_once("upsert", df, token)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Atomically overwrite the table. Readers see the old rows or the new ones, never a mix."""
        self._write_once("replace", df, token)

    @abstractmethod
    def _write(self, mode: WriteMode, df: DataFrame, token: str | None) -> None:
        """Write rows that match the table schema exactly, plus ``is_deleted`` for an upsert."""

    def _write_once(self, mode: WriteMode, df: DataFrame, token: str | None) -> None:
        if token is not None and token == self.last_token():
            # A stateful stream commits its state during evaluation, so a replayed batch must still run.
            df.write.format("noop").mode("append").save()
            return
        columns = self._typed_columns()
        if mode == "upsert":
            columns.append(DELETED if DELETED in df.columns else f"false AS {DELETED}")
        self._write(mode, df.selectExpr(*columns), token)

    def _typed_columns(self) -> list[str]:
        return [
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in self.schema
        ]

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame(
            to_arrow_schema(self.schema).empty_table(), self.schema
        )


class Store(Protocol):
    """A storage backend for tables."""

    def table(self, spec: TableSpec) -> Table:
        """Open a table; the first write creates it."""


def with_deletions(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Combine ``upserts`` with tombstones for ``deletes`` into one upsert batch; their keys must be disjoint."""
    return upserts.withColumn(DELETED, lit(False)).unionByName(
        deletes.withColumn(DELETED, lit(True)), allowMissingColumns=True
    )


def run_parallel_writes(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes as concurrent Spark jobs, and fail if any of them fails."""
    with ThreadPoolExecutor(len(writes) or 1) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()
