"""Tables stored as Parquet folders on shared storage.

Existing files are immutable. Each write adds a ``write=<name>`` folder and then, as its last step,
an empty commit marker under ``_done``; readers ignore folders without a marker. Writes are therefore
atomic, even on an object store, and an upsert writes only the changed rows. Reads return the
latest row for each key since the last full overwrite (merge-on-read).

A write lists only the latest markers and compacts the latest folders once they exceed a threshold,
so its cost does not grow with the table's history.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from topupwatch.sinks.base import DELETED, Table, TableSpec, WriteMode
from topupwatch.storage import Folder, get_partition_folder_name, partition_value

COMPACT_AFTER_WRITES = 30

# Maximum number of times a row of a ``bulky`` table is compacted. This bounds the size of a compaction.
_MERGE_LEVELS = 2


class _WriteId(NamedTuple):
    """The components of a write's name. Names sort in write order.

    A compacted write has a ``level`` above 0 and supersedes earlier writes from sequence number ``since`` onward.
    """

    number: str
    mode: str
    attempt: str
    token: str
    level: str = "0"
    since: str = ""

    @property
    def name(self) -> str:
        return "_".join(self if self.since else self[:4])

    @property
    def folder(self) -> str:
        return f"write={self.name}"

    @property
    def mark(self) -> str:
        # Store 1,000 markers per folder so that listing the latest ones stays fast as the history grows.
        return f"{self.number[:-3]}/{self.name}"


class ParquetTable(Table):
    """A Parquet table stored under ``path``."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        super().__init__(spark, spec)
        self.path = path

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._live_rows(
            {write.folder: write for write in _get_active_writes(self._marks())}
        )

    def last_token(self) -> str | None:
        latest = next(self._marks(), None)
        return latest.token if latest and latest.token else None

    def compact(self) -> None:
        """Rewrite the table as a single write to reduce the file count and avoid merging on read."""
        self.replace(self.read())

    def _write(self, mode: WriteMode, rows: DataFrame, token: str | None) -> None:
        self._commit(self._stage(mode, rows, token))
        for level in range(_MERGE_LEVELS):
            level_writes = takewhile(
                lambda write: write.level == str(level),
                _get_active_writes(self._marks()),
            )
            candidates = list(islice(level_writes, COMPACT_AFTER_WRITES + 1))
            if len(candidates) <= COMPACT_AFTER_WRITES:
                return
            if not self.spec.bulky:
                self.compact()
                return
            self._merge(
                [write for write in candidates if write.mode != "replace"], level + 1
            )

    def _merge(self, writes: list[_WriteId], level: int) -> None:
        df = self._newest_rows({write.folder: write for write in writes}).hint(
            "rebalance", *self.spec.partition_by
        )
        mode = "upsert" if any(write.mode == "upsert" for write in writes) else "append"
        self._commit(
            self._stage(
                mode,
                df,
                None,
                level=str(level),
                since=writes[-1].since or writes[-1].number,
            )
        )

    def _stage(
        self, mode: WriteMode, rows: DataFrame, token: str | None, **merge_fields: str
    ) -> _WriteId:
        if token and not token.replace("-", "").isalnum():
            raise ValueError(
                f"A token may hold only letters, digits and hyphens: {token!r}."
            )
        latest = next(self._marks(), None)
        sequence_number, last_token = (
            (int(latest.number) + 1, latest.token) if latest else (0, "")
        )
        write = _WriteId(
            f"{sequence_number:012d}",
            mode,
            uuid.uuid4().hex[:8],
            token or last_token,
            **merge_fields,
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*self.spec.partition_by).parquet(
            f"{self.path}/{write.folder}"
        )
        return write

    def _commit(self, write: _WriteId) -> None:
        Folder(self.spark, self.path).touch(f"_done/{write.mark}")

    def _marks(self) -> Iterator[_WriteId]:
        return _list_writes_newest_first(self.spark, f"{self.path}/_done")

    def _newest_rows(self, folders: dict[str, _WriteId]) -> DataFrame:
        """Read the folders, including ``is_deleted``. If any write is an upsert, keep the latest row per key."""
        reader = self.spark.read.schema(
            f"{self.spec.columns}, {DELETED} boolean, write string"
        )
        df = reader.option("basePath", self.path).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )
        writes = set(folders.values())
        if len(writes) == 1 or all(write.mode != "upsert" for write in writes):
            return df.drop("write")
        value_columns = [
            name for name in self.schema.names if name not in self.spec.keys
        ]
        latest_row = max_by(struct(*value_columns, DELETED), "write").alias("newest")
        return (
            df.groupBy(*self.spec.keys)
            .agg(latest_row)
            .select(*self.spec.keys, "newest.*")
        )

    def _live_rows(self, folders: dict[str, _WriteId]) -> DataFrame:
        if not folders:
            return self._no_rows()
        return (
            self._newest_rows(folders)
            .where(~col(DELETED).eqNullSafe(True))
            .select(*self.schema.names)
        )


class PartitionedParquetTable(ParquetTable):
    """A table whose top-level partitions (slices) are read, overwritten and compacted independently.

    Each partition keeps a copy of the commit marker of every write that affects it. The copies take
    effect only once the table-level marker exists, so multi-partition writes are still atomic.
    """

    def slices(self) -> list[str]:
        """Return the value of every partition that has ever been written."""
        return sorted(
            map(partition_value, Folder(self.spark, f"{self.path}/_slices").names())
        )

    def read(self) -> DataFrame:
        return self.read_slices(self.slices())

    def read_slices(self, partition_values: Collection[str]) -> DataFrame:
        partitions = map(self._part, partition_values)
        df = self._live_rows(
            {
                f"{write.folder}/{part}": write
                for part in partitions
                for write in self._writes_to(part)
            }
        )
        return df.fillna("", self.spec.partition_by[0])

    def replace_slices(
        self, rows: DataFrame, partition_values: Collection[str]
    ) -> None:
        """Overwrite the given partitions with ``rows``. Every row must belong to one of them."""
        write = self._stage("replace", rows.selectExpr(*self._typed_columns()), None)
        partitions = set(map(self._part, partition_values))
        if unexpected := self._parts_of(write) - partitions:
            raise ValueError(
                f"Some rows lie outside the slices to replace: {', '.join(sorted(unexpected))}."
            )
        self._commit_to(partitions, write)

    def _write(self, mode: WriteMode, rows: DataFrame, token: str | None) -> None:
        write = self._stage(mode, rows, token)
        partitions = self._parts_of(write).union(
            map(self._part, self.slices()) if mode == "replace" else ()
        )
        self._commit_to(partitions, write)
        if to_compact := [
            partition_value(p)
            for p in partitions
            if len(self._writes_to(p)) > COMPACT_AFTER_WRITES
        ]:
            self.replace_slices(
                self.read_slices(to_compact).hint("rebalance", *self.spec.partition_by),
                to_compact,
            )

    def _commit_to(self, partitions: Iterable[str], write: _WriteId) -> None:
        table_folder = Folder(self.spark, self.path)
        for part in partitions:
            table_folder.create(f"{write.folder}/{part}")
            table_folder.touch(f"_slices/{part}/{write.mark}")
        self._commit(write)

    def _part(self, value: str) -> str:
        return get_partition_folder_name(self.spark, self.spec.partition_by[0], value)

    def _parts_of(self, write: _WriteId) -> set[str]:
        return {
            name
            for name in Folder(self.spark, f"{self.path}/{write.folder}").names()
            if "=" in name
        }

    def _writes_to(self, part: str) -> list[_WriteId]:
        return list(
            _get_active_writes(
                _list_committed_partition_writes(self.spark, self.path, part)
            )
        )


@dataclass(frozen=True)
class ParquetStore:
    """A store that keeps each table in its own subfolder."""

    spark: SparkSession
    folder: str

    def table(self, spec: TableSpec) -> ParquetTable:
        """Open a table; the first write creates it."""
        return (PartitionedParquetTable if spec.sliced else ParquetTable)(
            self.spark, spec, self._path(spec.name)
        )

    def superseded_paths(self) -> list[str]:
        """List the commit markers and folders that new reads no longer need. Deletion is left to a retention job."""
        table_paths = map(self._path, Folder(self.spark, self.folder).names())
        return [
            f"{table}/{path}"
            for table in table_paths
            for path in _find_superseded_paths(self.spark, table)
        ]

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"


def _list_writes_newest_first(spark: SparkSession, marks: str) -> Iterator[_WriteId]:
    for prefix in reversed(Folder(spark, marks).names()):
        for name in reversed(Folder(spark, f"{marks}/{prefix}").names()):
            yield _WriteId(*name.split("_"))


def _list_committed_partition_writes(
    spark: SparkSession, table: str, part: str
) -> Iterator[_WriteId]:
    commits = Folder(spark, f"{table}/_done")
    return (
        write
        for write in _list_writes_newest_first(spark, f"{table}/_slices/{part}")
        if commits.has(write.mark)
    )


def _get_active_writes(newest_first: Iterable[_WriteId]) -> Iterator[_WriteId]:
    """Yield writes back to and including the last full overwrite, skipping those superseded by compaction."""
    merged_since = None
    for write in newest_first:
        if merged_since is None or write.number < merged_since:
            yield write
            if write.mode == "replace":
                return
            merged_since = write.since or merged_since


def _find_superseded_paths(spark: SparkSession, table: str) -> Iterator[str]:
    def get_superseded_writes(newest_first: Iterator[_WriteId]) -> list[_WriteId]:
        writes = list(newest_first)
        return sorted(set(writes) - set(_get_active_writes(writes)))

    partitions = Folder(spark, f"{table}/_slices").names()
    for part in partitions:
        for write in get_superseded_writes(
            _list_committed_partition_writes(spark, table, part)
        ):
            yield from (f"_slices/{part}/{write.mark}", f"{write.folder}/{part}")
    if not partitions:
        for write in get_superseded_writes(
            _list_writes_newest_first(spark, f"{table}/_done")
        ):
            yield from (f"_done/{write.mark}", write.folder)
