"""Tables stored as Redis hashes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topupwatch.sinks.base import DELETED, Table, TableSpec, WriteMode

_COMMANDS_PER_PIPELINE = 1000
_KEYS_PER_BATCH = 10_000


class RedisTable(Table):
    """A table whose first three columns map to a Redis hash key, field and value.

    Additional columns are not stored and read back as null. Values are set rather than incremented,
    so writes are idempotent across task retries and batch replays, and no token is needed.

    ``connect`` is called on the executors and must return a ``redis-py``-compatible client created
    with ``decode_responses=True``. ``key_pattern`` is a glob that matches the keys of this
    table's hashes.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        connect: Callable[[], Any],
        key_pattern: str,
    ):
        super().__init__(spark, spec)
        if list(spec.keys) != self.schema.names[:2]:
            raise ValueError(f"{spec.name} is not keyed by a hash name and a field.")
        self._connect = connect
        self._pattern = key_pattern

    def read(self) -> DataFrame:
        """Read all hash entries. Values that cannot be cast to their column's type become null.

        ``SCAN`` uses a single cursor, so one task streams the keys in batches.
        """
        connect = self._connect
        key_pattern = self._pattern

        def scan_keys(_):
            with connect() as client:
                keys = client.scan_iter(match=key_pattern, _type="hash")
                while key_batch := list(islice(keys, _KEYS_PER_BATCH)):
                    yield pa.record_batch({"name": key_batch})

        def fetch_entries(batches):
            with connect() as client:
                for batch in batches:
                    for key in batch["name"].to_pylist():
                        if entries := client.hgetall(key):
                            columns = [
                                [key] * len(entries),
                                list(entries),
                                list(entries.values()),
                            ]
                            yield pa.record_batch(
                                columns, names=["name", "field", "value"]
                            )

        # Deduplicate because SCAN may return a key more than once.
        keys_df = (
            self.spark.range(1, numPartitions=1)
            .mapInArrow(scan_keys, "name string")
            .distinct()
        )
        entries_df = keys_df.mapInArrow(
            fetch_entries, "name string, field string, value string"
        )
        sources = [
            *map(col, entries_df.columns),
            *[lit(None)] * (len(self.schema) - len(entries_df.columns)),
        ]
        return entries_df.select(
            *[
                source.try_cast(target.dataType).alias(target.name)
                for source, target in zip(sources, self.schema)
            ]
        )

    def last_token(self) -> None:
        return None

    def _write(self, mode: WriteMode, rows: DataFrame, token: str | None) -> None:
        if mode != "upsert":
            raise ValueError(f"Redis hashes take upserts only, not {mode!r}.")
        connect = self._connect

        def write_partition(entries):
            with connect() as client:
                pipeline = client.pipeline(transaction=False)
                for count, (key, hash_field, value, is_deleted) in enumerate(
                    entries, start=1
                ):
                    if is_deleted or value is None:
                        pipeline.hdel(key, hash_field)
                    else:
                        pipeline.hset(key, hash_field, value)
                    if count % _COMMANDS_PER_PIPELINE == 0:
                        pipeline.execute()
                pipeline.execute()

        string_columns = [col(name).cast("string") for name in self.schema.names[:3]]
        rows.select(*string_columns, DELETED).foreachPartition(write_partition)


@dataclass(frozen=True)
class RedisStore:
    """A store backed by a Redis server or cluster. ``patterns`` maps each table name to its key pattern."""

    spark: SparkSession
    connect: Callable[[], Any] = field(repr=False)
    patterns: Mapping[str, str]

    def table(self, spec: TableSpec) -> RedisTable:
        """Open one of the tables in ``patterns``."""
        return RedisTable(self.spark, spec, self.connect, self.patterns[spec.name])


def redis_connector(url: str, cluster: bool = False) -> Callable[[], Any]:
    """Return a client factory for a ``redis://`` URL. Requires the ``redis`` package on every executor."""
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "Writing to Redis needs the redis package: install topupwatch[redis]."
        ) from error
    client_class = redis.RedisCluster if cluster else redis.Redis
    return lambda: client_class.from_url(url, decode_responses=True)
