"""Two-level capture index.

Captures are sorted by URL key and range-partitioned into *shards*. Each shard is a file of CDXJ lines in
gzip blocks, with a sparse sidecar *directory* that stores the key range, offset and length of every
block. A small manifest lists the shards. A lookup binary-searches the manifest, then a directory, and
reads only the blocks that may contain its key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, from_json, lit, split, struct, to_json

from topupwatch.llm.warc.members import MemberFile, resolve_arrow_uri, read_members
from topupwatch.operators.lookups import MAX_BROADCAST_BYTES

BLOCK_LINES = 1024

_LINE_SCHEMA = "page_id bigint, url string, record_type string, digest string, filename string, offset bigint, length bigint"
_MANIFEST_SCHEMA = "first string, last string, blocks string, directory string, directory_length bigint"
# Truncate key range bounds so that long URLs cannot bloat them. Truncation preserves sort order.
_BOUND_CHARACTERS = 128
_LINES_PER_BATCH = 8192


def write_index(
    captures: DataFrame, folder: str, timestamp: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of ``captures`` (``key`` plus the CDXJ fields), with one shard per shuffle partition.

    Captures of a single URL may span any number of blocks and shards.
    """
    fields_json = to_json(struct(*(name for name in captures.columns if name != "key")))
    sort_columns = "key", "filename", "offset"
    lines = captures.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    lines = lines.select(
        concat_ws(" ", "key", lit(timestamp), fields_json).alias("line")
    )
    write_partition = partial(
        _write_shard,
        resolve_arrow_uri(captures.sparkSession, f"{folder}/shards"),
        block_lines,
    )
    lines.mapInArrow(write_partition, _MANIFEST_SCHEMA).repartition(1).write.parquet(
        f"{folder}/manifest"
    )


def find_captures(keys: DataFrame, folder: str, by_prefix: bool = False) -> DataFrame:
    """Find captures that match a ``key`` in ``keys`` exactly, or by prefix if ``by_prefix`` is set.

    Returns ``key``, ``page_id``, ``url``, ``record_type``, ``digest`` and the record's ``filename``,
    ``offset`` and ``length``. A capture appears once for each distinct non-null key it matches.
    """
    spark = keys.sparkSession
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    if manifest.count() * 10 * _BOUND_CHARACTERS > MAX_BROADCAST_BYTES:
        raise ValueError(
            "The index has too many shards; write it with fewer shuffle partitions."
        )
    shards = spark.sparkContext.broadcast(
        sorted(tuple(shard) for shard in manifest.collect())
    )
    lookup_keys = keys.select("key").dropna().distinct()
    routed_keys = lookup_keys.mapInArrow(
        partial(_route, shards, by_prefix), "shard int, key string"
    )
    routed_keys = routed_keys.repartitionByRange("shard", "key").sortWithinPartitions(
        "shard", "key"
    )
    search_partition = partial(
        _search_shards, resolve_arrow_uri(spark, f"{folder}/shards"), shards, by_prefix
    )
    parts = routed_keys.mapInArrow(search_partition, "line string").select(
        split("line", " ", 3).alias("parts")
    )
    captures = parts.select(
        col("parts")[0].alias("key"),
        from_json(col("parts")[2], _LINE_SCHEMA).alias("fields"),
    )
    return captures.select("key", "fields.*")


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    shard_file, entries = None, []
    while block := list(islice(lines, block_lines)):
        shard_file = shard_file or MemberFile(folder)
        first_key, last_key = (
            _parse_key(line)[:_BOUND_CHARACTERS] for line in (block[0], block[-1])
        )
        entries.append(
            (
                first_key,
                last_key,
                *shard_file.append("".join(f"{line}\n" for line in block).encode()),
            )
        )
    if entries:
        directory_file = MemberFile(folder)
        directory_file.append(json.dumps(entries).encode())
        shard = {
            "first": entries[0][0],
            "last": entries[-1][1],
            "blocks": shard_file.publish(".cdxj.gz"),
            "directory": directory_file.publish(".directory.json.gz"),
            "directory_length": directory_file.size,
        }
        yield pa.RecordBatch.from_pylist([shard])


def _find_overlapping_entries(entries: list, key: str, by_prefix: bool) -> range:
    """Return the indices of the sorted ``(first_key, last_key, ...)`` entries that may contain a match."""
    prefix_length = len(key) if by_prefix else None
    start = bisect_left(entries, key, key=lambda entry: entry[1][:prefix_length])
    return range(
        start,
        bisect_right(entries, key, start, key=lambda entry: entry[0][:prefix_length]),
    )


def _route(
    shards: Broadcast, by_prefix: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"shard": pa.int32(), "key": pa.string()})
    for batch in batches:
        routes = [
            {"shard": shard_id, "key": key}
            for key in batch["key"].to_pylist()
            for shard_id in _find_overlapping_entries(
                shards.value, key[:_BOUND_CHARACTERS], by_prefix
            )
        ]
        yield pa.RecordBatch.from_pylist(routes, schema)


def _search_shards(
    folder: str, shards: Broadcast, by_prefix: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    routes = (
        route
        for batch in batches
        for route in zip(batch["shard"].to_pylist(), batch["key"].to_pylist())
    )
    for shard_id, shard_routes in groupby(routes, key=lambda route: route[0]):
        lines = _read_matching_lines(
            folder, shards.value[shard_id], (key for _, key in shard_routes), by_prefix
        )
        while batch_lines := list(islice(lines, _LINES_PER_BATCH)):
            yield pa.record_batch({"line": batch_lines})


def _read_matching_lines(
    folder: str, shard: tuple, keys: Iterator[str], by_prefix: bool
) -> Iterator[str]:
    """Yield a shard's matching lines. ``keys`` are sorted, so caching the last block avoids repeated reads."""
    *_, shard_filename, directory_filename, directory_length = shard
    [directory] = map(
        json.loads, read_members(folder, [(directory_filename, 0, directory_length)])
    )
    cached_block_id, entries = None, []
    for key in keys:
        for block_id in _find_overlapping_entries(
            directory, key[:_BOUND_CHARACTERS], by_prefix
        ):
            if block_id != cached_block_id:
                [block] = read_members(
                    folder, [(shard_filename, *directory[block_id][2:])]
                )
                lines = block.decode().split("\n")[:-1]
                cached_block_id, entries = block_id, [
                    (line_key, line_key, line)
                    for line_key, line in zip(map(_parse_key, lines), lines)
                ]
            yield from (
                entries[i][2]
                for i in _find_overlapping_entries(entries, key, by_prefix)
            )
