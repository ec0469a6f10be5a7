"""Write pages to an indexed WARC archive and look them up by URL."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topupwatch.llm.warc.index import BLOCK_LINES, find_captures, write_index
from topupwatch.llm.warc.members import MemberFile, resolve_arrow_uri, read_members
from topupwatch.llm.warc.records import (
    RECORD_SCHEMA,
    build_info_record,
    build_page_record,
    parse_record,
    payload_digest,
)
from topupwatch.llm.warc.urls import surt_key, target_uri, url_key
from topupwatch.operators.skew import find_hot_keys, salted_join
from topupwatch.storage import Folder, stored, temporary_folder

MAX_FILE_BYTES = 2**30

_MAX_FILE_RECORDS = 100_000
_BATCH_BYTES = 8 * 2**20
_CAPTURE_SCHEMA = (
    "key string, page_id bigint, url string, record_type string, digest string, "
    "filename string, offset bigint, length bigint"
)


@dataclass(frozen=True)
class WebArchive:
    """A folder with WARC files under ``records`` and their capture index under ``index``."""

    folder: str

    def captures(self, urls: DataFrame) -> DataFrame:
        """Return one index entry per capture whose SURT key matches a ``url`` in ``urls``."""
        return find_captures(
            urls.select(url_key("url").alias("key")), f"{self.folder}/index"
        )

    def captures_under(self, prefixes: DataFrame) -> DataFrame:
        """The index entries whose key begins with a given ``key``; ``com,example,`` finds its sub-domains."""
        return find_captures(prefixes, f"{self.folder}/index", by_prefix=True)

    def records(self, captures: DataFrame) -> DataFrame:
        """Read the records for the given index entries in file order, using one range read per record."""
        # Index entries are much smaller than their records, so AQE would otherwise coalesce them into too few tasks.
        num_partitions = int(
            captures.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        locations = captures.select("filename", "offset", "length").repartition(
            num_partitions, "filename", expr("offset >> 16")
        )
        read_partition = partial(
            _read_records,
            resolve_arrow_uri(captures.sparkSession, f"{self.folder}/records"),
            _arrow_schema(RECORD_SCHEMA),
        )
        return locations.sortWithinPartitions("filename", "offset").mapInArrow(
            read_partition, RECORD_SCHEMA
        )

    def pages(self, urls: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for each capture of ``urls``, with revisits resolved."""
        records = stored(self.records(self.captures(urls)))
        revisits = records.where("record_type = 'revisit'")
        revisit_counts = stored(
            revisits.groupBy(
                "refers_to_record", "refers_to_url", "payload_digest"
            ).count()
        )
        originals = revisit_counts.selectExpr(
            "refers_to_url AS url", "payload_digest AS digest"
        )
        originals = (
            self.captures(originals)
            .where("record_type = 'response'")
            .join(originals, "digest", "semi")
        )
        payloads = self.records(originals).selectExpr(
            "record_id AS refers_to_record", "payload"
        )
        resolved = salted_join(
            revisits.select("page_id", "url", "refers_to_record"),
            payloads.dropDuplicates(["refers_to_record"]),
            "refers_to_record",
            find_hot_keys(revisit_counts, "refers_to_record", "count"),
        )
        columns = "page_id", "url", "CAST(payload AS string) AS html"
        return (
            records.where("record_type = 'response'")
            .selectExpr(*columns)
            .union(resolved.selectExpr(*columns))
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = MAX_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> WebArchive:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder and index it.

    The payload is the full HTML in UTF-8. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID becomes the response and the others become revisits.
    Files roll over once they reach ``file_bytes``. ``captured_at`` defaults to the current time. The
    index manifest is written last, so its presence marks the archive as complete.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and null IDs sort first.
    Duplicate rows each get a record of the same type. Extra columns are ignored, and empty input
    produces a valid empty archive.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty.")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    pages = pages.selectExpr(
        "CAST(page_id AS bigint)",
        "url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files,
        resolve_arrow_uri(spark, f"{folder}/records"),
        date,
        file_bytes,
        _arrow_schema(_CAPTURE_SCHEMA),
    )
    with temporary_folder(spark) as temp_dir:
        # Sort deterministically so that a retried task writes identical files.
        records = _with_originals(
            pages, min_revisit_bytes, temp_dir
        ).sortWithinPartitions("page_id", "url", "content")
        captures = stored(
            records.mapInArrow(write_partition, _CAPTURE_SCHEMA), temp_dir
        )
        write_index(
            captures, f"{folder}/index", f"{capture_time:%Y%m%d%H%M%S}", block_lines
        )
    return WebArchive(folder)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _with_originals(pages: DataFrame, min_bytes: int, temp_dir: str) -> DataFrame:
    """Add ``original``: the ID and URL of the page a revisit refers to, or null for a response."""
    # Deduplicate on SHA-256 because SHA-1, which the records use as their digest, has known collisions.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    page_key = struct("page_id", "url")
    groups = pages.where(F.length("payload") >= min_bytes).groupBy("content")
    groups = stored(
        groups.agg(F.max(page_key).alias("original"), count("*").alias("size")).where(
            "size > 1"
        ),
        temp_dir,
    )
    pages = salted_join(
        pages,
        groups.drop("size"),
        "content",
        find_hot_keys(groups, "content", "size"),
        "left",
    )
    return pages.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )


def _write_files(
    folder: str,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        _with_safe_urls(page.as_py())
        for batch in batches
        for page in batch.to_struct_array()
    )
    for first_page in pages:
        warc_file, captures = MemberFile(folder), []
        warc_file.append(build_info_record(build_page_record(first_page, date), date))
        for page in chain([first_page], pages):
            captures.append(
                _build_capture(page, *warc_file.append(build_page_record(page, date)))
            )
            if warc_file.size >= file_bytes or len(captures) == _MAX_FILE_RECORDS:
                break
        filename = warc_file.publish(".warc.gz")
        yield pa.RecordBatch.from_pylist(
            [capture | {"filename": filename} for capture in captures], schema
        )


def _with_safe_urls(page: dict) -> dict:
    for page_ref in filter(None, (page, page["original"])):
        page_ref["url"] = target_uri(page_ref["url"])
    return page


def _build_capture(page: dict, offset: int, length: int) -> dict:
    return {
        "key": surt_key(page["url"]),
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": "revisit" if page["original"] else "response",
        "digest": payload_digest(page["payload"]),
        "offset": offset,
        "length": length,
    }


def _read_records(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    locations = (
        location for batch in batches for location in zip(*batch.to_pydict().values())
    )
    rows, buffered_bytes = [], 0
    for record in read_members(folder, locations):
        rows.append(parse_record(record))
        buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
