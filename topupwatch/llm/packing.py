"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset decomposition", 2024).

Each document is split according to the binary representation of its length: 2,600 tokens become
1024 + 1024 + 512 + 32 + 8. Each segment is a separate sequence, so sequences never span documents or need
padding. Sequences of equal length form a bucket, from which batches with a fixed token count are drawn.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, row_number, xxhash64

from topupwatch.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    counts_to_group_ids,
    find_runs,
)
from topupwatch.llm.tokenizing import WordwiseEncoder, validate_tokenizer_definition
from topupwatch.llm.words import text_chunks
from topupwatch.storage import stored

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 4 * 2**20
_SHARDS_PER_BUCKET = 1024
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def decompose(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into segments whose lengths are powers of two.

    Returns one row per segment: ``doc_id``, ``start`` (the token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). Longer segments come first, and every token belongs
    to exactly one segment.

    Texts are not truncated. A null or empty text produces only ``end_id``. Rows are processed independently,
    so duplicate rows produce duplicate segments and null ids are passed through. Other columns are ignored.
    Empty input produces empty output. ``tokenizer_file`` is read on the driver and broadcast; it defaults to
    :data:`DEFAULT_TOKENIZER` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The maximum length must be a power of two.")
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    validate_tokenizer_definition(definition)
    split_docs = partial(
        _tokenise_and_split,
        docs.sparkSession.sparkContext.broadcast(definition),
        max_length,
        end_id,
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_docs, _PIECES_SCHEMA
    )


def bucket_sequences(
    segments: DataFrame, batch_tokens: int = 2**16, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` (always 0) and ``batch`` to the segments from :func:`decompose`.

    Ids are consecutive from 0, ordered by descending sequence length and shuffled within each bucket using
    ``seed``. ``batch`` starts at 0 in each bucket, and every batch except a bucket's last holds
    ``batch_tokens`` tokens. Buckets are sharded for numbering, so no task has to process an entire bucket.
    """
    segments = stored(segments)
    shuffle_key = xxhash64(lit(seed), "doc_id", "start")
    sharded = segments.withColumn("_lane", pmod(shuffle_key, lit(_SHARDS_PER_BUCKET)))
    row_index = (
        row_number().over(
            Window.partitionBy("length", "_lane").orderBy(
                shuffle_key, "doc_id", "start"
            )
        )
        - 1
    )
    numbered = sharded.withColumn("_before", row_index).join(
        broadcast(_compute_shard_offsets(sharded)), ["length", "_lane"]
    )
    return numbered.select(
        *segments.columns,
        expr("_first + _before").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        expr(
            f"(_first + _before - _bucket_first) * length DIV {int(batch_tokens)}"
        ).alias("batch"),
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new Parquet table partitioned by ``length``, for use by a data loader."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(output_dir)


def _compute_shard_offsets(sharded: DataFrame) -> DataFrame:
    """Return the first sequence id of each shard and of its bucket, with at most 1,024 rows per length."""
    shard_sizes = sharded.groupBy("length", "_lane").count().toArrow()
    shard_sizes = shard_sizes.sort_by(
        [("length", "descending"), ("_lane", "ascending")]
    )
    offsets = counts_to_offsets(shard_sizes["count"].to_numpy())[:-1]
    starts, counts = find_runs(shard_sizes["length"].to_numpy())
    columns = [
        shard_sizes["length"],
        shard_sizes["_lane"],
        offsets,
        np.repeat(offsets[starts], counts),
    ]
    return sharded.sparkSession.createDataFrame(
        pa.table(columns, ["length", "_lane", "_first", "_bucket_first"])
    )


def _tokenise_and_split(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = WordwiseEncoder(definition.value)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        token_ids, offsets = encoder.encode(chunk["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        segment_counts = doc_lengths[:, None] // bucket_lengths
        segment_counts[:, 1:] %= 2
        row_indices = counts_to_group_ids(segment_counts.sum(axis=1))
        lengths = np.repeat(np.tile(bucket_lengths, len(chunk)), segment_counts.ravel())
        segment_offsets = counts_to_offsets(lengths)
        columns = {
            "doc_id": chunk["doc_id"].take(row_indices),
            "start": segment_offsets[:-1] - counts_to_offsets(doc_lengths)[row_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[row_indices],
            "ids": to_binary_array(
                token_ids, segment_offsets * token_ids.itemsize
            ).cast(pa.binary()),
        }
        yield pa.record_batch(columns)
