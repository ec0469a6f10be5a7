"""A self-join of documents on the Jaccard similarity of their word shingles.

The Chosen Path algorithm generates candidate groups, which are then verified exactly. Large groups are
split into shards, and each pair of shards forms a *tile* processed by one task. A text is replicated only
to tiles where it has candidates, so the cost of a long chain of edits scales with its number of links
rather than all possible pairs. Each tile outputs link counts instead of individual links.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    pmod,
    when,
    xxhash64,
)

from topupwatch.llm.arrays import pack_rows
from topupwatch.llm.chosen_paths import find_candidate_links
from topupwatch.llm.classes import (
    LINK_RESULTS_SCHEMA,
    LinkCounter,
    assign_duplicate_classes,
    deduplicate_by_fingerprint,
)
from topupwatch.llm.shingle_sets import ShingleSets
from topupwatch.llm.words import make_text_udf
from topupwatch.operators.components import connected_components
from topupwatch.operators.lookups import broadcast_if_small
from topupwatch.operators.skew import find_hot_keys, salted_join
from topupwatch.storage import stored, temporary_folder

_SHARD_BYTES = 4 * 2**20
_MIN_SHARD_ROWS = 64


def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    bucket_limit: int = 128,
    shard_rows: int = 1024,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_links`` (the number of other rows linked directly),
    ``class_id`` (the smallest id in the connected component) and ``kept`` (whether that is the row's id).
    There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``, and exact duplicates are always found.

    Words are whitespace-delimited and case-insensitive. Texts are not truncated; a text shorter than one
    shingle is treated as a single shingle. Null or empty texts and rows with a null id are never linked.
    Rows with the same id and text count as copies and get the same result. Other columns are ignored. Empty
    input produces empty output. ``bucket_limit`` and ``shard_rows`` limit the work per task, not the result.
    """
    if not (0.2 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be from 0.2 to 1, and the recall between 0 and 1."
        )
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    signature_udf = make_text_udf(
        partial(_compute_signatures, shingle_words),
        "fingerprint binary, sketch binary, bytes bigint",
    )
    signatures = texts.select(
        "id", signature_udf(when(col("id").isNotNull(), col("text"))).alias("set")
    )
    with temporary_folder(docs.sparkSession) as work_dir:
        rows = stored(signatures.select("id", "set.*"), work_dir)
        unique_sets = stored(deduplicate_by_fingerprint(rows), work_dir)
        candidate_links = stored(
            find_candidate_links(
                unique_sets, threshold, recall, bucket_limit, work_dir
            ),
            work_dir,
        )
        groups = connected_components(candidate_links).toDF("id", "group")
        members = _with_partner_shards(
            _assign_shards(unique_sets.join(groups, "id"), shard_rows, work_dir),
            candidate_links,
            work_dir,
        )
        tiles = _tiles(
            texts.where("text IS NOT NULL").join(broadcast_if_small(members), "id")
        )

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _verify_candidates(tile, threshold, shingle_words)

        link_results = stored(
            tiles.groupBy("task", "group", "low", "high").applyInArrow(
                verify_tile, LINK_RESULTS_SCHEMA
            ),
            work_dir,
        )
        return assign_duplicate_classes(
            rows, unique_sets, link_results
        ).withColumnRenamed("id", "doc_id")


def _compute_signatures(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingle_sets = ShingleSets(texts, shingle_words)
    columns = {
        "fingerprint": pc.if_else(
            shingle_sets.sizes > 0, pack_rows(shingle_sets.fingerprints()), None
        ),
        "sketch": pack_rows(shingle_sets.sketches()),
        "bytes": pc.binary_length(texts).cast(pa.int64()),
    }
    return pa.record_batch(columns).to_struct_array()


def _assign_shards(members: DataFrame, shard_rows: int, work: str) -> DataFrame:
    """Assign each candidate a shard id (``own``) and record its group's shard count (``shards``).

    The shard count is chosen so that a tile fits in memory and holds at most one task's share of all pairs.
    """
    members = stored(members.select("id", "copies", "bytes", "group"), work)
    group_stats = stored(
        members.groupBy("group").agg(
            count("*").alias("size"), F.sum("bytes").alias("total_bytes")
        ),
        work,
    )
    group_size = col("size")
    num_tasks = _get_shuffle_partitions(members)
    balanced_rows = math.sqrt(
        (group_stats.agg(F.sum(F.pow(group_size, 2) / 2)).first()[0] or 0) / num_tasks
    )
    target_rows = min(shard_rows, max(balanced_rows, _MIN_SHARD_ROWS))
    num_shards = least(
        ceil(greatest(group_size / target_rows, col("total_bytes") / _SHARD_BYTES)),
        group_size,
    )
    joined = salted_join(
        members, group_stats, "group", find_hot_keys(group_stats, "group", "size")
    )
    shard_id = pmod(xxhash64("id"), num_shards)
    return stored(
        joined.select(
            "id", "copies", "group", num_shards.alias("shards"), shard_id.alias("own")
        ),
        work,
    )


def _with_partner_shards(
    members: DataFrame, candidate_links: DataFrame, work: str
) -> DataFrame:
    """Add ``others``: the shards of all members that share a star with this member, including its own shard.

    A *star* is the subgraph of candidate links with the same centre ``b``.
    """
    nodes = candidate_links.selectExpr(
        "b AS star", "explode(array(a, b)) AS id"
    ).distinct()
    nodes = stored(
        nodes.join(members.where("shards > 1").select("id", "own"), "id"), work
    )
    star_shards = stored(
        nodes.groupBy("star").agg(
            collect_set("own").alias("others"), count("*").alias("size")
        ),
        work,
    )
    joined = salted_join(
        nodes,
        star_shards.drop("size"),
        "star",
        find_hot_keys(star_shards, "star", "size"),
    )
    partner_shards = joined.groupBy("id").agg(
        array_distinct(flatten(collect_list("others"))).alias("others")
    )
    return members.join(partner_shards, "id", "left").selectExpr(
        "id", "copies", "group", "own", "coalesce(others, array(own)) AS others"
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to the tiles (``low``, ``high``) that pair its own shard with each of ``others``.

    A group's tiles are assigned to tasks round-robin; hash partitioning would give some task several of the largest.
    """
    num_tasks = _get_shuffle_partitions(members)
    tiles = members.withColumn("other", explode("others")).selectExpr(
        "group",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "own",
        "id",
        "copies",
        "text",
    )
    task_id = expr(
        f"CAST(pmod(hash(group) + high * (high + 1) DIV 2 + low, {num_tasks}) AS int)"
    )
    return tiles.withColumn("task", task_id).repartitionById(num_tasks, "task")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _verify_candidates(
    tile: pa.Table, threshold: float, shingle_words: int
) -> pa.Table:
    # Deduplicate by id; duplicate rows are already counted in the copies column.
    tile = tile.take(np.unique(tile["id"].to_numpy(), return_index=True)[1])
    shard_ids = tile["own"].to_numpy()
    low_shard = tile["low"][0].as_py()
    high_shard = tile["high"][0].as_py()
    left = np.flatnonzero(shard_ids == low_shard)
    right = np.flatnonzero(shard_ids == high_shard)
    is_similar = (
        ShingleSets(tile["text"].combine_chunks(), shingle_words).similarities(
            left, right
        )
        >= threshold
    )
    left_matches, right_matches = np.nonzero(
        np.triu(is_similar, 1) if low_shard == high_shard else is_similar
    )
    link_counter = LinkCounter(tile)
    link_counter.add(left[left_matches], right[right_matches])
    return link_counter.findings()
