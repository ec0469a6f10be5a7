"""Near-duplicate embedding detection using an inverted index with product quantisation (IVF-PQ).

Each vector is a member of one inverted list and a query against the lists it probes. A member's PQ codes
approximate its distance to a query. The quantisation error is stored with the codes, so the triangle
inequality can prune members that are too far away; the rest are verified by exact cosine similarity.
The lists to probe are also selected by a distance bound, so no link is missed.

The index is written once, in *tiles* that hold a few lists or part of a large one. Two tiles are
compared if either probes a list in the other. Tasks read tiles directly from storage, so disk usage
does not depend on how many lists a vector probes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    sha2,
    size,
    unhex,
    when,
)

from topupwatch.llm.arrays import distinct, mix64, find_runs
from topupwatch.llm.classes import (
    LINK_RESULTS_SCHEMA,
    LinkCounter,
    assign_duplicate_classes,
    deduplicate_by_fingerprint,
)
from topupwatch.llm.quantiser import Quantiser, fit_quantiser, is_probed
from topupwatch.llm.sampling import bounded_sample
from topupwatch.storage import stored, temporary_folder

_ROWS_PER_BLOCK = 512
_ROUNDING_TOLERANCE = 1e-3
_MAX_TILE_COMPONENTS = 2**18
_TILES_PER_BUNDLE = 2
_TILES_SCHEMA = "lists array<bigint>, probed array<bigint>, members binary"
_VALID_VECTOR_PREDICATE = """id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.9,
    subspaces: int = 16,
    max_training_vectors: int = 32_768,
    tile_rows: int = 2048,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether that is the row's id).
    There are no false positives or missed links; use :func:`estimate_link_recall` to check the recall.
    Poorly clustered vectors must probe more lists. Without clusters, runtime is nearly quadratic in the
    number of vectors, but disk usage stays linear.

    The index is trained on at most ``max_training_vectors`` distinct vectors but indexes the full set. The
    number of lists roughly equals the list size; the default sample size supports four million vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked. Neither
    are rows with a null id or pairs with different dimensions. Duplicate rows count as copies and get the
    same result. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    fingerprint = when(
        expr(_VALID_VECTOR_PREDICATE), unhex(sha2(col("vector").cast("string"), 256))
    )
    rows = _select_vectors(embeddings).withColumn("fingerprint", fingerprint)
    with temporary_folder(embeddings.sparkSession) as work_dir:
        vectors = stored(deduplicate_by_fingerprint(rows), work_dir)
        num_vectors, max_dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
        link_results = embeddings.sparkSession.createDataFrame([], LINK_RESULTS_SCHEMA)
        if num_vectors:
            sample = (
                bounded_sample(vectors, "fingerprint", max_training_vectors)
                .select("vector")
                .toArrow()
            )
            unit_vectors = _unit_vectors(
                sample["vector"], subspaces * math.ceil(max_dim / subspaces)
            )
            quantiser = fit_quantiser(
                unit_vectors, math.isqrt(num_vectors), subspaces, threshold
            )
            tile_rows = min(tile_rows, math.ceil(_MAX_TILE_COMPONENTS / max_dim))
            tiles = stored(
                _tiles(vectors, num_vectors, quantiser, unit_vectors, tile_rows),
                work_dir,
            )
            link_results = stored(
                _find_tile_pairs(tiles).mapInArrow(
                    partial(_search_tile_pairs, quantiser, threshold),
                    LINK_RESULTS_SCHEMA,
                ),
                work_dir,
            )
        return assign_duplicate_classes(rows, vectors, link_results).toDF(
            "vec_id", "n_links", "component_id", "kept"
        )


def estimate_link_recall(
    embeddings: DataFrame,
    classes: DataFrame,
    threshold: float = 0.9,
    max_queries: int = 2000,
) -> float:
    """Return the fraction of a sample's true links that ``classes`` counts, or 1 if the sample has none.

    The ground truth is a brute-force comparison of at most ``max_queries`` vectors against all rows.
    """
    vectors = _select_vectors(embeddings).where(_VALID_VECTOR_PREDICATE)
    vectors_with_counts = vectors.join(
        classes.selectExpr("vec_id AS id", "n_links").distinct(), "id"
    )
    queries = bounded_sample(vectors_with_counts, "id", max_queries).toArrow()
    if not len(queries):
        return 1.0
    max_dim = vectors.agg(F.max(size("vector"))).first()[0]
    query_vectors = _unit_vectors(queries["vector"], max_dim)
    query_dims = _vector_dimensions(queries["vector"])

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            is_similar = (
                _unit_vectors(block["vector"], max_dim) @ query_vectors.T >= threshold
            )
            yield pa.record_batch(
                {
                    "links": [
                        np.sum(
                            is_similar
                            & (
                                _vector_dimensions(block["vector"])[:, None]
                                == query_dims
                            )
                        )
                    ]
                }
            )

    num_true_links = vectors.mapInArrow(count_links, "links bigint").agg(
        F.sum("links")
    ).first()[0] - len(queries)
    return (
        pc.sum(queries["n_links"]).as_py() / num_true_links
        if num_true_links > 0
        else 1.0
    )


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start : start + _ROWS_PER_BLOCK]
            for start in range(0, len(batch), _ROWS_PER_BLOCK)
        )


def _vector_dimensions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy()


def _scaled_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a zero-padded float64 matrix, with each row scaled by a power of two so squaring cannot overflow."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < _vector_dimensions(vectors)[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = _scaled_vectors(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _tiles(
    vectors: DataFrame,
    num_vectors: int,
    quantiser: Quantiser,
    sample: np.ndarray,
    tile_rows: int,
) -> DataFrame:
    """Build the index: one row per ``tile`` with its ``lists``, ``probed`` lists and serialised ``members``.

    One task splits each *bundle* of lists into tiles. Bundles that are oversized according to ``sample``
    are salted into several parts.
    """
    centroids = quantiser.centres
    bundle_rows = _TILES_PER_BUNDLE * tile_rows
    list_to_bundle = (
        np.arange(centroids.count)
        * math.ceil(num_vectors / bundle_rows)
        // centroids.count
    )
    fractions = np.bincount(
        list_to_bundle[centroids.nearest(sample, 1)[:, 0]],
        minlength=list_to_bundle[-1] + 1,
    ) / len(sample)
    salt_counts = (
        np.rint(fractions * num_vectors / bundle_rows).clip(1).astype(np.uint64)
    )

    def assign_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            bundle_ids = list_to_bundle[
                centroids.nearest(_unit_vectors(block["vector"], centroids.width), 1)[
                    :, 0
                ]
            ]
            salts = (mix64(block["id"].to_numpy()) % salt_counts[bundle_ids]).view(
                np.int64
            )
            yield block.append_column("bundle", pa.array(bundle_ids)).append_column(
                "part", pa.array(salts)
            )

    def split_bundle(bundle: pa.Table) -> pa.Table:
        return _build_tiles(
            bundle.drop_columns(["bundle", "part"]), quantiser, tile_rows
        )

    vectors = vectors.select("id", "copies", "vector")
    bundled_vectors = vectors.mapInArrow(
        assign_bundles, f"{vectors.schema.toDDL()}, bundle bigint, part bigint"
    )
    tiles = bundled_vectors.groupBy("bundle", "part").applyInArrow(
        split_bundle, _TILES_SCHEMA
    )
    return tiles.withColumn("tile", monotonically_increasing_id())


def _build_tiles(bundle: pa.Table, quantiser: Quantiser, tile_rows: int) -> pa.Table:
    """Add each vector's ``list``, PQ ``codes`` and quantisation ``error``, then pack into tiles in list order."""
    unit_vectors = _unit_vectors(bundle["vector"], quantiser.centres.width)
    list_ids, probe_masks = quantiser.probes(unit_vectors)
    codes, errors = quantiser.encode(unit_vectors, list_ids)
    pq_columns = {
        "list": list_ids,
        "codes": pa.FixedSizeListArray.from_arrays(codes.ravel(), codes.shape[1]),
        "error": errors,
    }
    members = pa.table(dict(zip(bundle.column_names, bundle.columns)) | pq_columns)

    def build_tile(indices: np.ndarray) -> dict:
        combined_mask = np.bitwise_or.reduce(probe_masks[indices], keepdims=True)
        probed = np.flatnonzero(
            is_probed(combined_mask, np.arange(quantiser.centres.count))
        )
        return {
            "lists": distinct(list_ids[indices]),
            "probed": probed,
            "members": _serialise_members(members.take(indices)),
        }

    indices_by_tile = np.array_split(
        np.argsort(list_ids), math.ceil(len(list_ids) / tile_rows)
    )
    return pa.Table.from_pylist([build_tile(indices) for indices in indices_by_tile])


def _serialise_members(members: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, members.schema) as writer:
        writer.write_table(members)
    return sink.getvalue().to_pybytes()


def _deserialise_members(members: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(members.as_buffer()).read_all()


def _find_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return each unordered pair of tiles where one probes a list in the other, including self-pairs."""
    condition = expr(
        "a.tile <= b.tile AND (arrays_overlap(a.probed, b.lists) OR arrays_overlap(b.probed, a.lists))"
    )
    # An equi-join would shuffle a copy of a tile for every pair. A nested loop join reads two index splits per task.
    pairs = tiles.alias("a").join(
        tiles.hint("shuffle_replicate_nl").alias("b"), condition
    )
    return pairs.selectExpr(
        "a.tile", "a.members AS queries", "b.members", "a.tile = b.tile AS same_tile"
    )


def _search_tile_pairs(
    quantiser: Quantiser, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, count in zip(*find_runs(batch["tile"].to_numpy())):
            queries = _deserialise_members(batch["queries"][start])
            query_vectors = _unit_vectors(queries["vector"], quantiser.centres.width)
            for row in range(start, start + count):
                members = _deserialise_members(batch["members"][row])
                same_tile = batch["same_tile"][row].as_py()
                link_counter = LinkCounter(pa.concat_tables([members, queries]))
                for member_indices, query_indices in _find_candidates(
                    members, query_vectors, queries["list"].to_numpy(), quantiser
                ):
                    left, right = _links(
                        members.take(member_indices),
                        queries.take(query_indices),
                        threshold,
                        same_tile,
                    )
                    link_counter.add(
                        member_indices[left], len(members) + query_indices[right]
                    )
                yield from link_counter.findings().to_batches()


def _find_candidates(
    members: pa.Table,
    query_vectors: np.ndarray,
    query_list_ids: np.ndarray,
    quantiser: Quantiser,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, yield the indices of the members and queries that the PQ distance bound cannot prune."""
    list_ids = members["list"].to_numpy()
    codes = pc.list_flatten(members["codes"]).to_numpy().reshape(len(members), -1)
    max_sq_distances = (
        quantiser.radius + members["error"].to_numpy()
    ) ** 2 + _ROUNDING_TOLERANCE
    # Each tile pair is searched in one direction only, so queries must probe the full radius across list boundaries.
    query_indices = np.flatnonzero(
        quantiser.centres.reaches(
            query_vectors, query_list_ids, distinct(list_ids), quantiser.radius
        )
    )
    queries = query_vectors.astype(np.float32)[query_indices]
    for start in range(0, len(members), _ROWS_PER_BLOCK):
        block = slice(start, start + _ROWS_PER_BLOCK)
        sq_distances = quantiser.asymmetric_distances(
            codes[block], queries, list_ids[block]
        )
        rows = np.flatnonzero(
            sq_distances.min(axis=1, initial=np.inf) <= max_sq_distances[block]
        )
        if len(rows):
            yield start + rows, query_indices[
                (sq_distances[rows] <= max_sq_distances[start + rows, None]).any(axis=0)
            ]


def _links(
    members: pa.Table, queries: pa.Table, threshold: float, same_tile: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of member-query pairs whose exact cosine similarity is at least ``threshold``."""
    member_dims = _vector_dimensions(members["vector"])
    query_dims = _vector_dimensions(queries["vector"])
    left, right = (
        _scaled_vectors(table["vector"], max(member_dims.max(), query_dims.max()))
        for table in (members, queries)
    )
    similarities = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    # Pairs within a tile appear twice; count the link only when the query has the smaller id.
    pair_mask = (np.greater if same_tile else np.not_equal).outer(
        members["id"].to_numpy(), queries["id"].to_numpy()
    )
    return np.nonzero(
        (similarities >= threshold) & (member_dims[:, None] == query_dims) & pair_mask
    )
