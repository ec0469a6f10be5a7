"""Connected components by graph contraction.

In each pass, every node is merged into the member of its neighbourhood with the lowest priority value,
and edges are rewritten between these representatives until none remain. With random priorities, the
graph shrinks by a constant fraction per pass regardless of its shape (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Before each shuffle, every batch of edges is
reduced to star graphs, similar to a map-side combine.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from topupwatch.operators.skew import find_hot_keys, salted_join
from topupwatch.storage import stored, temporary_folder

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The first passes use a node's own value as its priority, which resolves stars and cliques immediately.
_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    The label is the component's smallest node. Self-loops and edges with a null endpoint are ignored.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        labels = edges.select(
            col("a").alias("node"), col("a").alias("component")
        ).limit(0)
        contractions = []
        while not (
            stars := stored(_build_stars(edges, len(contractions)), temp_dir)
        ).isEmpty():
            representatives = stored(
                _select_representatives(stars, len(contractions)), temp_dir
            )
            hot_keys = find_hot_keys(representatives, "node", "degree")
            representatives = representatives.drop("degree")
            contractions.append((representatives, hot_keys))
            edges = stars.select("a", "b").where("a != b")
            for endpoint in ("a", "b"):
                edges = _relabel(edges, endpoint, representatives, hot_keys)
            edges = (
                edges.where("a != b")
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )

        for pass_index, (representatives, hot_keys) in reversed(
            list(enumerate(contractions))
        ):
            labels = _relabel(representatives, "component", labels, hot_keys)
            if pass_index >= _ORDERED_PASSES:
                labels = stored(labels, temp_dir)
            if pass_index == _ORDERED_PASSES:
                labels = _relabel_by_min_node(labels, temp_dir)
        return stored(labels.select("node", "component"))


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node index in its component."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _node_priority(node_col: str, pass_index: int) -> Column:
    return (
        col(node_col)
        if pass_index < _ORDERED_PASSES
        else xxhash64(lit(pass_index), node_col)
    )


def _build_stars(edges: DataFrame, pass_index: int) -> DataFrame:
    """Link each node ``a`` to its root ``b`` within each batch, and count the nodes rooted at ``a``.

    The root is the reachable node with the lowest priority value.
    """
    priorities = [
        _node_priority(endpoint, pass_index).alias(f"draw_{endpoint}")
        for endpoint in ("a", "b")
    ]
    node_type = edges.schema["a"].dataType.simpleString()
    edges_with_priority = edges.where("a != b").select("a", "b", *priorities)
    return edges_with_priority.mapInArrow(
        _combine_into_stars, f"a {node_type}, b {node_type}, leaves bigint"
    )


def _combine_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]])
        nodes = endpoints.take(
            pc.sort_indices(pa.concat_arrays([batch["draw_a"], batch["draw_b"]]))
        ).unique()
        root = label_local_components(
            len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        )
        yield pa.record_batch(
            {
                "a": nodes,
                "b": nodes.take(root),
                "leaves": np.bincount(root, minlength=len(nodes)),
            }
        )


def _select_representatives(stars: DataFrame, pass_index: int) -> DataFrame:
    candidate = struct(_node_priority("b", pass_index).alias("draw"), "b")
    return stars.groupBy(col("a").alias("node")).agg(
        F.min(candidate)["b"].alias("component"),
        F.sum(col("leaves") + 1).alias("degree"),
    )


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    labelled_df = salted_join(df, label_lookup, node_col, hot_keys, "left")
    return labelled_df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")


def _relabel_by_min_node(labels: DataFrame, temp_dir: str) -> DataFrame:
    component_stats = labels.groupBy("component").agg(F.min("node"), count("*"))
    min_labels = stored(component_stats.toDF("node", "component", "size"), temp_dir)
    return _relabel(
        labels, "component", min_labels, find_hot_keys(min_labels, "node", "size")
    )
