"""Cluster rows into duplicate classes using links between distinct values. Shared by the similarity joins.

Exact duplicates are joined as a single weighted value. For each value, a task emits the number of linked
rows and one value from the same connected component, so pairs are never materialized.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from topupwatch.operators.components import connected_components, label_local_components
from topupwatch.operators.skew import find_hot_keys, salted_join
from topupwatch.storage import stored

LINK_RESULTS_SCHEMA = "id bigint, links bigint, neighbour bigint"


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Return the row with the smallest ``id`` for each non-null ``fingerprint``, with the row count as ``copies``."""
    other_columns = [
        min_by(name, "id").alias(name)
        for name in df.columns
        if name not in ("id", "fingerprint")
    ]
    grouped = df.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    return grouped.agg(
        F.min("id").alias("id"), count("*").alias("copies"), *other_columns
    )


class LinkCounter:
    """Tracks link counts and connected components for the values in one task."""

    def __init__(self, values: pa.Table):
        self._ids = values["id"].to_numpy()
        self._copies = values["copies"].to_numpy()
        self._links = np.zeros(len(values), np.int64)
        self._roots = np.arange(len(values))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the values at these indices. Each link must be added exactly once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._roots = label_local_components(
            len(self._ids), self._roots[left], self._roots[right]
        )[self._roots]

    def findings(self) -> pa.Table:
        """Return one :data:`LINK_RESULTS_SCHEMA` row per linked value."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        table = pa.table(
            {"id": self._ids, "links": self._links, "neighbour": min_ids[self._roots]}
        )
        return table.filter(self._links > 0)


def assign_duplicate_classes(
    df: DataFrame, distinct_values: DataFrame, link_results: DataFrame
) -> DataFrame:
    """Return each row's ``id``, ``n_links``, ``class_id`` (the smallest id in its component) and ``kept`` flag.

    ``distinct_values`` is ``df`` deduplicated by fingerprint. A row with a null fingerprint is a singleton class.
    """
    components = connected_components(
        link_results.selectExpr("id AS a", "neighbour AS b")
    ).toDF("id", "component")
    link_counts = link_results.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct_values.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    classes = classes.selectExpr(
        "fingerprint",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS class_id",
    )
    fingerprinted = df.where("fingerprint IS NOT NULL").select("id", "fingerprint")
    hot_keys = find_hot_keys(distinct_values, "fingerprint", "copies")
    labelled = salted_join(
        fingerprinted, classes.where("n_links > 0"), "fingerprint", hot_keys, "left"
    ).unionByName(
        df.where("fingerprint IS NULL").select("id"), allowMissingColumns=True
    )
    labelled = labelled.selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )
    return stored(labelled.withColumn("kept", expr("id <=> class_id")))
