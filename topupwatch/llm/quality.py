"""A quality classifier: pooled random-indexing vectors feed a calibrated two-layer network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from topupwatch.llm.arrays import pack_rows, unpack_rows
from topupwatch.llm.network import Network, fit_network
from topupwatch.llm.random_indexing import (
    FEATURE_SCALES,
    NUM_FEATURES,
    pool_features,
    build_word_vectors,
)
from topupwatch.llm.training import sample_labelled_texts, select_valid_labels
from topupwatch.llm.words import make_text_udf

QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """The word vectors of a corpus and the network trained on them."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, without truncating long texts.

        The score depends only on the text, so duplicates get the same score. Null and empty texts are
        both scored from all-zero pooled vectors.
        """
        vectors, network = self.vectors, self.network
        return make_text_udf(
            lambda texts: pa.array(
                network.probabilities(pool_features(texts, vectors.value))
            ),
            "double",
        )(text)


def train_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train word vectors on all of ``docs`` and the network on ``labels`` (``doc_id``, ``quality``).

    At most ``max_examples`` labels are used, and only their pooled vectors are collected to the driver.
    Null labels and labels with no matching document are skipped, examples are deduplicated by text and
    label, and other columns are ignored. If either class is missing, every text is scored with the
    smoothed positive rate, which is 0.5 for empty input.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(build_word_vectors(docs))
    features_udf = make_text_udf(
        lambda texts: pack_rows(pool_features(texts, vectors.value)), "binary"
    )
    examples = sample_labelled_texts(
        docs, select_valid_labels(labels, "quality"), max_examples
    )
    examples = examples.select(
        xxhash64("text").alias("draw"), "label", features_udf("text").alias("features")
    )
    table = examples.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    features = unpack_rows(table["features"], np.float32, NUM_FEATURES)
    return QualityModel(
        vectors, fit_network(features, table["label"].to_numpy(), FEATURE_SCALES)
    )
