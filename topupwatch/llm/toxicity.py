"""A toxicity classifier trained by positive-unlabelled (PU) learning, without negative examples.

Moderation yields confirmed toxic documents (P), while the unlabelled corpus (U) is a mixture in which
a fraction ``prior`` is toxic. The loss on non-toxic text is estimated as the loss on U minus ``prior``
times the loss on P. Overfitting drives this estimate below zero, so training keeps it non-negative
(Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017).

The model is logistic over binary features (*cues*): terms and their prefixes, which cover inflected
forms. Weights are non-negative, so no amount of non-toxic text can offset a toxic term.

U is the whole corpus. Its documents are featurized and hash-partitioned into shards. Each task
minimises the risk of one shard against all of P, and the per-shard models are averaged (Zinkevich et al.,
"Parallelized stochastic gradient descent", NeurIPS 2010).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, log, pmod, when, xxhash64

from topupwatch.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    distinct,
    to_list_array,
    counts_to_group_ids,
    find_runs,
)
from topupwatch.llm.families import deduplicate_by_family, compute_family_weights
from topupwatch.llm.filters import build_bloom_filter, might_contain
from topupwatch.llm.training import (
    Adam,
    sample_labelled_texts,
    select_valid_labels,
    sigmoid,
)
from topupwatch.llm.words import (
    ROW_MASK,
    Words,
    distinct_per_row,
    text_chunks,
    make_text_udf,
)
from topupwatch.storage import stored, temporary_folder

TOXICITY_THRESHOLD = 0.7

_PREFIX_LENGTHS = range(3, 9)
# Critical value of the G-test at p = 0.005.
_MIN_EVIDENCE = 7.88
# In a large corpus, any rare word from a single positive example would otherwise pass the G-test.
_MIN_SUPPORT = 2
_STEPS, _RATE = 500, 0.05
_L2_PENALTY = 3.0

_WeightFn = Callable[[Words], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model: feature hashes (``cues``), their weights, and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, scoring the full text regardless of length.

        The score depends only on the text, so duplicates score the same. Null and empty texts get the lowest score.
        """
        index = KeyIndex(self.cues)
        weights = self.weights
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, features = _find_feature_indices(Words.terms(texts), index)
            return pa.array(
                sigmoid(bias + np.bincount(rows, weights[features], len(texts)))
            )

        return make_text_udf(predict_proba, "double")(text)


def train_toxicity(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    shard_rows: int = 30_000,
) -> ToxicityModel:
    """Train on the confirmed toxic ``doc_id`` values in ``positives``, with all of ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic documents in ``docs``. Training uses at most ``max_positives``
    positive examples. The model keeps all their significant features, so its size scales with their
    vocabulary rather than the corpus. Every document contributes to the feature counts and the risk, in
    shards of about ``shard_rows``; the corpus text is never shuffled.

    Null and unmatched ids are ignored, null texts are treated as empty, duplicates share their weight
    (see :func:`compute_family_weights`), and other columns are ignored. With no positive examples, as
    with empty tables, every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    examples = sample_labelled_texts(
        docs, positives.select("doc_id", lit(1).alias("label")), max_positives
    )
    with temporary_folder(docs.sparkSession) as work:
        examples = stored(deduplicate_by_family(examples), work)
        if not (n_positives := examples.count()):
            return ToxicityModel(
                np.empty(0, np.uint64), np.empty(0), float(np.log(prior / (1 - prior)))
            )
        family_weights = compute_family_weights(docs)
        positive_counts = stored(
            _weighted_feature_counts(examples, "p", _uniform_weights).where(
                col("p") >= _MIN_SUPPORT
            ),
            work,
        )
        counts = positive_counts.join(
            _weighted_feature_counts(
                docs, "u", family_weights.of, build_bloom_filter(positive_counts, "cue")
            ),
            "cue",
        )
        features, g_scores = _select_features(
            counts, n_positives, family_weights.total, prior
        )
        index = KeyIndex(features)
        unlabelled = _aggregate_feature_patterns(
            docs,
            index,
            family_weights.of,
            shards=math.ceil(family_weights.total / shard_rows),
        )
        return ToxicityModel(
            features,
            *_fit_and_average_shards(
                _aggregate_feature_patterns(examples, index, _uniform_weights),
                unlabelled,
                g_scores,
                prior,
            ),
        )


def train_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Run :func:`train_toxicity` using ``labels`` (``doc_id``, ``toxic``) for a random sample of ``docs``.

    Toxic rows are the positive examples. Non-toxic rows are only used to estimate the prior.
    """
    labels = select_valid_labels(labels, "toxic")
    n_toxic, n_labelled = labels.agg(count_if(col("label") == 1), F.count("*")).first()
    return train_toxicity(
        docs, labels.where("label = 1"), (n_toxic + 1) / (n_labelled + 2)
    )


def minimise_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    is_positive: np.ndarray,
    g_scores: np.ndarray,
    prior: float,
    documents: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the non-negative PU risk, given a binary matrix in COO format.

    ``documents`` holds the sample weights, and the loss is the probability assigned to the wrong class.
    Whenever the estimated risk on non-toxic text is negative, the step increases that estimate instead.
    Features with lower ``g_scores`` get a lower learning rate and a stronger L2 penalty.
    """
    positive_weights = is_positive * documents
    unlabelled_weights = ~is_positive * documents
    positive_coefs = prior * positive_weights / positive_weights.sum()
    negative_coefs = unlabelled_weights / unlabelled_weights.sum() - positive_coefs
    l2_penalty = _L2_PENALTY * prior / positive_weights.sum() / g_scores**2
    weights = np.zeros(len(g_scores))
    bias = np.log([prior / (1 - prior)])
    optimiser = Adam(
        [weights, bias], [_RATE * np.sqrt(g_scores / _MIN_EVIDENCE), 2 * _RATE]
    )
    for _ in range(_STEPS):
        probs = sigmoid(bias + np.bincount(rows, weights[columns], len(is_positive)))
        loss_coefs = (
            negative_coefs - positive_coefs
            if negative_coefs @ probs >= 0
            else -negative_coefs
        )
        logit_grads = loss_coefs * probs * (1 - probs)
        optimiser.step(
            [
                np.bincount(columns, logit_grads[rows], len(weights))
                + l2_penalty * weights,
                logit_grads.sum(keepdims=True),
            ]
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _weighted_feature_counts(
    docs: DataFrame, output_col: str, weigh: _WeightFn, wanted: Broadcast | None = None
) -> DataFrame:
    """Compute each feature's weighted document frequency, optionally prefiltered by the Bloom filter ``wanted``."""
    counts = docs.select("text").mapInArrow(
        partial(_count_features_in_batches, weigh, wanted),
        "cue bigint, documents double",
    )
    return counts.groupBy("cue").agg(F.sum("documents").alias(output_col))


def _aggregate_feature_patterns(
    docs: DataFrame, index: KeyIndex, weigh: _WeightFn, shards: int = 1
) -> DataFrame:
    """Sum the document weights (``documents``) by ``shard`` and feature set (``cues``)."""
    featurize_udf = make_text_udf(
        partial(_featurize, index, weigh), "cues array<int>, documents double"
    )
    featurized = docs.select(
        pmod(xxhash64("text"), lit(shards)).alias("shard"),
        featurize_udf("text").alias("own"),
    )
    patterns = (
        featurized.select("shard", "own.*")
        .groupBy("shard", "cues")
        .agg(F.sum("documents").alias("documents"))
    )
    return patterns.withColumn("order", xxhash64("cues"))


def _fit_and_average_shards(
    positives: DataFrame, unlabelled: DataFrame, g_scores: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit one model per shard of the ``unlabelled`` patterns, and average the weights and biases."""
    positives_bc = positives.sparkSession.sparkContext.broadcast(
        positives.toArrow().sort_by("order")
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        table = pa.concat_tables(
            [positives_bc.value.cast(shard.schema), shard.sort_by("order")]
        )
        coo_indices = (
            counts_to_group_ids(pc.list_value_length(table["cues"]).to_numpy()),
            pc.list_flatten(table["cues"]).to_numpy(),
        )
        is_positive = np.arange(len(table)) < len(positives_bc.value)
        parameters = np.append(
            *minimise_risk(
                *coo_indices,
                is_positive,
                g_scores,
                prior,
                table["documents"].to_numpy(),
            )
        )
        return pa.table({"place": np.arange(len(parameters)), "value": parameters})

    # Shards are small but expensive to fit. Repartition explicitly so that AQE does not coalesce many into one task.
    n_partitions = int(unlabelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_params = (
        unlabelled.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "place bigint, value double")
    )
    means = (
        shard_params.groupBy("place")
        .agg(avg("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    return means[:-1], float(means[-1])


def _select_features(
    counts: DataFrame, n_positives: int, n_unlabelled: float, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the significant features that occur mostly in toxic documents, and their G statistics."""
    p, u = col("p"), col("u")
    g_score = 2 * (
        _fit(p, n_positives)
        + _fit(u, n_unlabelled)
        - _fit(p + u, n_positives + n_unlabelled)
    )
    selected = counts.where(
        (prior * p / n_positives >= (1 + prior) / 2 * u / n_unlabelled)
        & (g_score >= _MIN_EVIDENCE)
    )
    features = selected.select("cue", g_score.alias("evidence")).toArrow()
    features = features.sort_by([("evidence", "descending"), ("cue", "ascending")])
    return features["cue"].to_numpy().view(np.uint64), features["evidence"].to_numpy()


def _fit(successes: Column, trials: float) -> Column:
    """Return the binomial log-likelihood of ``successes`` at the observed rate."""
    return sum(
        when(count > 0, count * log(count / trials)).otherwise(0.0)
        for count in (successes, trials - successes)
    )


def _uniform_weights(terms: Words) -> np.ndarray:
    return np.ones(len(terms.counts))


def _extract_features(terms: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes, first for full terms and then for each prefix length."""
    rows = terms.rows()
    lengths = terms.ends - terms.starts
    yield rows, terms.hashes() & ~ROW_MASK
    prefixes = terms.load(terms.starts, lengths)
    for prefix_length in _PREFIX_LENGTHS:
        long_enough = np.flatnonzero(lengths >= prefix_length)
        rows = rows[long_enough]
        lengths = lengths[long_enough]
        prefixes = prefixes[long_enough]
        yield rows, (
            prefixes & np.uint64(2 ** (8 * prefix_length) - 1)
        ) * GOLDEN_GAMMA & ~ROW_MASK


def _count_features_in_batches(
    weigh: _WeightFn, wanted: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        terms = Words.terms(chunk["text"])
        weights = weigh(terms)
        for rows, features in _extract_features(terms):
            selected = might_contain(wanted.value, features) if wanted else slice(None)
            rows, features = distinct_per_row(rows[selected], features[selected])
            starts = find_runs(features)[0]
            weighted_counts = np.add.reduceat(weights[rows], starts)
            yield pa.record_batch(
                {"cue": features[starts].view(np.int64), "documents": weighted_counts}
            )


def _find_feature_indices(
    terms: Words, index: KeyIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs, sorted by row."""
    pairs = []
    for rows, hashes in _extract_features(terms):
        matched, features = index.matches(hashes)
        pairs.append(rows[matched] << 32 | features)
    return np.divmod(distinct(np.concatenate(pairs)), 1 << 32)


def _featurize(index: KeyIndex, weigh: _WeightFn, texts: pa.Array) -> pa.Array:
    terms = Words.terms(texts)
    rows, features = _find_feature_indices(terms, index)
    columns = {
        "cues": to_list_array(
            features.astype(np.int32), np.bincount(rows, minlength=len(texts))
        ),
        "documents": weigh(terms),
    }
    return pa.record_batch(columns).to_struct_array()
