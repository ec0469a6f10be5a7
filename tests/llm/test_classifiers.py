"""Toxicity and quality classifier tests: held-out accuracy, calibration and edge cases. All insults are made up."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import make_df, rows_of
from tests.llm.corpus import make_docs_df, prose, with_conflicting_columns, random_words
from topupwatch.llm import queries
from topupwatch.llm.network import fit_network, fit_temperature
from topupwatch.llm.quality import train_quality
from topupwatch.llm.random_indexing import build_word_vectors
from topupwatch.llm.tables import held_out, read_table
from topupwatch.llm.toxicity import (
    minimise_risk,
    train_toxicity,
    train_toxicity_from_labels,
)
from topupwatch.llm.training import sigmoid

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def score_texts(spark, model, texts):
    return [
        row[1]
        for row in rows_of(
            make_docs_df(spark, enumerate(texts)).select("doc_id", model.score("text"))
        )
    ]


def junk(chance, count):
    words = random_words(chance, count)
    return chance.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * count)]
    )


@pytest.fixture(
    scope="module", params=[30_000, 250], ids=["one shard", "several shards"]
)
def toxicity_model(spark, request):
    rng = random.Random(2)
    insults = ["blorfwit", "blorfhead", "snargle"]
    rows = [
        (n, f"{prose(rng, 40)} {rng.choice(insults) if n % 5 == 0 else ''}")
        for n in range(1000)
    ]
    positives_df = make_df(
        spark, [(n,) for n in [*range(0, 400, 5), 0, None, -1]], "doc_id bigint"
    )
    edge_cases = [(1001, None), (1002, ""), (None, "ka"), rows[0]]
    return train_toxicity(
        make_docs_df(spark, rows + edge_cases),
        with_conflicting_columns(positives_df),
        0.2,
        shard_rows=request.param,
    )


def test_toxicity_model_learns_from_mostly_unlabelled_positives(
    spark, chance, toxicity_model
):
    long_text = prose(chance, 300_000)
    texts = [
        "You SNARGLE!",
        "a blorfbrain",
        f"{long_text} snargle",
        long_text,
        prose(chance, 40),
        "",
        None,
    ]
    scores = score_texts(spark, toxicity_model, texts)
    assert min(scores[:3]) >= 0.7 and max(scores[3:]) < 0.3
    assert scores[-1] == scores[-2] == min(scores)


def test_toxicity_model_is_robust_to_many_unlabelled_near_duplicates(spark, chance):
    rows = [(n, f"{prose(chance, 40)} {'snargle' * (n % 5 == 0)}") for n in range(600)]
    near_duplicates = [(n, f"{rows[0][1]} edit{n}") for n in range(600, 1000)]
    positives_df = make_df(spark, [(n,) for n in range(0, 300, 5)], "doc_id bigint")
    model = train_toxicity(
        make_docs_df(spark, rows + near_duplicates),
        positives_df,
        prior=0.2,
        shard_rows=300,
    )
    toxic_score, benign_score = score_texts(
        spark, model, ["snargle", rows[0][1].replace("snargle", "")]
    )
    assert toxic_score >= 0.7 and benign_score < 0.3


def test_every_insult_in_large_vocabulary_increases_score(spark, chance):
    insults = [
        f"{''.join(prefix)}snargle" for prefix in product("bcdfhjqwxy", repeat=3)
    ]
    toxic_words = insults * 4 + insults[:750]
    rows = [
        (n, f"{prose(chance, 3)} {word} n{n}")
        for n, word in enumerate(toxic_words + [""] * 9 * len(toxic_words))
    ]
    positives_df = make_df(
        spark, [(n,) for n in range(len(toxic_words))], "doc_id bigint"
    )
    model = train_toxicity(make_docs_df(spark, rows), positives_df, prior=0.1)
    baseline, *scores = score_texts(spark, model, ["", *insults])
    assert sum(score > baseline for score in scores) == len(insults)


def test_no_features_are_selected_when_positives_share_no_terms(spark):
    docs_df = make_docs_df(spark, [(1, "snargle"), (2, None), (3, "ka"), (4, "lo")])
    model = train_toxicity(
        docs_df, make_df(spark, [(1,), (2,)], "doc_id bigint"), prior=0.2
    )
    assert (
        not len(model.cues) and max(score_texts(spark, model, ["snargle", None])) < 0.3
    )


def test_sample_weights_are_equivalent_to_repeated_rows():
    is_positive = np.array([True, True, False, False])
    has_feature = np.array([1, 0, 1, 0])
    doc_counts = [18, 2, 40, 160]

    def fit(repeats, **options):
        row_indices = np.flatnonzero(has_feature.repeat(repeats))
        return np.append(
            *minimise_risk(
                row_indices,
                0 * row_indices,
                is_positive.repeat(repeats),
                np.array([30.0]),
                0.2,
                **options,
            )
        )

    assert fit(1, documents=np.array(doc_counts)) == pytest.approx(fit(doc_counts))


def test_estimated_risk_on_benign_text_stays_non_negative():
    is_positive = np.arange(300) < 50
    # Each labelled positive has a unique feature, so a model could perfectly separate them from the unlabelled rows.
    weights, bias = minimise_risk(
        np.arange(50), np.arange(50), is_positive, np.full(50, 100.0), prior=0.3
    )
    assert sigmoid(np.array(bias)) - 0.3 * sigmoid(bias + weights).mean() > -0.02


def test_quality_model_learns_from_few_labels_and_handles_edge_cases(spark, chance):
    rows = [
        (n, (junk if n % 4 == 0 else prose)(chance, chance.randrange(20, 120)))
        for n in range(600)
    ]
    labels = [(n, int(n % 4 != 0), None) for n in range(300)] + [
        (1, 1, 0),
        (300, None, 0),
        (None, 1, 0),
        (-1, 0, 0),
    ]
    docs_df = make_docs_df(
        spark, [*rows, rows[1], (601, None), (602, ""), (None, "ka")]
    )
    model = train_quality(
        docs_df, with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    )
    scores = score_texts(
        spark,
        model,
        [*(text for _, text in rows[300:]), prose(chance, 300_000), "", None],
    )
    assert (
        np.mean(
            [(score >= 0.5) == (n % 4 != 0) for n, score in enumerate(scores[:300])]
        )
        >= 0.98
    )
    assert scores[-3] >= 0.5 and 0 <= scores[-2] == scores[-1] <= 1


def test_word_vectors_are_independent_of_partitioning(spark, chance):
    docs_df = make_docs_df(spark, [(doc_id, prose(chance, 30)) for doc_id in range(50)])
    assert np.array_equal(
        build_word_vectors(docs_df), build_word_vectors(docs_df.coalesce(1))
    )


def test_word_vectors_are_unchanged_when_task_emits_partial_sums(spark, chance):
    docs_df = make_docs_df(
        spark, [(doc_id, prose(chance, 200_000)) for doc_id in range(3)]
    ).coalesce(1)
    assert np.array_equal(
        build_word_vectors(docs_df, words_per_sum=300_000), build_word_vectors(docs_df)
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize("train", [train_quality, train_toxicity_from_labels])
@pytest.mark.parametrize(
    "rows, expected", [([], 0.5), ([(1, None), (2, "ka lo")], 0.25)]
)
def test_scores_fall_back_to_smoothed_prior_without_positives(
    spark, train, rows, expected
):
    model = train(
        make_docs_df(spark, rows),
        make_df(spark, [(doc_id, 0, 0) for doc_id, _ in rows], LABELS_SCHEMA),
    )
    assert score_texts(spark, model, ["ka", None]) == pytest.approx([expected] * 2)
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_precision_and_recall_on_held_out_documents(
    spark, large_tables, query, label, least
):
    result = (
        query(spark, large_tables)
        .where("held_out")
        .join(read_table(spark, large_tables, "labels"), "doc_id")
    )
    result = result.toArrow().to_pandas()
    true_positives = (result.predicted * result[label]).sum()
    assert (
        true_positives >= least * result[label].sum()
        and true_positives >= 0.95 * result.predicted.sum()
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_metadata_and_row_order(
    spark, sample_tables, tmp_path, query
):
    flipped_labels = {
        name: when(held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    read_table(spark, sample_tables, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, sample_tables, "documents").withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected, actual = (
        [row[2] for row in rows_of(query(spark, sf_dir))]
        for sf_dir in (sample_tables, str(tmp_path))
    )
    assert actual == pytest.approx(expected)
