"""Tests for the models: holdout accuracy, data leakage, and unusual or missing training data."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from tests.builders import FAILED, NOON, at, make_log_df, notification, request, rows_of
from topupwatch.functions.times import format_instant
from topupwatch.models import outcomes, segments, traffic
from topupwatch.models.additive import AdditiveModel
from topupwatch.operators.records import (
    accepted_records,
    accepted_requests,
    with_province,
)
from topupwatch.plans import predictions, streams
from topupwatch.sources.archive import Archive
from topupwatch.streaming import scoring

CUTOFF = predictions.HOLDOUT_START


@pytest.fixture(scope="module", params=["sample_tables", "large_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(spark, folder):
    archive = Archive(spark, folder)
    records_df = with_province(
        accepted_records(archive.log()), archive.provinces(), keep_unknown=True
    ).where("is_notification")
    return to_pandas(outcomes.split_at_cutoff(records_df, CUTOFF)[0])


def to_pandas(df):
    return df.toArrow().to_pandas()


def log_loss(failed, probability):
    return -np.where(failed, np.log(probability), np.log1p(-probability)).mean()


def area_under_curve(scores):
    positives = scores.failed.sum()
    negatives = (~scores.failed).sum()
    return (
        scores.probability.rank()[scores.failed].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_failure_model_outperforms_base_rate(spark, folder, history):
    scores = to_pandas(predictions.predict_recharge_failure(spark, folder))
    assert scores.probability.between(0, 1, inclusive="neither").all()
    assert log_loss(scores.failed, scores.probability) <= 0.97 * log_loss(
        scores.failed, (~history.success).mean()
    )
    assert area_under_curve(scores) >= 0.68


def test_duration_model_outperforms_median_baseline(spark, folder, history):
    scores = to_pandas(predictions.predict_processing_time(spark, folder))
    median = history.elapsed_ms[history.elapsed_ms > 0].median()
    errors = np.log(scores.predicted_ms / scores.elapsed_ms)
    assert errors.abs().mean() <= 0.9 * np.log(median / scores.elapsed_ms).abs().mean()
    assert abs(errors.median()) < 0.1


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, folder, history):
    forecast = to_pandas(predictions.forecast_province_load(spark, folder))
    recent_pdf = history[history.start >= format_instant(CUTOFF - timedelta(hours=264))]
    counts = recent_pdf.groupby(["province", "hour"]).size()
    means = recent_pdf.groupby("province").size() / 264
    previous_week_counts = [
        counts.get(
            (
                province,
                f"{datetime.strptime(hour, '%Y%m%d%H') - timedelta(days=7):%Y%m%d%H}",
            ),
            0,
        )
        for province, hour in zip(forecast.province, forecast.hour)
    ]
    assert len(forecast) == 72 * len(means)
    rmse = root_mean_square(forecast.forecast - forecast.actual)
    assert rmse < root_mean_square(previous_week_counts - forecast.actual)
    assert rmse < root_mean_square(forecast.province.map(means) - forecast.actual)


def test_streaming_scores_outperform_base_rate(spark, large_tables):
    scores = to_pandas(streams.stream_score_requests(spark, large_tables))
    train_df, _ = outcomes.split_at_cutoff(
        accepted_requests(Archive(spark, large_tables).log()), streams.SECOND_WEEK
    )
    base_rate = 1 - to_pandas(train_df.select("success")).success.mean()
    assert not scores.duplicated(["topic", "partition_no", "offset_no"]).any()
    assert log_loss(scores.failed, scores.probability) < log_loss(
        scores.failed, base_rate
    )
    assert area_under_curve(scores) >= 0.6


def test_segments_are_compact_and_deterministic(spark, folder):
    segments_df = predictions.client_segments(spark, folder)
    clients_pdf = to_pandas(segments_df)
    log_features = np.log1p(
        clients_pdf[["requests", "active_days", "mean_fee"]].clip(lower=0)
    )
    features = log_features.assign(failure_share=clients_pdf.failure_share)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clients_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clients_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[clients_pdf.index, clients_pdf.segment].sum()
        <= 0.5 * (features.to_numpy() ** 2).sum()
    )
    reordered_df = segments.client_segments(Archive(spark, folder).log().repartition(5))
    assert rows_of(reordered_df.select("clientip", "segment")) == rows_of(
        segments_df.select("clientip", "segment")
    )


def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, sample_tables
):
    archive = Archive(spark, sample_tables)
    is_held_out = col("requestId") >= format_instant(CUTOFF)
    label_overrides = {"bussinessRst": FAILED, "receiveNotifyTime": "20250101000000000"}
    relabeled_df = (
        archive.log()
        .repartition(3)
        .withColumns(
            {
                name: when(is_held_out, value).otherwise(col(name))
                for name, value in label_overrides.items()
            }
        )
    )
    for predict, label_col in [
        (outcomes.predict_recharge_failure, "failed"),
        (outcomes.predict_processing_time, "elapsed_ms"),
        (
            lambda log_df, cutoff: traffic.forecast_province_load(
                log_df, archive.provinces(), cutoff
            ),
            "actual",
        ),
    ]:
        baseline = set(rows_of(predict(archive.log(), CUTOFF).drop(label_col)))
        assert baseline and baseline <= set(
            rows_of(predict(relabeled_df, CUTOFF).drop(label_col))
        )


def test_failure_model_is_robust_to_duplicate_records(spark, sample_tables):
    duplicates_df = make_log_df(
        spark,
        [
            notification(
                provinceCode="349", channelCode="0110", sysId="s01", shouldfee="5000"
            )
        ]
        * 6000,
    )
    log_df = Archive(spark, sample_tables).log()
    baseline, skewed = (
        to_pandas(outcomes.predict_recharge_failure(df, CUTOFF))
        for df in (log_df, log_df.union(duplicates_df))
    )
    assert log_loss(skewed.failed, skewed.probability) < 1.01 * log_loss(
        baseline.failed, baseline.probability
    )


@pytest.mark.parametrize("earlier", [0, 3, 40])
def test_scores_unseen_inputs_with_small_or_single_class_training_set(spark, earlier):
    unseen = [
        notification(provinceCode=None),
        notification(channelCode="new", shouldfee="-1", prodCnt="many"),
    ]
    log_df = make_log_df(
        spark, [notification(at(days=-1), channelCode="0110")] * earlier + unseen
    )
    assert [
        0 < row[2] < 1
        for row in rows_of(outcomes.predict_recharge_failure(log_df, NOON))
    ] == [True, True]
    assert [
        0 < row[2] < 10**4
        for row in rows_of(outcomes.predict_processing_time(log_df, NOON))
    ] == [True, True]


@pytest.mark.parametrize("fees", [[], ["5"], ["5", "5"], ["5", "-5", "5000"]])
def test_fewer_distinct_clients_than_segments(spark, fees):
    log_df = make_log_df(
        spark,
        [request(clientIp=f"192.0.2.{i}", chargefee=fee) for i, fee in enumerate(fees)],
    )
    assert {row[-1] for row in rows_of(segments.client_segments(log_df))} == set(
        range(len(set(fees)))
    )


def test_stream_scores_each_message_exactly_once_with_saved_model(
    spark, feed, tmp_path
):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    train_records = [
        request(channelCode="bad", bussinessRst=FAILED),
        request(channelCode="good"),
    ] * 200
    trained_model = outcomes.train_failure_model(
        accepted_requests(make_log_df(spark, train_records))
    )
    trained_model.save(spark, model_path)
    loaded_model = AdditiveModel.load(spark, model_path)
    assert (loaded_model.intercept, rows_of(loaded_model.effects)) == (
        trained_model.intercept,
        rows_of(trained_model.effects),
    )

    message = feed.message(request(channelCode="bad"))
    feed.add(message, message, request(at(days=-1)))
    feed.catch_up(scoring.start_request_scoring, model_path, scores_path, since=NOON)
    feed.add(
        message,
        request(channelCode="bad", bussinessRst=FAILED),
        request(channelCode="good"),
    )
    feed.catch_up(scoring.start_request_scoring, model_path, scores_path, since=NOON)
    actual = rows_of(
        scoring.request_scores(spark, scores_path)
        .read()
        .select("offset_no", "probability")
    )
    assert [offset for offset, _ in actual] == [0, 2, 3]
    assert actual[0][1] == actual[1][1] > 0.5 > actual[2][1]


def test_model_learns_effect_for_rare_level_of_high_cardinality_feature(spark):
    common_records = [request(provinceCode=str(code)) for code in range(1200)] * 25
    model = outcomes.train_failure_model(
        accepted_requests(
            make_log_df(
                spark,
                common_records
                + [request(provinceCode="rare", bussinessRst=FAILED)] * 20,
            )
        )
    )
    test_df = accepted_requests(
        make_log_df(spark, [request(provinceCode="7"), request(provinceCode="rare")])
    )
    common_row, rare_row = rows_of(
        outcomes.with_failure_probability(test_df, model).select(
            "record_id", "probability"
        )
    )
    assert model.effects.where("level LIKE 'province_code=%'").count() == 1201
    assert rare_row[1] > 10 * common_row[1]


def test_models_outperform_baselines_with_training_data_replicated_100x(
    spark, sample_tables
):
    train_df, holdout_df = outcomes.split_at_cutoff(
        Archive(spark, sample_tables).log(), CUTOFF
    )
    train_pdf = to_pandas(accepted_records(train_df).where("is_notification"))
    log_df = (
        train_df.withColumn("copy", explode(sequence(lit(1), lit(100))))
        .drop("copy")
        .union(holdout_df)
    )
    scores = to_pandas(outcomes.predict_recharge_failure(log_df, CUTOFF))
    assert log_loss(scores.failed, scores.probability) <= 0.97 * log_loss(
        scores.failed, (~train_pdf.success).mean()
    )
    durations = to_pandas(outcomes.predict_processing_time(log_df, CUTOFF))
    baseline_error = (
        np.log(
            train_pdf.elapsed_ms[train_pdf.elapsed_ms > 0].median()
            / durations.elapsed_ms
        )
        .abs()
        .mean()
    )
    assert (
        np.log(durations.predicted_ms / durations.elapsed_ms).abs().mean()
        <= 0.9 * baseline_error
    )
