"""Predict whether a top-up will fail and how long it will take."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit

from topupwatch.functions.times import format_instant, start_time
from topupwatch.models.additive import AdditiveModel, TrainingSet
from topupwatch.operators.records import notifications

_MAX_LOG_ODDS = 9.0
_LOG_TIME_STEP = 0.25
_LOG_TIME_CLIP_RADIUS = 1.0
_ROBUST_REFITS = 2


def train_failure_model(records: DataFrame) -> AdditiveModel:
    """Fit a logistic regression for failure on accepted requests or notifications."""
    return TrainingSet(records, ~col("success")).fit_logistic()


def with_failure_probability(records: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add each accepted record's ``probability`` of failure, strictly between 0 and 1."""
    probability = 1 / (1 + exp(-_clamp(col("score"), lit(0.0), _MAX_LOG_ODDS)))
    return model.with_score(records).withColumn("probability", probability)


def train_duration_model(records: DataFrame) -> AdditiveModel:
    """Fit a linear regression for log ``elapsed_ms`` on notifications with a positive duration.

    A few top-ups hang for hours and would inflate every prediction. To limit their influence, the model
    is refitted with each label clipped to a fixed radius around its prediction, as with Huber loss.
    """
    training_set = TrainingSet(
        records, F.round(F.log("elapsed_ms") / _LOG_TIME_STEP) * _LOG_TIME_STEP
    )
    model = training_set.fit_linear()
    for _ in range(_ROBUST_REFITS):
        model = training_set.refit_linear(
            model, lambda label, score: _clamp(label, score, _LOG_TIME_CLIP_RADIUS)
        )
    return model


def split_at_cutoff(log: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the log into training records that start before ``cutoff`` and the remaining holdout records.

    Request IDs sort by start time, so filtering on them directly lets the scan skip whole files.
    """
    is_history = col("requestId") < format_instant(cutoff)
    return log.where(is_history), log.where(~is_history)


def predict_recharge_failure(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on notifications before ``cutoff`` and predict the failure probability of the rest."""
    train_df, holdout_df = map(notifications, split_at_cutoff(log, cutoff))
    scored_df = with_failure_probability(holdout_df, train_failure_model(train_df))
    return scored_df.select(
        "record_id", (~col("success")).alias("failed"), "probability"
    )


def predict_processing_time(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on notifications before ``cutoff`` and predict the processing time of the rest."""
    has_positive_duration = col("receiveNotifyTime") > start_time("requestId")
    train_df, holdout_df = map(
        notifications, split_at_cutoff(log.where(has_positive_duration), cutoff)
    )
    scored_df = train_duration_model(train_df).with_score(holdout_df)
    return scored_df.select(
        "record_id", "elapsed_ms", exp("score").alias("predicted_ms")
    )


def _clamp(value: Column, centre: Column, radius: float) -> Column:
    return least(greatest(value, centre - radius), centre + radius)
