"""Score streaming requests with a saved failure model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.predicates import REQUEST_SERVICE
from topupwatch.functions.times import format_instant
from topupwatch.models.additive import INPUT_FIELDS, AdditiveModel
from topupwatch.models.outcomes import with_failure_probability
from topupwatch.operators.records import accepted_requests
from topupwatch.sinks.arrivals import ArrivalLog
from topupwatch.sources.decoding import decode_service
from topupwatch.streaming.landing import start_deduplicated_append
from topupwatch.streaming.runtime import Run


def request_scores(spark: SparkSession, folder: str) -> ArrivalLog:
    """Return the output table of :func:`start_request_scoring`."""
    metadata_schema = (
        "topic string, partition_no int, offset_no bigint, arrived_at timestamp_ntz"
    )
    return ArrivalLog(
        spark, folder, f"{metadata_schema}, failed boolean, probability double"
    )


def start_request_scoring(
    messages: DataFrame,
    model_path: str,
    folder: str,
    run: Run,
    since: datetime = datetime.min,
) -> StreamingQuery:
    """Append the failure probability of each request starting at or after ``since``, once per message.

    The actual outcome is stored with the score for model monitoring; it is not used as a feature.
    """
    model = AdditiveModel.load(messages.sparkSession, model_path)
    requests_df = accepted_requests(
        decode_service(messages, "payload", REQUEST_SERVICE, INPUT_FIELDS)
    )
    scored_df = with_failure_probability(
        requests_df.where(col("start") >= format_instant(since)), model
    )
    failed_col = (~col("success")).alias("failed")
    output_df = scored_df.select(
        "topic", "partition_no", "offset_no", "arrived_at", failed_col, "probability"
    )
    return start_deduplicated_append(
        output_df, request_scores(messages.sparkSession, folder), run
    )
