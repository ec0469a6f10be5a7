"""Queries that run each corpus operator on a full table in a folder, reducing texts to digests for auditing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from topupwatch.llm.credentials import SECRET_RULES, scan_secrets
from topupwatch.llm.decontamination import find_contamination
from topupwatch.llm.embeddings import embedding_classes
from topupwatch.llm.jaccard import jaccard_classes
from topupwatch.llm.packing import bucket_sequences, decompose
from topupwatch.llm.privacy import PII_RULES, sanitise
from topupwatch.llm.quality import QUALITY_THRESHOLD, train_quality
from topupwatch.llm.spans import Rule
from topupwatch.llm.substrings import remove_repeated_passages
from topupwatch.llm.tables import held_out, read_table, read_training_labels
from topupwatch.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_from_labels
from topupwatch.llm.warc.archive import write_archive
from topupwatch.storage import scratch_folder


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages duplicated from earlier documents.

    Returns each document's total and removed word counts and a digest of the remaining text.
    """
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), keep_layout=False
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out documents."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity_from_labels(
        docs.where(~held_out()), read_training_labels(spark, folder)
    )
    return _build_predictions(docs, model.score("text"), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    return _build_predictions(
        docs,
        train_quality(docs, read_training_labels(spark, folder)).score("text"),
        QUALITY_THRESHOLD,
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per rule and all spans, including inferred ones."""
    return _build_span_report(
        scan_secrets(read_table(spark, folder, "documents")), SECRET_RULES
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9) and its connected component."""
    return embedding_classes(read_table(spark, folder, "embeddings"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each benchmark item with the documents that contain at least 80% of its five-word shingles."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look up every URL in the index and return the records read back."""
    pages = read_table(spark, folder, "pages")
    archive = write_archive(pages, scratch_folder(spark))
    records = archive.records(archive.captures(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def jaccard_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate links (five-word shingle Jaccard similarity >= 0.8) and its cluster."""
    return jaccard_classes(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each chunk's position and checksum."""
    chunks = decompose(read_table(spark, folder, "documents"))
    return bucket_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts per rule and all spans, including revealing terms."""
    return _build_span_report(
        sanitise(read_table(spark, folder, "documents").select("doc_id", "text")),
        PII_RULES,
    )


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_span_report(scanned_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in rules]
    return scanned_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
