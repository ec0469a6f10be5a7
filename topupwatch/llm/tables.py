"""Readers for corpus tables (one Parquet file or folder each) and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents whose labels no model may train on."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels of documents outside the holdout set."""
    return read_table(spark, folder, "labels").where(~held_out())
