"""From raw documents to training sequences: filter, deduplicate, decontaminate, sanitise and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. Every stage except the last preserves
its input columns, regardless of their names. Text is never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, struct, when, xxhash64

from topupwatch.llm.decontamination import find_contamination
from topupwatch.llm.jaccard import jaccard_classes
from topupwatch.llm.packing import bucket_sequences, decompose
from topupwatch.llm.privacy import sanitise
from topupwatch.llm.quality import QUALITY_THRESHOLD, train_quality
from topupwatch.llm.tables import read_table, read_training_labels
from topupwatch.operators.lookups import broadcast_if_small
from topupwatch.session import build_session
from topupwatch.storage import Folder, stored, temporary_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_COMPLETION_MARKER = ".finished"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Decorate a stage to cap Arrow batches at 4 MB, unless the session already sets a limit.

    Executors retain buffers sized for their largest batch, so memory usage accumulates across stages.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold.

    Scores depend only on the text (null is treated as empty), so duplicate rows get the same result and
    null IDs have no effect. The threshold is inclusive. If there are no labels, every document passes.
    """
    model = train_quality(docs, read_training_labels(spark, sf_dir))
    return docs.where(model.score("text") >= QUALITY_THRESHOLD)


@_with_arrow_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    If that row is duplicated, one copy is kept. Rows with no words or a null ID are not clustered and are kept.
    """
    linked_df = (
        jaccard_classes(docs).where("n_links > 0").groupBy("doc_id", "kept").count()
    )
    duplicate_ids_df = broadcast_if_small(
        linked_df.where("NOT kept OR count > 1").select("doc_id", "kept")
    )
    deduplicated_df = docs.join(
        duplicate_ids_df.where("kept").select("doc_id"), "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return _align_columns(
        docs,
        docs.join(duplicate_ids_df.select("doc_id"), "doc_id", "anti").unionByName(
            deduplicated_df
        ),
    )


@_with_arrow_batch_limit
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    The join key is a hash of the ID and text, so null and duplicate IDs are safe. Rows with null or
    empty text are kept.
    """
    keyed_df = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"), "text", struct("*").alias("row")
    )
    contaminated_df = (
        find_contamination(keyed_df, read_table(spark, sf_dir, "benchmark"))
        .select("doc_id")
        .distinct()
    )
    return keyed_df.join(broadcast_if_small(contaminated_df), "doc_id", "anti").select(
        "row.*"
    )


@_with_arrow_batch_limit
def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that reveal it, and update ``n_chars`` for modified text.

    All rows are kept, including duplicates. Null and empty text is left unchanged.
    """
    redacted_df = sanitise(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    row_struct = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row_struct = row_struct.withField(
            "n_chars", when(size("spans") > 0, length).otherwise(col("rest.n_chars"))
        )
    return _align_columns(
        docs, redacted_df.select(row_struct.alias("row")).select("row.*")
    )


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and their checksum.

    All rows are packed, including duplicates. Null or empty text produces only the EOS token.
    """
    return bucket_sequences(decompose(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark) as temp_dir:
        for _, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, sf_dir), temp_dir)
        return stored(STAGES[-1][1](spark, docs, sf_dir))


def run_resumable(spark: SparkSession, sf_dir: str, target: str) -> dict[str, str]:
    """Like :func:`run`, but checkpoint each stage's output under ``target`` and return the paths by stage name.

    Completed stages are skipped, so use a new ``target`` when the input changes.
    Each attempt writes to its own directory. Output from failed attempts is ignored but not deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{target}/{name}")
        attempt = next(
            (
                entry.removesuffix(_COMPLETION_MARKER)
                for entry in stage_dir.names()
                if entry.endswith(_COMPLETION_MARKER)
            ),
            None,
        )
        if attempt is None:
            attempt = f"attempt-{len(stage_dir.names()) + 1}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{stage_dir.path}/{attempt}", compression="zstd"
            )
            stage_dir.touch(attempt + _COMPLETION_MARKER)
        paths[name] = f"{stage_dir.path}/{attempt}"
        docs = spark.read.parquet(paths[name])
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "target",
        help="the folder for the stages' results; name it again to resume a run",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_resumable(spark, args.tables, args.target).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _align_columns(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Reorder the columns of ``rows`` to match ``docs``."""
    return docs.limit(0).unionByName(rows)


if __name__ == "__main__":
    main()
