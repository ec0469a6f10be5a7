"""Text file readers for JSON Lines logs and the province file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    replace,
    split,
    struct,
    url_decode,
)

from topupwatch.storage import Folder, partition_value

# By default a file stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

BATCH_BYTES_PER_CORE = 256 * 2**20


def backlog_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch for a file backlog, sized to give each core a few tasks."""
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read the log files under ``path`` into ``file_name`` and ``line_text`` columns.

    With ``streaming``, the folder is monitored and each file is read once, so files must be
    complete when they appear.
    """
    reader = spark.read
    if streaming:
        reader = spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=backlog_batch_bytes(spark)
        )
    # A carriage return is valid whitespace in JSON, so split records on line feeds only.
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def read_log_folder(spark: SparkSession, folder: str) -> tuple[list[str], DataFrame]:
    """Return a folder's log file names, including empty files, and a DataFrame of ``file_name`` and ``line_text``.

    Very large files may arrive as part files, in which case every file has a ``file_name=<name>`` partition folder.
    """
    entries = [
        name
        for name in Folder(spark, folder).names()
        if not name.startswith(("_", "."))
    ]
    if entries and all(name.startswith("file_name=") for name in entries):
        lines = spark.read.schema("value string, file_name string").text(
            folder, lineSep="\n"
        )
        return list(map(partition_value, entries)), lines.withColumnRenamed(
            "value", "line_text"
        )
    # Spark returns a URL-encoded name. Escape plus signs so that they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines = spark.read.text(folder, lineSep="\n")
    return entries, lines.select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )


def read_provinces(spark: SparkSession, path: str) -> DataFrame:
    """Load a headerless, tab-separated province file; see :func:`build_province_lookup`.

    If ``path`` is a folder, its files are concatenated in file name order.
    """
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select(
        position.alias("line_no"), col("value").alias("line_text")
    )
    return build_province_lookup(lines)


def build_province_lookup(lines: DataFrame) -> DataFrame:
    """Build a ``provinceCode`` to ``province`` lookup table from ``line_no`` and ``line_text``.

    Keep the last name given for each code, ignoring lines without a name. The join key is unique,
    so joining the lookup cannot duplicate records. Values are not trimmed or case-folded.
    """
    fields = split("line_text", "\t")
    entries = lines.select(
        "line_no",
        get(fields, 0).alias("provinceCode"),
        get(fields, 1).alias("province"),
    )
    return (
        entries.where(col("province") != "")
        .groupBy("provinceCode")
        .agg(max_by("province", "line_no").alias("province"))
    )
