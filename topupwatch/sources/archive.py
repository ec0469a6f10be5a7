"""An archive of captured tables, each stored as a Parquet file or folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from topupwatch.sources.decoding import CORE_FIELDS, EXTRA_FIELDS
from topupwatch.sources.files import build_province_lookup
from topupwatch.sources.messages import MESSAGE_SCHEMA, CapturedSource

_FIELDS = (*CORE_FIELDS, *EXTRA_FIELDS)
_RECORD_COLUMNS = ", ".join(
    f"{name.lower()} {'int' if name == 'prodCnt' else 'string'}" for name in _FIELDS
)

SCHEMAS = {
    "recharge_records": f"record_id bigint, {_RECORD_COLUMNS}",
    "recharge_messages": MESSAGE_SCHEMA,
    "recharge_lines": "line_id bigint, file_name string, line_text string",
    "offset_commits": "commit_id bigint, consumer_group string, topic_partition string, until_offset bigint",
    "province_lines": "line_no bigint, line_text string",
    "stored_failprovince": "hour_key string, province string, cnt bigint",
    "stored_recharge_hour": "hour_key string, cnt bigint, money double",
}


@dataclass(frozen=True)
class Archive:
    """Access to the tables in :data:`SCHEMAS`, stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def log(self) -> DataFrame:
        """Read the parsed log records as ``record_id`` plus string columns named after the JSON keys."""
        cast_exprs = [f"CAST({name.lower()} AS string) AS {name}" for name in _FIELDS]
        return self.table("recharge_records").selectExpr("record_id", *cast_exprs)

    def messages(self) -> DataFrame:
        """Read the messages captured from the broker."""
        return self.table("recharge_messages")

    def message_source(self) -> CapturedSource:
        """Return a streaming source that replays the captured messages."""
        return CapturedSource(self._path("recharge_messages"))

    def provinces(self) -> DataFrame:
        """Return the lookup table from province code to name."""
        return build_province_lookup(self.table("province_lines"))

    def export_log_files(self, folder: str, condition: Column | str = "true") -> str:
        """Export the lines matching ``condition`` as unmodified text to a new folder and return its path.

        The output is partitioned by ``file_name`` so that a very large file can be written as several part files.
        """
        lines = (
            self.table("recharge_lines")
            .where(condition)
            .select("file_name", "line_text")
        )
        lines.write.partitionBy("file_name").text(folder)
        return folder

    def export_province_file(self, folder: str) -> str:
        """Export the province lines as text, in line order, to a new folder and return its path."""
        self.table("province_lines").orderBy("line_no").select("line_text").write.text(
            folder
        )
        return folder

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
