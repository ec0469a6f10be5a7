"""The settings file of a deployment, in TOML; ``settings.example.toml`` shows every entry."""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from pyspark.sql import SparkSession

from topupwatch.sinks.base import Store
from topupwatch.sinks.jdbc import JdbcStore
from topupwatch.sinks.parquet import ParquetStore
from topupwatch.sinks.redis import RedisStore, redis_connector
from topupwatch.sinks.tables import OFFSETS, OVERVIEW, OVERVIEW_HASH_PATTERN
from topupwatch.sources.messages import (
    BATCH_SECONDS,
    MESSAGES_PER_SECOND,
    CapturedSource,
    KafkaSource,
    MessageSource,
)
from topupwatch.streaming.monitor import MonitorSettings

_GLOB_CHAR_PATTERN = re.compile(r"[][*?\\]")
_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


@dataclass(frozen=True)
class Settings:
    """Source and sink settings for a deployment. Fields that may contain credentials are excluded from ``repr``."""

    province_file: str
    work_folder: str
    reports: str | None = field(default=None, repr=False)
    hashes: str | None = field(default=None, repr=False)
    redis_cluster: bool = False
    jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)
    group: str = "monitor"
    topics: str | None = None
    brokers: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)
    captured_messages: str | None = None
    batch_seconds: int = BATCH_SECONDS
    messages_per_second: int = MESSAGES_PER_SECOND

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load a settings file, expanding ``${NAME}`` environment variable references."""
        with open(path, "rb") as file:
            config = _expand_env_vars(tomllib.load(file))
        if unknown := sorted(set(config) - {setting.name for setting in fields(cls)}):
            raise ValueError(f"Unknown settings in {path}: {', '.join(unknown)}.")
        if missing := sorted({"province_file", "work_folder"} - set(config)):
            raise ValueError(f"Missing settings in {path}: {', '.join(missing)}.")
        return cls(**config)

    def source(self) -> MessageSource:
        """Return the configured message source: Kafka or captured messages."""
        if bool(self.brokers) == bool(self.captured_messages):
            raise ValueError("Set either brokers or captured_messages.")
        if self.captured_messages:
            return CapturedSource(self.captured_messages)
        return KafkaSource(
            self.brokers, self.batch_seconds * self.messages_per_second, self.kafka
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.work_folder}/checkpoints/{job_name}"

    def work_store(self, spark: SparkSession) -> ParquetStore:
        """Return the Parquet store under ``work_folder``."""
        return ParquetStore(spark, f"{self.work_folder}/tables")

    def report_store(self, spark: SparkSession) -> Store:
        """Return the store for report tables."""
        return self._open(spark, self.reports)

    def hash_store(self, spark: SparkSession) -> Store:
        """Return the store for daily overview hashes and consumer group offsets."""
        return self._open(spark, self.hashes)

    def monitor(self, spark: SparkSession) -> MonitorSettings:
        """Build the source and sink settings for the streaming monitor."""
        stores = (
            self.hash_store(spark),
            self.report_store(spark),
            self.work_store(spark),
        )
        return MonitorSettings(
            self.source(), self.topics, self.group, self.province_file, *stores
        )

    def landing_folder(self) -> str:
        """Return the landing directory for ingested messages."""
        return f"{self.work_folder}/landed"

    def _open(self, spark: SparkSession, location: str | None) -> Store:
        if location is None:
            return self.work_store(spark)
        if location.startswith("jdbc:"):
            return JdbcStore(spark, location, self.jdbc)
        if location.startswith(("redis://", "rediss://")):
            key_patterns = {
                OVERVIEW.name: OVERVIEW_HASH_PATTERN,
                OFFSETS.name: _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", self.group),
            }
            return RedisStore(
                spark, redis_connector(location, self.redis_cluster), key_patterns
            )
        return ParquetStore(spark, location)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(entry) for key, entry in value.items()}
    return (
        _ENV_VAR_PATTERN.sub(_resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(f"The environment variable {match[1]} is not set.")
    return os.environ[match[1]]
