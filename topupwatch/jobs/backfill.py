"""Idempotent backfill jobs that correct the live tables from historical logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from topupwatch.functions.times import day_key
from topupwatch.reports.clients import client_sketches
from topupwatch.reports.quality import hourly_province_failures, hourly_recharge
from topupwatch.sinks.base import Store, with_deletions
from topupwatch.sinks.tables import CLIENT_SKETCHES, HOURLY_RECHARGE, PROVINCE_FAILURES
from topupwatch.storage import materialize


def backfill_province_failures(
    log: DataFrame, provinces: DataFrame, store: Store
) -> DataFrame:
    """Recompute and upsert failure counts per hour and province, leaving other rows unchanged.

    Returns the upserted keys with a ``change`` column of ``inserted`` or ``updated``.
    """
    table = store.table(PROVINCE_FAILURES)
    keys = list(PROVINCE_FAILURES.keys)
    existing = table.read().select(*keys, lit("updated").alias("change"))
    counts = hourly_province_failures(log, provinces)
    changes = materialize(
        counts.join(existing, keys, "left").fillna({"change": "inserted"})
    )
    table.upsert(changes)
    return changes.select(*keys, "change")


def restate_hourly_recharge(log: DataFrame, store: Store) -> DataFrame:
    """Overwrite the hourly rows of every day with a successful recharge in the log, in a single write.

    Within those days, stored hours that are missing from the log are deleted. Returns the hours written.
    """
    table = store.table(HOURLY_RECHARGE)
    hourly_totals = materialize(hourly_recharge(log))
    affected_days = hourly_totals.select(day_key("hour").alias("day")).distinct()
    stale_hours = (
        table.read()
        .select("hour", day_key("hour").alias("day"))
        .join(affected_days, "day", "left_semi")
        .join(hourly_totals, "hour", "left_anti")
    )
    table.upsert(with_deletions(hourly_totals, stale_hours.select("hour")))
    return hourly_totals.select("hour")


def upsert_client_sketches(log: DataFrame, provinces: DataFrame, store: Store) -> None:
    """Upsert the client address sketch for each province and day. The log must contain complete days."""
    store.table(CLIENT_SKETCHES).upsert(client_sketches(log, provinces))
