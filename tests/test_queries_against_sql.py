"""Verify that each exact query returns the same rows as its reference SQL statement."""

import threading

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import connect_duckdb
from topupwatch.cli import get_named_queries
from topupwatch.plans.sql import load_statements
from topupwatch.sinks.parquet import ParquetTable
from topupwatch.sources import files

STATEMENTS = load_statements()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    exact_cols = [
        column.name
        for column in expected.schema
        if not pa.types.is_floating(column.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in set(expected.column_names) - set(exact_cols):
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, err_msg=name
        )


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_query_matches_reference_sql(spark, request, monkeypatch, tables, name):
    # Force one file per batch. The edge-case messages are spread across three files in random order.
    monkeypatch.setattr(files, "BATCH_BYTES_PER_CORE", 1)
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(get_named_queries()[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "live_monitor",
        "resume_from_offsets",
        "stream_overdue_requests",
        "request_reports",
    ],
)
def test_query_recovers_from_cache_and_shuffle_loss_before_each_write(
    spark, awkward_tables, monkeypatch, name
):
    spark_env = spark._jsc.sc().env()
    original_write = ParquetTable._write
    write_lock = threading.Lock()

    def evict_and_write(table, *args):
        with write_lock:
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            original_write(table, *args)

    monkeypatch.setattr(ParquetTable, "_write", evict_and_write)
    expected = connect_duckdb(awkward_tables).sql(STATEMENTS[name]).to_arrow_table()
    assert_same_table(
        get_named_queries()[name](spark, awkward_tables).toArrow(), expected
    )
