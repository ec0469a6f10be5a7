"""Test corpus queries on full tables against SQL and Python references, and on empty tables."""

import hashlib
import inspect

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.builders import rows_of
from tests.llm.test_credentials import rule_spans
from tests.test_queries_against_sql import assert_same_table
from topupwatch.llm import queries, sql

TABLES = "documents", "labels", "benchmark", "embeddings", "pages"
QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize(
    "query",
    [queries.substring_dedup, queries.benchmark_contamination, queries.warc_round_trip],
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{sample_tables}/{name}.parquet").create_view(name)
    expected = connection.sql(sql.get_reference_sql(query.__name__)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(query(spark, sample_tables).toArrow(), expected)


def test_secret_scan_reports_rule_span_counts_and_digest(spark, sample_tables):
    expected = []
    for doc in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist():
        spans = rule_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
            )
        )
    assert rows_of(queries.secret_scan(spark, sample_tables).drop("spans")) == sorted(
        expected
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, sample_tables, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
