"""Tests for the physical plan properties that determine report scalability."""

import re

import pytest

from tests.builders import (
    NOON,
    at,
    make_df,
    make_log_df,
    request,
    measure_shuffle_write,
)
from topupwatch.cli import get_named_queries
from topupwatch.functions.predicates import REQUEST_SERVICE
from topupwatch.functions.times import HOUR_MS, instant_ms
from topupwatch.models import traffic
from topupwatch.operators.records import with_reject_reason
from topupwatch.reports import broker, clients, overview, reconciliation, requests
from topupwatch.sinks.tables import WAITING_REQUESTS
from topupwatch.sources.archive import Archive
from topupwatch.sources.decoding import decode_log, decode_service


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "daily_overview",
        "orders_per_minute",
        "overview_hashes",
        "hourly_province_failures",
        "province_success",
        "top_provinces",
        "hourly_recharge",
        "report_reconciliation",
        "approx_heavy_clients",
        "approx_time_quantiles",
    ],
)
def test_core_report_uses_one_pruned_scan_and_one_shuffle_of_partial_aggregates(
    spark, sample_tables, explain, name
):
    plan = explain(get_named_queries()[name](spark, sample_tables))
    assert (
        parse_plan_nodes(plan).count("Scan"),
        parse_plan_nodes(plan).count("Exchange"),
    ) == (1, 1)
    assert "partial_count" in plan
    assert "EqualTo(interfacrst,0000)" in re.search(r"PushedFilters: .*", plan)[0]
    assert "orderid" not in re.search(r"ReadSchema: .*", plan)[0]
    assert not re.search(r"Python|Arrow|SortMergeJoin|NestedLoop|Cartesian", plan)


def test_fact_table_requires_no_shuffle(spark, sample_tables, explain):
    assert "Exchange" not in parse_plan_nodes(
        explain(get_named_queries()["enrich_records"](spark, sample_tables))
    )


@pytest.mark.parametrize(
    "name", ["slowest_recharges", "sample_by_province", "failure_code_ranking"]
)
def test_top_n_applies_window_group_limit_before_shuffle(
    spark, sample_tables, explain, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        explain(get_named_queries()[name](spark, sample_tables)),
    )


def test_join_with_unwritten_table_avoids_nested_loop(spark, store, explain):
    attempts_df = spark.range(10).selectExpr("CAST(id AS string) AS requestId")
    assert "NestedLoop" not in explain(
        attempts_df.join(store.table(WAITING_REQUESTS).read(), "requestId", "full")
    )


def test_json_payload_is_parsed_once(spark, sample_tables, provinces, explain):
    messages_df = Archive(spark, sample_tables).messages()
    for report_df in (
        broker.arrival_lateness(messages_df),
        overview.overview_hash(decode_log(messages_df, "payload")),
        requests.requests_by_hour(
            decode_service(messages_df, "payload", REQUEST_SERVICE), provinces
        ),
        with_reject_reason(decode_log(messages_df, "payload"), provinces).where(
            "reject_reason IS NOT NULL"
        ),
    ):
        assert explain(report_df).count("from_json") == 1


def test_only_rewound_messages_are_parsed(spark, sample_tables, explain):
    ranges_df = make_df(
        spark, [("topup-2", 16, 48)], "topic_partition string, low bigint, high bigint"
    )
    rewound_df = broker.rewound_messages(
        Archive(spark, sample_tables).messages(), ranges_df
    )
    plan = explain(rewound_df)
    assert plan.index("Join type: LeftSemi") < plan.index("from_json")
    assert 0 < rewound_df.count() <= 32


def test_archive_feed_diff_shuffles_only_mismatched_payloads(
    spark, sample_tables, explain, monkeypatch
):
    archive = Archive(spark, sample_tables)
    captured_dfs = []
    original_broadcast = reconciliation.broadcast_if_small
    monkeypatch.setattr(
        reconciliation,
        "broadcast_if_small",
        lambda df: captured_dfs.append(df) or original_broadcast(df),
    )
    nodes = parse_plan_nodes(
        explain(
            reconciliation.archive_feed_diff(
                archive.table("recharge_lines"), archive.messages()
            )
        )
    )
    assert nodes.count("Exchange") == 1 and nodes.index(
        "BroadcastHashJoin"
    ) < nodes.index("Exchange")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", explain(captured_dfs[0]))
    assert shuffle_inputs and not re.search("text|payload", "".join(shuffle_inputs))


def test_forecast_pushes_down_hour_range_filter(
    spark, sample_tables, provinces, explain
):
    start_hour = instant_ms(NOON) // HOUR_MS
    plan = explain(
        traffic.hourly_orders(
            Archive(spark, sample_tables).log(), provinces, start_hour, start_hour + 11
        )
    )
    assert (
        "GreaterThanOrEqual(requestid,20240301120000000), LessThan(requestid,20240302000000000)"
        in plan
    )


def test_client_bursts_shuffles_most_attempts_to_single_time_bucket(spark):
    log_df = make_log_df(
        spark, [request(at(seconds=10 * i), clientIp="gateway") for i in range(1800)]
    )
    shuffled_rows, _ = measure_shuffle_write(
        spark, clients.client_bursts(log_df).collect
    )
    assert 1800 <= shuffled_rows < 2.5 * 1800


def test_client_bursts_collapses_duplicates_before_shuffle(spark):
    log_df = make_log_df(spark, [request(clientIp="gateway")] * 1800).coalesce(2)
    shuffled_rows, _ = measure_shuffle_write(
        spark, clients.client_bursts(log_df).collect
    )
    assert shuffled_rows < 10
