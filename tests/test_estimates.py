"""Tests for sketches, audit sampling and linked client IPs against exact counts computed with pandas."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, nullif, sequence, when

from tests.builders import make_log_df, request, rows_of
from topupwatch.operators.records import accepted_records, with_province
from topupwatch.plans import analysis, audits, batch_jobs, streams
from topupwatch.reports import clients, reconciliation
from topupwatch.sources.archive import Archive
from topupwatch.sources.decoding import decode_log


@pytest.fixture(scope="module", params=["large_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    archive = Archive(spark, folder)
    return (
        with_province(
            accepted_records(archive.log()), archive.provinces(), keep_unknown=True
        )
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def client_requests(records):
    return records[
        ~records.is_notification & records.clientIp.notna() & (records.clientIp != "")
    ]


def approx_estimate(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_heavy_clients(spark, folder, client_requests):
    totals = client_requests.groupby("day").size()
    counts = client_requests.groupby(["day", "clientIp"]).size()
    actual = rows_of(analysis.approx_heavy_clients(spark, folder))
    assert {key for key, count in counts.items() if count > 0.01 * totals[key[0]]} <= {
        row[:2] for row in actual
    }
    for day, client, estimate, total in actual:
        assert total == totals[day]
        assert (
            counts[day, client] >= 0.005 * total >= abs(estimate - counts[day, client])
        )


def test_approx_heavy_clients_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("n") % 1000
    client = (
        when(bucket < 333, "gateway")
        .when(bucket < 344, "just over")
        .when(bucket < 348, "too small")
    )
    log_df = (
        make_log_df(spark, [request()])
        .withColumn("n", explode(sequence(lit(0), lit(99_999))))
        .repartition(7)
    )
    log_df = log_df.withColumn("clientIp", client.otherwise(col("n").cast("string")))
    actual = rows_of(clients.approx_heavy_clients(log_df))
    assert {row[1]: row[2] for row in actual} == pytest.approx(
        {"gateway": 33_300, "just over": 1100}, abs=500
    )


def test_approx_rolling_clients(spark, folder, client_requests):
    daily_ips = dict(list(client_requests.groupby(["province", "day"]).clientIp))
    actual = rows_of(batch_jobs.approx_rolling_clients(spark, folder))
    assert [row[:2] for row in actual] == sorted(daily_ips)
    for province, day, request_count, day_clients, week_clients in actual:
        window_ips = [
            ips
            for (group_province, group_day), ips in daily_ips.items()
            if group_province == province
            and 0 <= (date.fromisoformat(day) - date.fromisoformat(group_day)).days < 7
        ]
        assert request_count == len(daily_ips[province, day])
        assert day_clients == approx_estimate(daily_ips[province, day].nunique())
        assert week_clients == approx_estimate(pd.concat(window_ips).nunique())


def test_approx_time_quantiles(spark, folder, records):
    valid_pdf = records[records.elapsed_ms >= 0].fillna({"sysId": ""})
    groups = {
        (day, False, system): durations
        for (day, system), durations in valid_pdf.groupby(["day", "sysId"]).elapsed_ms
    }
    groups |= {
        (day, True, "*"): durations
        for day, durations in valid_pdf.groupby("day").elapsed_ms
    }
    actual = rows_of(analysis.approx_time_quantiles(spark, folder))
    assert [row[:3] for row in actual] == sorted(groups)
    for day, is_rollup, system, count, *quantiles in actual:
        durations, rank_tolerance = (
            np.sort(groups[day, is_rollup, system]),
            count / 200 + 1,
        )
        assert count == len(durations)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                abs(np.flatnonzero(durations == value) + 1 - probability * count).min()
                <= rank_tolerance
            )


def test_stream_approx_orders(spark, folder):
    log_df = accepted_records(
        decode_log(Archive(spark, folder).messages(), "payload", ["orderId"])
    ).where("is_notification")
    orders_pdf = (
        log_df.select("day", "success", nullif("orderId", lit("")).alias("order"))
        .toArrow()
        .to_pandas()
    )
    assert rows_of(streams.stream_approx_orders(spark, folder)) == [
        (
            day,
            len(group),
            approx_estimate(group.order.nunique()),
            approx_estimate(group[group.success].order.nunique()),
        )
        for day, group in orders_pdf.groupby("day")
    ]


def test_stratified_audit_sample_is_uniform_weighted_and_deterministic(
    spark, folder, records
):
    sample = rows_of(audits.sample_by_province(spark, folder))
    strata = records[records.is_notification].groupby(["province", "success"]).record_id
    assert len(sample) == strata.size().clip(upper=50).sum()
    for stratum, ids in strata:
        sample_weights = {row[0]: row[3] for row in sample if row[1:3] == stratum}
        assert ids.isin(sample_weights).sum() == min(50, len(ids))
        assert set(sample_weights.values()) == {len(ids) / len(sample_weights)}
        assert (
            abs(ids.rank()[ids.isin(sample_weights)].mean() - ids.rank().mean())
            <= len(ids) / 5
        )
    archive = Archive(spark, folder)
    assert (
        rows_of(
            reconciliation.sample_by_province(
                archive.log().repartition(5), archive.provinces()
            )
        )
        == sample
    )


def test_linked_client_groups_match_connected_components(spark, folder):
    edges_pdf = pd.read_parquet(
        f"{folder}/recharge_records.parquet", columns=["orderid", "clientip"]
    )
    edges_pdf = edges_pdf[edges_pdf != ""].dropna().drop_duplicates()
    orders_by_client = defaultdict(set)
    clients_by_order = defaultdict(set)
    for order, client in edges_pdf.itertuples(index=False):
        orders_by_client[client].add(order)
        clients_by_order[order].add(client)
    expected, unvisited = [], set(orders_by_client)
    while unvisited:
        component, orders, frontier = set(), set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            new_orders = (
                set().union(*(orders_by_client[client] for client in frontier)) - orders
            )
            orders |= new_orders
            frontier = (
                set().union(*(clients_by_order[order] for order in new_orders))
                - component
            )
        unvisited -= component
        if len(component) > 1:
            component_summary = min(component), len(component), len(orders)
            expected += [(client, *component_summary) for client in component]
    assert expected
    assert rows_of(analysis.linked_client_groups(spark, folder)) == sorted(expected)
