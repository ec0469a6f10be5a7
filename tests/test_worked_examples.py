"""Check reports against hand-calculated results, including ties, day boundaries and exact thresholds."""

import json

import pytest

from tests.builders import (
    FAILED,
    NOON,
    at,
    make_df,
    make_log_df,
    notification,
    request,
    rows_of,
)
from topupwatch.functions.times import format_instant
from topupwatch.reports import (
    broker,
    clients,
    facts,
    failures,
    orders,
    overview,
    quality,
    reconciliation,
)
from topupwatch.sources.archive import SCHEMAS
from topupwatch.sources.messages import MESSAGE_SCHEMA

MIDNIGHT = at(hours=12)
JUST_BEFORE_MIDNIGHT = at(hours=12, milliseconds=-100)


def failed_notification(start=NOON, serial=1, **fields):
    return notification(start, serial, **{"bussinessRst": FAILED, **fields})


def make_notifications(start, failure_count, success_count, **fields):
    return [failed_notification(start, **fields)] * failure_count + [
        notification(start, **fields)
    ] * success_count


@pytest.fixture
def report(spark):
    return lambda report_fn, records, *args, **kwargs: rows_of(
        report_fn(make_log_df(spark, records), *args, **kwargs)
    )


def test_order_outcomes(report):
    records = [
        *[failed_notification(JUST_BEFORE_MIDNIGHT, orderId="a")] * 2,
        notification(MIDNIGHT, took_ms=900, orderId="a"),
        notification(MIDNIGHT, took_ms=400, orderId="a"),
        request(orderId="b"),
        failed_notification(orderId="b"),
        request(orderId="c"),
        request(orderId="d", bussinessRst=""),
        request(orderId=""),
    ]
    assert report(orders.order_outcomes, records) == [
        ("a", 2, "20240301235959900", False, "succeeded", 500),
        ("b", 1, "20240301120000000", True, "failed", None),
        ("c", 1, "20240301120000000", True, "pending", None),
        ("d", 1, "20240301120000000", True, "refused", None),
    ]


def test_province_funnel(report, provinces):
    requests = [request(serial=serial) for serial in (1, 1, 2, 3)] + [
        request(serial=4, bussinessRst=FAILED)
    ]
    notifications = [
        notification(provinceCode="999"),
        failed_notification(serial=2),
        notification(serial=4),
        notification(serial=5),
    ]
    assert report(orders.province_funnel, requests + notifications, provinces) == [
        ("20240301", "Alpha", 4, 3, 2, 1)
    ]


def test_retry_recovery_window_includes_exactly_30_minutes(report):
    retry_times = {
        "a": at(minutes=30),
        "b": at(minutes=30, milliseconds=1),
        "c": NOON,
        "d": at(minutes=10),
    }
    records = [
        record
        for order_id, start in retry_times.items()
        for record in make_notifications(start, 0, 1, orderId=order_id)
    ]
    records += [failed_notification(orderId=order_id) for order_id in "aabcd"]
    assert report(orders.retry_recovery, records) == [(FAILED, 4, 3, 2, 1_200_000.0)]


@pytest.mark.parametrize(
    "first, second", [("1e18", "50"), ("1e12", "0.1"), ("5", "1e18")]
)
def test_refund_equals_extra_charges_without_precision_loss(report, first, second):
    records = [
        notification(orderId="a", chargefee=first),
        *[
            notification(serial=2, orderId="a", chargefee=fee)
            for fee in (second, second, "0")
        ],
        *[notification(orderId="repeated")] * 2,
        failed_notification(serial=2, orderId="repeated"),
    ]
    total_charged = float(first) + float(second)
    assert report(orders.double_charged_orders, records) == [
        ("a", 2, total_charged, request()["requestId"], float(second))
    ]


def test_cube_counts_distinct_orders_per_group(report, provinces):
    records = [
        failed_notification(orderId="a", took_ms=-100),
        notification(MIDNIGHT, orderId="a"),
        notification(orderId=""),
    ]
    cube = report(facts.recharge_cube, records, provinces)
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (0, 7)] == [
        (0, "20240301", "Alpha", "", 2, 1, 1, 1000.0, 200.0),
        (0, "20240302", "Alpha", "", 1, 1, 1, 1000.0, 500.0),
        (7, "*", "*", "*", 3, 1, 2, 2000.0, 300.0),
    ]


def test_enriched_records(report, provinces):
    start = at(seconds=59, milliseconds=900)
    records = [
        notification(start, took_ms=200),
        request(provinceCode="999", bussinessRst="", chargefee="x"),
    ]
    time_keys = "20240301", "2024030112", "202403011200", "1200"
    assert report(
        facts.enrich_records, [*records, request(chargefee="x")], provinces
    ) == [
        (0, "notify", "Alpha", *time_keys, 1, 0, 1000.0, 40200, 200),
        (1, "send", None, *time_keys, 0, 1, None, None, None),
    ]


def test_deduplication_keeps_latest_notification_and_last_loaded_on_tie(report):
    tied_records = [notification(), failed_notification()]
    corrected_records = [
        notification(serial=2, took_ms=900, chargefee="7"),
        notification(serial=2, chargefee="3"),
    ]
    assert report(overview.deduplicated_overview, tied_records + corrected_records) == [
        ("20240301", 4, 1010.0, 2, 1, 7.0, 1)
    ]


def test_orders_per_minute_curve_resets_at_midnight(report):
    curve = report(
        overview.orders_per_minute_curve,
        [failed_notification(JUST_BEFORE_MIDNIGHT)] + [notification(MIDNIGHT)] * 30,
    )
    assert len(curve) == 2880
    assert [curve[index][1:] for index in (1439, 1440, 1454, 1455)] == [
        ("2359", 1, 1, 1 / 15),
        ("0000", 30, 30, 30.0),
        ("0014", 0, 30, 2.0),
        ("0015", 0, 30, 0.0),
    ]


def test_daily_top_provinces_break_ties_by_name_and_compare_with_previous_calendar_day(
    report, provinces
):
    day_province_pairs = [
        (-1, "200"),
        (-1, "100"),
        (0, "200"),
        (0, "210"),
        (0, "100"),
        (2, "200"),
    ]
    records = [
        notification(at(days=day_offset), provinceCode=code)
        for day_offset, code in day_province_pairs
    ]
    assert report(quality.daily_top_provinces, records, provinces, k=1) == [
        ("20240229", "Alpha", 1, 1, "1.0", None),
        ("20240301", "Beta", 1, 2, "1.0", 2),
        ("20240303", "Beta", 1, 1, "1.0", None),
    ]


def test_hourly_comparison_uses_same_hour_of_previous_day_and_week(report, provinces):
    fees_by_hour_offset = {-168: "4", -25: "1", -24: "0", 0: "10"}
    records = [
        notification(at(hours=hours), chargefee=fee)
        for hours, fee in fees_by_hour_offset.items()
    ]
    latest_row = report(quality.hourly_period_comparison, records, provinces)[-1]
    assert latest_row == ("Alpha", "2024030112", 1, 10.0, 0.0, 4.0, None, 2.5)


@pytest.mark.parametrize("other_successes, levels", [(8, [0, 1, 2, 3]), (7, [])])
def test_failure_hotspot_requires_minimum_lift(
    report, provinces, other_successes, levels
):
    records = make_notifications(NOON, 6, 4) + make_notifications(
        NOON, 2, other_successes, provinceCode="200"
    )
    hotspots = report(failures.failure_hotspots, records, provinces)
    assert [(row[0], row[1], *row[4:]) for row in hotspots] == [
        (n, "Alpha", 10, 6, pytest.approx(1.5)) for n in levels
    ]


@pytest.mark.parametrize(
    "hours_later, successes, expected",
    [(24, 2, (4, 1, True)), (24, 3, (4, 1, False)), (25, 0, (0, 0, False))],
)
def test_failure_spike_must_exceed_twice_trailing_24_hour_rate(
    report, provinces, hours_later, successes, expected
):
    records = make_notifications(NOON, 1, 3) + make_notifications(
        at(hours=hours_later), 3, successes
    )
    assert report(failures.failure_spike_hours, records, provinces)[-1][-3:] == expected


def test_outage_spans_midnight_and_ends_at_empty_hour(report, provinces):
    overnight_records = (
        make_notifications(JUST_BEFORE_MIDNIGHT, 2, 2)
        + [failed_notification(MIDNIGHT, bussinessRst="0999")] * 2
    )
    records = (
        overnight_records
        + make_notifications(at(hours=14), 2, 0)
        + make_notifications(at(hours=15), 2, 3)
        + make_notifications(at(hours=16), 1, 0)
    )
    assert report(failures.outage_episodes, records, provinces) == [
        ("Alpha", "2024030123", "2024030200", 2, 6, 4, "0999"),
        ("Alpha", "2024030202", "2024030202", 1, 2, 2, FAILED),
    ]


def test_interface_error_rates_and_latency(report):
    def make_timed_request(result_code, latency_ms):
        time_fields = {"startReqTime": format_instant(JUST_BEFORE_MIDNIGHT)}
        time_fields["endReqTime"] = format_instant(
            at(hours=12, milliseconds=latency_ms - 100)
        )
        return request(interFacRst=result_code, bussinessRst=None, **time_fields)

    records = [
        make_timed_request("0000", 300),
        make_timed_request("0", 0),
        make_timed_request("", -1),
        make_timed_request("0000", -1),
        make_timed_request(None, 9),
    ]
    assert report(failures.interface_error_rates, records) == [
        ("2024030112", "send", "", 4, 2, 0.5, 150.0)
    ]


def test_fee_reconciliation_compares_fees_and_prices_numerically(report):
    records = [
        notification(shouldfee=price)
        for price in ("1e3", " 1100 ", "975.5", "free", None)
    ] + [failed_notification()]
    assert report(reconciliation.fee_reconciliation, records) == [
        ("20240301", "", 5, 5000.0, 2, 1, 100.0, 1, 24.5)
    ]


def test_reports_unmatched_requests_and_notifications(report):
    unanswered = [request(chargefee="3"), request(chargefee="5")]
    unrequested = [
        request(serial=2, bussinessRst=FAILED),
        notification(serial=2, chargefee="7"),
    ]
    records = [
        *unanswered,
        *unrequested,
        request(serial=3),
        failed_notification(serial=3),
    ]
    assert report(reconciliation.unmatched_tries, records) == [
        ("20240301", 3, 1, 5.0, 1, 7.0)
    ]


def test_long_chain_and_hub_each_form_one_connected_component(report):
    chain_edges = [
        (f"c{i}", f"192.0.2.{i + step:03d}") for i in range(200) for step in (0, 1)
    ]
    hub_edges = [
        (f"h{i}", client_ip)
        for i in range(150)
        for client_ip in ("gateway", f"198.51.100.{i:03d}")
    ]
    records = [
        request(orderId=order_id, clientIp=client_ip)
        for order_id, client_ip in chain_edges + hub_edges
    ]
    groups = {row[1:] for row in report(clients.linked_client_groups, records)}
    assert groups == {("192.0.2.000", 201, 200), ("198.51.100.000", 151, 150)}


def test_archive_feed_diff_compares_exact_text(spark):
    texts = ["same", "twice", "twice", "a ", ""]
    lines_df = make_df(
        spark,
        [(i, "a.log", text) for i, text in enumerate(texts)],
        SCHEMAS["recharge_lines"],
    )
    payloads = [(0, "same"), (0, "same"), (1, "twice"), (2, "a"), (3, None)]
    messages_df = make_df(
        spark,
        [("t", 0, offset, NOON, payload) for offset, payload in payloads],
        MESSAGE_SCHEMA,
    )
    assert rows_of(reconciliation.archive_feed_diff(lines_df, messages_df)) == [
        ("a", 0, 1, "not_archived"),
        ("a ", 1, 0, "not_streamed"),
        ("twice", 2, 1, "count_differs"),
    ]


def test_consumer_lag_counts_distinct_offsets_from_last_commit(spark):
    messages_df = make_df(
        spark,
        [("t-1", 0, offset, at(minutes=-offset), None) for offset in (1, 5, 5, 9)],
        MESSAGE_SCHEMA,
    )
    commits = [
        (1, "rewound", "t-1-0", 10),
        (2, "rewound", "t-1-0", 5),
        (3, "done", "t-1-0", 10),
        (4, "new", "t-1", 9),
    ]
    assert rows_of(
        broker.consumer_lag(
            messages_df,
            make_df(spark, commits, SCHEMAS["offset_commits"]),
            batch_size=2,
        )
    ) == [
        ("done", "t-1", 0, 10, 10, 0, None, 0),
        ("new", "t-1", 0, None, 10, 3, at(minutes=-9), 2),
        ("rewound", "t-1", 0, 5, 10, 2, at(minutes=-9), 1),
    ]


def test_rejection_rates_group_by_arrival_date(spark, provinces):
    valid_payload = json.dumps(request())
    arrivals = [(JUST_BEFORE_MIDNIGHT, valid_payload)] * 3 + [
        (JUST_BEFORE_MIDNIGHT, None),
        (MIDNIGHT, "{}"),
    ]
    messages_df = make_df(
        spark,
        [("t", 0, offset, *arrival) for offset, arrival in enumerate(arrivals)],
        MESSAGE_SCHEMA,
    )
    assert rows_of(reconciliation.rejection_rates(messages_df, provinces)) == [
        (NOON.date(), "t", "malformed_json", 1, 0.25),
        (MIDNIGHT.date(), "t", "missing_field", 1, 1.0),
    ]


def test_partition_load_picks_earliest_peak_interval_on_tie(spark):
    arrivals = [
        (0, 0, 0),
        (0, 1, 9.999),
        (0, 1, 9.999),
        (0, 2, 10),
        (0, 3, 19),
        (1, 0, 10),
    ]
    rows = [
        ("t", partition, offset, at(seconds=seconds), None)
        for partition, offset, seconds in arrivals
    ]
    assert rows_of(broker.partition_load(make_df(spark, rows, MESSAGE_SCHEMA))) == [
        ("t", 0, 4, 0.8, 2, NOON, 0.2),
        ("t", 1, 1, 0.2, 1, at(seconds=10), 0.1),
    ]


def test_client_bursts_count_distinct_attempts_across_midnight_and_skip_invalid_records(
    report,
):
    # The client IPs and malformed request IDs are synthetic.
    midnight = format_instant(MIDNIGHT)
    records = [
        request(NOON, clientIp="a"),
        request(at(hours=12, minutes=-10), clientIp="a"),
        request(at(hours=12, minutes=-10, milliseconds=1), clientIp="a"),
        *[request(JUST_BEFORE_MIDNIGHT, clientIp="a")] * 3,
        *[
            request(requestId=midnight + serial, clientIp="a")
            for serial in ("", "1", "01", "1 ", "1")
        ],
        *[
            request(requestId=invalid_id, clientIp="a")
            for invalid_id in (None, "", midnight[:-1])
        ],
        *[request(MIDNIGHT, serial % 4, clientIp="b") for serial in range(8)],
        *[
            request(MIDNIGHT, serial, clientIp=missing_ip)
            for serial in range(5)
            for missing_ip in (None, "")
        ],
    ]
    assert report(clients.client_bursts, records) == [("a", 6, midnight, 8)]
    assert report(clients.client_bursts, records, min_tries=4) == [
        ("a", 6, midnight, 8),
        ("b", 4, midnight, 4),
    ]
    assert report(clients.client_bursts, []) == []
