"""Tests for the overview, quality and request reports, using a synthetic log with hand-calculated results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import FAILED, at, make_log_df, notification, rows_of
from topupwatch.reports import overview, quality, requests
from topupwatch.sources.decoding import CORE_FIELDS

NOTIFY = "reChargeNotifyReq"
SEND = "sendRechargeReq"
RECORDS = [
    dict(zip(CORE_FIELDS, values))
    for values in [
        (
            NOTIFY,
            "0000",
            "0000",
            "100",
            "201704120300599000001",
            "20170412030100100",
            "1000",
        ),
        (
            NOTIFY,
            "0000",
            "1001",
            "100",
            "201704120300100000002",
            "20170412030012500",
            "2000",
        ),
        (
            NOTIFY,
            "9999",
            "0000",
            "200",
            "201704120300200000003",
            "20170412030021000",
            "3000",
        ),
        (
            NOTIFY.upper(),
            "0000",
            "0000",
            "200",
            "201704120301300000004",
            "20170412030131000",
            "5000",
        ),
        (
            NOTIFY,
            "0000",
            "0000",
            "300",
            "201704120400000000005",
            "20170412040000750",
            "500",
        ),
        (
            NOTIFY,
            "0000",
            "1001",
            "100",
            "201704120305000000006",
            "20170412030501000",
            "1000",
        ),
        (
            NOTIFY,
            "0000",
            "1001",
            "100",
            "201704120300100000002",
            "20170412030012500",
            "2000",
        ),
        (
            NOTIFY,
            "0000",
            "1001",
            "210",
            "201704132359595000008",
            "20170414000000500",
            "700",
        ),
        (SEND, "0000", "0000", "100", "201704120300010000009", None, "1000"),
        (SEND.upper(), "0000", "0000", "100", "201704120300450000010", None, "2000"),
        (SEND, "0000", "0000", "100", "201704120315000000011", None, "500"),
        (SEND, "0000", "1001", "100", "201704120316000000012", None, "900"),
        (SEND, "0000", "0000", "210", "201704120400000000013", None, "3000"),
        (SEND, "9999", "1001", "300", "201704120401000000014", None, "100"),
        ("otherReq", "0000", "0000", "100", "201704120402000000015", None, "100"),
    ]
]


@pytest.fixture(scope="module")
def log(spark):
    return make_log_df(spark, RECORDS)


def test_daily_overview(log):
    assert rows_of(overview.daily_overview(log)) == [
        ("20170412", 5, 2, 1500.0, 46_950, 6950),
        ("20170413", 1, 0, 0.0, 764_041_000, 1000),
    ]


def test_day_without_successes_omits_success_and_money_fields(log):
    assert rows_of(overview.overview_hash(log)) == [
        ("20170412", "0300", "3"),
        ("20170412", "0305", "1"),
        ("20170412", "0400", "1"),
        ("20170412", "rechargeCount", "5"),
        ("20170412", "rechargeMoney", "1500"),
        ("20170412", "rechargeTime", "46950"),
        ("20170412", "successRechargeCount", "2"),
        ("20170413", "2359", "1"),
        ("20170413", "rechargeCount", "1"),
        ("20170413", "rechargeTime", "764041000"),
    ]


def test_money_round_trips_as_plain_decimal_string(spark):
    fees = ["123456789012.25", "0.30000000000000004", "-0.00000000000000000001", "0"]
    hash_df = overview.overview_hash(
        make_log_df(
            spark, [notification(at(days=n), chargefee=f) for n, f in enumerate(fees)]
        )
    )
    money_df = hash_df.where("field = 'rechargeMoney'")
    assert [row[2] for row in rows_of(money_df)] == fees
    assert [row[3] for row in rows_of(overview.typed_hash_fields(money_df))] == list(
        map(float, fees)
    )


def test_total_time_stays_exact_beyond_int64_range(spark):
    log_df = make_log_df(
        spark, [notification(receiveNotifyTime="99991231235959999")] * 200
    )
    record = log_df.first()
    total = 200 * (int(record.receiveNotifyTime) - int(record.requestId[:17]))
    assert total > 2**63
    assert rows_of(overview.daily_overview(log_df).drop("rechargeTimeMs")) == [
        ("20240301", 200, 200, 200_000.0, total)
    ]
    assert ("20240301", "rechargeTime", str(total)) in rows_of(
        overview.overview_hash(log_df)
    )


def test_hourly_reports(log, provinces):
    expected_failures = [("2017041203", "Alpha", 3), ("2017041323", "Beta", 1)]
    assert (
        rows_of(quality.hourly_province_failures(log, provinces)) == expected_failures
    )
    assert rows_of(quality.hourly_recharge(log)) == [
        ("2017041203", 2, 6000.0),
        ("2017041204", 1, 500.0),
    ]


def test_top_provinces_ranks_by_order_count_not_success_rate(log, provinces):
    assert list(map(tuple, quality.top_provinces(log, provinces, k=2).collect())) == [
        ("Alpha", "0.2", 4),
        ("Beta", "0.5", 2),
    ]


def test_request_reports(log, provinces):
    expected = (
        [("Alpha", 1, "0.2"), ("Beta", 0, "0.0")],
        [
            ("Alpha", "201704120300", 2, 3000.0),
            ("Alpha", "201704120315", 1, 500.0),
            ("Beta", "201704120400", 1, 3000.0),
        ],
        [("Alpha", "2017041203", 3, 3500.0), ("Beta", "2017041204", 1, 3000.0)],
    )
    reports = (
        requests.request_failures,
        requests.requests_by_minute,
        requests.requests_by_hour,
    )
    assert tuple(rows_of(report(log, provinces)) for report in reports) == expected
    rollup_dfs = requests.reports_from_minutes(
        requests.request_totals(log, provinces, "minute")
    )
    assert tuple(map(rows_of, rollup_dfs)) == expected


NOTIFICATIONS = st.builds(
    notification,
    st.datetimes(at(days=-1), at(days=1)),
    bussinessRst=st.sampled_from(["0000", FAILED, "", None]),
    provinceCode=st.sampled_from(["100", "200", "210"]),
    chargefee=st.sampled_from(["1000", "-0.5", "abc"]),
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(NOTIFICATIONS, min_size=40, max_size=80))
def test_order_counts_reconcile_across_reports(spark, provinces, records):
    def sum_column(report_df, column="cnt"):
        return sum(report_df.toArrow()[column].to_pylist())

    log_df = make_log_df(spark, records)
    total = sum_column(overview.daily_orders(log_df), overview.ORDERS_FIELD)
    assert (
        total
        == sum_column(overview.orders_per_minute(log_df))
        == sum_column(quality.province_success(log_df, provinces))
    )
    assert total == sum_column(quality.hourly_recharge(log_df)) + sum_column(
        quality.hourly_province_failures(log_df, provinces)
    )
