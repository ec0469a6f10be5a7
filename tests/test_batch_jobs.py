"""Test batch job reruns, rejected lines and strict mode. The corrupted lines are synthetic."""

import json

import pytest

from tests.builders import (
    FAILED,
    at,
    make_df,
    make_log_df,
    notification,
    request,
    rows_of,
)
from topupwatch.jobs import backfill, ingest
from topupwatch.jobs.request_reports import read_request_reports, run_request_reports
from topupwatch.sinks import tables
from topupwatch.sources.archive import SCHEMAS

TEXTS = [
    json.dumps(request(prodCnt="2")),
    json.dumps(request(at(days=1), bussinessRst=FAILED, prodCnt=1.5)),
    json.dumps(request(provinceCode="999")),
    " {cut off ",
    " {cut off ",
    '{"serviceName":"otherReq"}',
]


@pytest.fixture
def lines(spark):
    return make_df(
        spark,
        [(line_id, "a.log", text) for line_id, text in enumerate(TEXTS)],
        SCHEMAS["recharge_lines"],
    )


def test_request_reports_append_unless_overwrite_is_set(
    spark, tmp_path, province_file, store
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("\n".join(TEXTS))
    expected_rows = [
        ("fail_RechargeReq", "Alpha", "", 1, None, "0.5"),
        ("provinceReq_hour", "Alpha", "2024030112", 1, 1000.0, None),
        ("provinceReq_minute", "Alpha", "202403011200", 1, 1000.0, None),
    ]
    for overwrite, expected_copies in [(False, 1), (False, 2), (True, 1)]:
        run_request_reports(
            spark, str(tmp_path / "logs"), province_file, store, overwrite
        )
        assert rows_of(read_request_reports(store)) == [
            row for row in expected_rows for _ in range(expected_copies)
        ]
    rejected_df = store.table(tables.REJECTED_LINES).read().drop("file_name")
    assert rows_of(rejected_df) == [
        (TEXTS[3], "malformed_json", 2),
        (TEXTS[2], "unknown_province", 1),
    ]


def test_write_typed_lines_partitions_by_day_and_is_idempotent(lines, store):
    for _ in range(2):
        ingest.write_typed_lines(lines, store)
    typed_df = store.table(tables.TYPED_LINES).read()
    assert rows_of(typed_df.select("line_id", "malformed", "day", "prodCnt")) == [
        (0, False, "20240301", 2),
        (1, False, "20240302", None),
        (2, False, "20240301", None),
        (3, True, None, None),
        (4, True, None, None),
        (5, False, None, None),
    ]
    assert any("/day=20240302/" in file for file in typed_df.inputFiles())


def test_validation_routes_each_line_unchanged_to_exactly_one_output(
    lines, provinces, store
):
    ingest.validate_and_route_lines(lines, provinces, store)
    assert rows_of(ingest.read_clean_lines(store)) == [
        (line_id, "a.log", TEXTS[line_id]) for line_id in (0, 1, 5)
    ]
    assert rows_of(ingest.read_quarantined_lines(store)) == [
        (2, "a.log", TEXTS[2], "unknown_province"),
        (3, "a.log", TEXTS[3], "malformed_json"),
        (4, "a.log", TEXTS[4], "malformed_json"),
    ]


def test_strict_validation_fails_on_rejected_line_without_publishing(
    lines, provinces, store
):
    ingest.validate_and_route_lines(
        lines.where("line_id < 2"), provinces, store, strict=True
    )
    with pytest.raises(Exception, match="Line 2 of a.log: unknown_province"):
        ingest.validate_and_route_lines(
            lines.where("line_id IN (2, 5)"), provinces, store, strict=True
        )
    assert [row[0] for row in rows_of(ingest.read_clean_lines(store))] == [0, 1]


def test_backfill_upsert_is_idempotent(spark, provinces, store):
    table = store.table(tables.PROVINCE_FAILURES)
    table.replace(
        make_df(
            spark,
            [("2024030112", "Alpha", 50), ("2024030112", "Gone", None)],
            table.spec.columns,
        )
    )
    log = make_log_df(
        spark,
        [notification(at(hours=hours), bussinessRst=FAILED) for hours in (0, 0, 1)],
    )
    for expected_action in ("inserted", "updated"):
        changes = backfill.backfill_province_failures(log, provinces, store)
        assert rows_of(changes) == [
            ("2024030112", "Alpha", "updated"),
            ("2024030113", "Alpha", expected_action),
        ]
        assert rows_of(table.read()) == [
            ("2024030112", "Alpha", 2),
            ("2024030112", "Gone", None),
            ("2024030113", "Alpha", 1),
        ]


def test_restatement_fully_overwrites_only_affected_days(spark, store):
    table = store.table(tables.HOURLY_RECHARGE)
    unaffected_row = ("2024030299", None, 1.5)
    table.replace(
        make_df(
            spark,
            [("2024030112", 9, 9.0), ("2024030105", 9, 9.0), unaffected_row],
            table.spec.columns,
        )
    )
    log = make_log_df(
        spark, [notification(), notification(at(days=1), bussinessRst=FAILED)]
    )
    for _ in range(2):
        backfill.restate_hourly_recharge(log, store)
        assert rows_of(table.read()) == [("2024030112", 1, 1000.0), unaffected_row]
