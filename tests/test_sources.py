"""Tests for decoding, validation and source readers. The malformed records are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from tests.builders import FAILED, make_df, notification, request, rows_of
from topupwatch.functions.predicates import NOTIFICATION_SERVICE, REQUEST_SERVICE
from topupwatch.operators.records import accepted_records, with_reject_reason
from topupwatch.sources.decoding import decode_log, decode_service
from topupwatch.sources.files import read_lines, read_provinces
from topupwatch.sources.messages import (
    KafkaSource,
    from_kafka,
    parse_topics,
    filter_unread_messages,
)

OFFSETS_SCHEMA = "topic_partition string, until_offset bigint"


def make_texts_df(spark, payloads):
    payloads = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return make_df(spark, enumerate(payloads), "id int, text string")


def test_decode_log_flags_invalid_or_non_object_json_as_malformed(spark):
    malformed = [
        None,
        "",
        "  ",
        "null",
        "[]",
        '[{"serviceName":"a"}]',
        "7",
        '{"serviceName":"a","x":',
        '{"x":NaN}',
    ]
    decoded_df = decode_log(
        make_texts_df(spark, [*malformed, "{}", ' {"serviceName":"a"}\r']), "text"
    )
    expected = [(i, True, None) for i in range(len(malformed))] + [
        (9, False, None),
        (10, False, "a"),
    ]
    assert rows_of(decoded_df.select("id", "malformed", "serviceName")) == expected


def test_decode_log_reads_top_level_case_sensitive_fields_as_strings(spark):
    payload = {
        "requestId": 10**29 + 1,
        "servicename": "a",
        "relay": {"sysId": "b"},
        "chargefee": [1],
        "orderId": " é\n",
    }
    decoded_df = decode_log(
        make_texts_df(spark, [payload]), "text", ["orderId", "sysId"]
    )
    fields_df = decoded_df.select(
        "requestId", "serviceName", "sysId", "chargefee", "orderId"
    )
    assert rows_of(fields_df) == [(str(10**29 + 1), None, None, "[1]", " é\n")]


@pytest.mark.parametrize(
    "service, build", [(NOTIFICATION_SERVICE, notification), (REQUEST_SERVICE, request)]
)
def test_service_prefilter_retains_all_accepted_records(spark, service, build):
    payload = json.dumps(build())
    variants = [
        payload,
        build(serviceName=service.upper()),
        payload.replace("e", "\\u0065"),
        payload.replace(": ", " :\t"),
    ]
    assert accepted_records(
        decode_service(make_texts_df(spark, variants), "text", service)
    ).count() == len(variants)


def test_reject_reasons(spark, provinces):
    cases = [
        (notification(), None),
        ("{bad", "malformed_json"),
        (notification(serviceName=None), "missing_field"),
        (notification(interFacRst=None), "missing_field"),
        (notification(bussinessRst=None, requestId="2017"), "missing_field"),
        (notification(requestId="2017", chargefee="abc"), "bad_request_id"),
        (notification(receiveNotifyTime="n/a"), "bad_notify_time"),
        (notification(chargefee="abc", provinceCode="999"), "bad_fee"),
        (notification(provinceCode="999"), "unknown_province"),
        (request(provinceCode=None), "unknown_province"),
        (request(receiveNotifyTime="n/a"), None),
        (notification(bussinessRst=FAILED, chargefee=None), None),
        (notification(interFacRst="9999", requestId=None), None),
        ({"serviceName": "otherReq"}, None),
    ]
    validated_df = with_reject_reason(
        decode_log(make_texts_df(spark, [payload for payload, _ in cases]), "text"),
        provinces,
    )
    assert rows_of(validated_df.select("id", "reject_reason")) == [
        (i, case[1]) for i, case in enumerate(cases)
    ]


def test_log_files_are_split_at_line_feeds_only(spark, tmp_path):
    (tmp_path / "node").mkdir()
    (tmp_path / "node" / "a.log").write_bytes(b'{"a":\r1}\r\n\nlast')
    lines = rows_of(read_lines(spark, str(tmp_path)))
    assert [text for _, text in lines] == ["", "last", '{"a":\r1}\r']
    assert all(path.endswith("node/a.log") for path, _ in lines)


def test_read_provinces_keeps_last_non_empty_name_per_code(spark, tmp_path):
    (tmp_path / "1.txt").write_bytes(
        '1\tOld\r\n\r\n2\t"Twö" \tzone\r\n01\tZero\r\n3\r\n1\tOlder\r\n'.encode()
    )
    (tmp_path / "2.txt").write_text("1\tNewer\n" * 50 + "1\tNew\n2\t\n2\t\tzone\n")
    assert rows_of(read_provinces(spark, str(tmp_path))) == [
        ("01", "Zero"),
        ("1", "New"),
        ("2", '"Twö" '),
    ]


def test_parses_comma_separated_topics():
    assert parse_topics("topup, topup-east,,topup") == ["topup", "topup-east"]
    with pytest.raises(ValueError):
        parse_topics(" ,")


def test_kafka_options_use_stored_offsets_and_per_partition_rate_limit(spark):
    source = KafkaSource(
        "broker.example.com:9092",
        find_partitions=lambda _: {"topup": 2, "topup-east": 1, "other": 5},
    )
    stored_offsets = [
        ("topup-1", 5 * 10**9),
        ("topup-east-0", 7),
        ("topup", 1),
        ("topup-x", 2),
        ("topup-0", None),
    ]
    options = source.reader_options(
        ["topup", "topup-east"], make_df(spark, stored_offsets, OFFSETS_SCHEMA)
    )
    assert json.loads(options.pop("startingOffsets")) == {
        "topup": {"0": -2, "1": 5 * 10**9},
        "topup-east": {"0": 7},
    }
    assert options == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "topup,topup-east",
        "maxOffsetsPerTrigger": "3600",
    }
    assert source.reader_options(None, None)["startingOffsets"] == "earliest"
    with pytest.raises(ValueError, match="unheard"):
        source.reader_options(["unheard"], None)


def test_partitions_are_discovered_on_each_start_with_client_config(spark):
    calls = []

    def fake_find_partitions(properties):
        calls.append(properties)
        return {"topup": len(calls)}

    options = {"kafka.security.protocol": "SSL", "failOnDataLoss": "false"}
    source = KafkaSource(
        "broker.example.com:9092", options=options, find_partitions=fake_find_partitions
    )
    offsets_df = make_df(spark, [("topup-0", 7)], OFFSETS_SCHEMA)
    starting_offsets = [
        json.loads(source.reader_options(None, offsets_df)["startingOffsets"])
        for _ in range(2)
    ]
    assert starting_offsets == [{"topup": {"0": 7}}, {"topup": {"0": 7, "1": -2}}]
    assert calls[0] == {
        "bootstrap.servers": "broker.example.com:9092",
        "security.protocol": "SSL",
    }


def test_from_kafka_converts_records_to_message_schema(spark):
    records_df = make_df(
        spark,
        [("t", 1, 2, "é".encode())],
        "topic string, partition int, offset bigint, value binary",
    )
    messages_df = from_kafka(
        records_df.withColumn("timestamp", expr("TIMESTAMP '2024-03-01 12:00:00'"))
    )
    assert rows_of(messages_df) == [("t", 1, 2, datetime(2024, 3, 1, 12), "é")]


def test_unread_messages_start_at_stored_offset(spark):
    keys = [(topic, 0, offset) for topic in ("a-b", "c") for offset in (4, 5)]
    messages_df = make_df(
        spark, keys, "topic string, partition_no int, offset_no bigint"
    )
    offsets_df = make_df(spark, [("a-b-0", 5), ("c", 9), ("c-00", 9)], OFFSETS_SCHEMA)
    assert rows_of(filter_unread_messages(messages_df, offsets_df)) == keys[1:]
