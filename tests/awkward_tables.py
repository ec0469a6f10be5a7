"""Generate a small edge-case dataset in the format of the captured tables.

All data is synthetic, including the deliberately corrupted text. It covers skewed keys, duplicates,
nulls, ties, timestamps at calendar boundaries and in a daylight-saving gap, offsets that are out of
order with arrival times, and very large gaps and rewinds.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from topupwatch.functions.times import format_instant
from topupwatch.sources.archive import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PROVINCE_LINES = [
    *(f"{code}\tLand {code}" for code in range(1, 10)),
    *[
        "1\tHot",
        "2\thot",
        "3\tHot",
        "4\t～",
        "5\t\U0001f3d4",
        "6\t*",
        '7\t"Quoted" \tzone',
        "8\t",
        "",
        "10",
        "\tBlank",
    ],
]
_FREQUENT_START_TIMES = [
    datetime(2024, 2, 29, 23, 40),
    datetime(2024, 3, 3, 2),
    datetime(2024, 3, 10, 1, 50),
]
_RARE_START_TIMES = [
    datetime(1, 1, 2),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 55),
    datetime(2024, 3, 9, 2),
]
_DIRTY_FIELD_VALUES = {
    "serviceName": [
        "RECHARGENOTIFYREQ",
        "sendrechargereq",
        "ſendRechargeReq",
        "sendRechargeReq\n",
        "otherReq",
    ],
    "interFacRst": ["9999", "0", "0000 "],
    "bussinessRst": ["0", "e731", "\U0001f4a5", "～"],
    "provinceCode": ["01", "1 ", "10", "999"],
    "requestId": [
        "2024",
        "20240230120000000",
        "00000101000000000",
        "19000229120000000",
        "2024030124000000011",
    ],
    "receiveNotifyTime": [
        "n/a",
        "00000000000000000",
        "20240301120060000",
        "202403011200000000",
        "20240301120000000\n",
    ],
    "chargefee": [
        "NaN",
        "1e999",
        "5d",
        "0x10",
        " 1e3 ",
        "-0",
        "0",
        "+.5",
        "-250.25",
        "\t5",
        "５",
    ],
    "orderId": [],
    "channelCode": ["*"],
    "clientIp": ["2001:db8::1", "\U0001f4f1", "～"],
    "sysId": ["S1", "*"],
    "shouldfee": ["unknown", "0", "-5"],
    "startReqTime": ["2024030112"],
    "endReqTime": ["0"],
}
_MALFORMED_LINES = [
    "",
    " ",
    "null",
    "[]",
    "{}",
    "12",
    "WARN reopened",
    '[{"serviceName":"x"}]',
    '{"chargefee":01}',
]


def write_edge_case_tables(output_dir: Path, tries: int = 700, seed: int = 0) -> str:
    """Write the tables to ``output_dir`` and return its path. All tables are empty if ``tries`` is 0."""
    rng = random.Random(seed)
    records = _generate_records(rng, tries)
    payloads = [
        _serialize_record(rng, record) for record in _generate_records(rng, tries)
    ]
    messages = _messages(rng, payloads)
    lines = [
        payload
        for payload in payloads
        for _ in range(rng.choices([0, 1, 2], [1, 20, 1])[0])
    ]
    tables = {
        "recharge_records": [
            {
                "record_id": 3 * index - 50,
                **{key.lower(): value for key, value in record.items()},
            }
            for index, record in enumerate(records)
        ],
        "recharge_messages": messages,
        "recharge_lines": [
            {
                "line_id": index,
                "file_name": rng.choice(["a.log", "a.log", "_b/c d.log", ""]),
                "line_text": line,
            }
            for index, line in enumerate(lines)
        ],
        "offset_commits": _generate_offset_commits(rng, messages),
        "province_lines": [
            {"line_no": 2 * index, "line_text": line}
            for index, line in enumerate(_PROVINCE_LINES)
        ],
        "stored_failprovince": [
            {"hour_key": hour, "province": province, "cnt": rng.choice([None, 7])}
            for hour in ("2024022923", "2024030199", "x")
            for province in ("Hot", "Hot ", "Gone")
        ],
        "stored_recharge_hour": [
            {
                "hour_key": hour,
                "cnt": rng.choice([None, 7]),
                "money": rng.choice([None, 1.5]),
            }
            for hour in (
                "2024022923",
                "2024022905",
                "2024030199",
                "2023010100",
                "20240301",
                "",
            )
        ],
    }
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, SCHEMAS[name].split(","))
            ]
        )
        shuffled = rng.sample(rows, len(rows)) if tries else []
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(shuffled[part::3], schema),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def _generate_records(rng: random.Random, tries: int) -> list[dict]:
    records = []
    for _ in range(tries):
        start = rng.choice(
            _FREQUENT_START_TIMES if rng.random() < 0.95 else _RARE_START_TIMES
        )
        start += timedelta(
            minutes=5 * rng.randrange(50), milliseconds=rng.choice([0, 0, 0, 1, 59_999])
        )
        price = rng.choice([1000, 2000, 5000])
        common_fields = {
            "interFacRst": "0000",
            "provinceCode": str(_skewed_randint(rng, 9)),
            "requestId": f"{format_instant(start)}{rng.randrange(3)}",
            "orderId": f"order-{_skewed_randint(rng, tries // 2)}",
            "channelCode": rng.choice(["0110", "0120"]),
            "clientIp": f"192.0.2.{_skewed_randint(rng, 250)}",
            "sysId": rng.choice(["s1", "s2"]),
            "prodCnt": rng.choice([None, 0, 1, 1, 2]),
            "shouldfee": str(price),
            "startReqTime": format_instant(start),
            "endReqTime": format_instant(
                start + timedelta(milliseconds=rng.randrange(-20, 300))
            ),
        }
        for service in ["sendRechargeReq"] * rng.choice([0, 1, 1, 2]) + [
            "reChargeNotifyReq"
        ] * rng.randrange(4):
            failure_rate = (
                0.7
                if common_fields["sysId"] == "s2"
                and common_fields["channelCode"] == "0120"
                else 0.25
            )
            record = {
                "serviceName": service,
                "bussinessRst": (
                    rng.choice(["1001", "E731"])
                    if rng.random() < failure_rate
                    else "0000"
                ),
                "chargefee": str(price + rng.choice([0, 0, -25, 10.5])),
                **common_fields,
            }
            if service == "reChargeNotifyReq":
                latency_ms = rng.choice(
                    [-5, 0, 60_000, 60_001, 300_000, 9 * 86_400_000]
                    + [rng.randrange(9000)] * 30
                )
                record["receiveNotifyTime"] = format_instant(
                    start + timedelta(milliseconds=latency_ms)
                )
            for key, dirty_values in _DIRTY_FIELD_VALUES.items():
                if rng.random() < 0.04:
                    record[key] = rng.choice([None, "", *dirty_values])
            records += [record] * rng.choices([1, 2, 40], [300, 15, 1])[0]
    return records


def _skewed_randint(rng: random.Random, max_value: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_value)


def _serialize_record(rng: random.Random, record: dict) -> str:
    record = {
        key: value
        for key, value in record.items()
        if value is not None or rng.random() < 0.5
    }
    for key in ("requestId", "chargefee", "provinceCode", "receiveNotifyTime"):
        value = record.get(key) or "x"
        if value.isascii() and value.isdigit() and rng.random() < 0.1:
            record[key] = int(value)
    if rng.random() < 0.1:
        record |= {
            "relay": {"bussinessRst": "0000"},
            "hops": [1],
            "urgent": True,
            "café.a": 0.5,
            "SYSID": None,
        }
    if rng.random() < 0.1:
        record["prodCnt"] = rng.choice(["3", 1.5, 2**31, "many", -4])
    payload = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    variants = [
        payload[: rng.randrange(len(payload))],
        f" \t{payload}\r ",
        payload.replace("Notify", "N\\u006ftify").replace("sendR", "send\\u0052"),
        rng.choice(_MALFORMED_LINES),
    ]
    return rng.choice(variants) if rng.random() < 0.12 else payload


def _messages(rng: random.Random, payloads: list[str]) -> list[dict]:
    next_offsets = {
        ("topup", 0): 2**40 - 70,
        ("topup", 1): -90,
        ("topup-east", 0): 0,
        ("other", 3): 63,
    }
    arrival_time = datetime(2024, 3, 3, 20)
    messages = []
    for index, payload in enumerate(payloads):
        topic_partition = rng.choices(list(next_offsets), [5, 2, 2, 1])[0]
        next_offsets[topic_partition] += rng.choices(
            [1, 2, 64, 2**21, 2**45], [200, 10, 2, 1, 1]
        )[0]
        if index == len(payloads) // 2:
            arrival_time = datetime(2024, 3, 10, 0)
        arrival_time += timedelta(
            seconds=rng.choices([0, 1, 300, 600], [10, 10, 2, 1])[0]
        )
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, 999, 1500]))
        message = {
            "topic": topic_partition[0],
            "partition_no": topic_partition[1],
            "offset_no": next_offsets[topic_partition],
            "arrived_at": arrival_time
            + jitter
            - timedelta(hours=rng.choices([0, 3], [30, 1])[0]),
            "payload": None if rng.random() < 0.01 else payload,
        }
        messages += [message] * rng.choices([1, 2, 60], [300, 15, 1])[0]
    return messages


def _generate_offset_commits(rng: random.Random, messages: list[dict]) -> list[dict]:
    commits, commit_id = [], 0
    for message in rng.sample(messages, len(messages) // 10):
        commit_id += rng.choice([1, 1, 1, 1, 1, 1, 1, 1, 300_000])
        topic_partition = rng.choices(
            [f"{message['topic']}-{message['partition_no']}", "topup", "topup-00"],
            [20, 1, 1],
        )[0]
        consumer_group = rng.choice(["monitor", "audit"])
        if (consumer_group, topic_partition) != ("monitor", "topup-1"):
            offset = message["offset_no"] + rng.choice([-1, 0, 1, 200])
            commits.append((commit_id, consumer_group, topic_partition, offset))
    columns = "commit_id", "consumer_group", "topic_partition", "until_offset"
    return [
        dict(zip(columns, commit)) for commit in [*commits, (-1, "idle", "nowhere", 0)]
    ]
