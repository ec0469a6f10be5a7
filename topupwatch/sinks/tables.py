"""Specifications for all output tables."""

from topupwatch.sinks.base import TableSpec

# Dashboard tables. The dashboards depend on these names.
OVERVIEW = TableSpec(
    "overview", "day string, field string, value string", ("day", "field")
)
PROVINCE_FAILURES = TableSpec(
    "failprovince", "hour string, province string, cnt bigint", ("hour", "province")
)
TOP_PROVINCES = TableSpec(
    "provinceTop10", "province string, successRate string, cnt bigint", ("province",)
)
HOURLY_RECHARGE = TableSpec(
    "recharge_hour", "hour string, cnt bigint, money double", ("hour",)
)
REQUEST_FAILURES = TableSpec(
    "fail_RechargeReq", "province string, fail_cnt bigint, fail_rate string"
)
REQUEST_MINUTES = TableSpec(
    "provinceReq_minute",
    "province string, minute string, recharge_cnt bigint, money double",
)
REQUEST_HOURS = TableSpec(
    "provinceReq_hour",
    "province string, hour string, recharge_cnt bigint, money double",
)

# In Redis, overview hash keys are dates in yyyyMMdd format.
OVERVIEW_HASH_PATTERN = "[0-9]" * 8

OFFSETS = TableSpec(
    "offsets",
    "consumer_group string, topic_partition string, until_offset bigint, written_by string",
    ("consumer_group", "topic_partition"),
)
PARTITION_PROGRESS = TableSpec(
    "partition_progress",
    "topic string, partition_no int, from_offset bigint, until_offset bigint,"
    " messages bigint, successes bigint, money double",
    ("topic", "partition_no"),
)
BATCH_LOG = TableSpec(
    "batch_log",
    "batch_no bigint, topic string, partition_no int, from_offset bigint, until_offset bigint,"
    " messages bigint, remaining bigint, successes bigint, money double",
    bulky=True,
)
MONITOR_COUNTERS = TableSpec(
    "monitor_counters_by_month",
    "month string, report string, bucket string, item string, orders bigint, successes bigint,"
    " money double, raw_time decimal(38,0), until_offset bigint, written_by string",
    ("month", "report", "bucket", "item"),
    partition_by=("month",),
    sliced=True,
)
REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    "topic string, partition_no int, offset_no bigint, arrived_at timestamp_ntz, payload string, reject_reason string",
    bulky=True,
)

LANDED_COLUMNS = (
    "topic string, partition_no int, offset_no bigint, arrived_at timestamp_ntz, payload string,"
    " status string, requestId string"
)
COMPACTED_MESSAGES = TableSpec(
    "messages",
    f"arrival_date string, kind string, {LANDED_COLUMNS},"
    " expired bigint, successes bigint, money double, file_name string",
    partition_by=("arrival_date", "kind"),
    sliced=True,
)

_TYPED_FIELDS = (
    "serviceName string, interFacRst string, bussinessRst string, provinceCode string, requestId string,"
    " receiveNotifyTime string, chargefee double, orderId string, channelCode string, clientIp string,"
    " sysId string, prodCnt int, shouldfee double, startReqTime string, endReqTime string"
)
SCREENED_LINES = TableSpec(
    "screened_lines",
    "load string, line_id bigint, file_name string, line_text string, output string, reject_reason string",
    partition_by=("load", "output", "reject_reason"),
    bulky=True,
    sliced=True,
)
TYPED_LINES = TableSpec(
    "typed_lines",
    f"load string, line_id bigint, malformed boolean, day string, {_TYPED_FIELDS}",
    partition_by=("load", "day"),
    bulky=True,
    sliced=True,
)
LOADED_LINES = TableSpec(
    "loaded_lines",
    f"file_name string, output string, status string, day string, {_TYPED_FIELDS},"
    " line_text string, reject_reason string",
    partition_by=("file_name", "output", "day"),
    bulky=True,
    sliced=True,
)
LOAD_LEDGER = TableSpec(
    "load_ledger", "file_name string, load_no int, lines bigint", ("file_name",)
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    "file_name string, line_text string, reject_reason string, copies bigint",
    bulky=True,
)
RELEASED_REQUESTS = TableSpec(
    "released_requests",
    f"replay string, {REJECTED_LINES.columns}, province string, hour string, minute string, fee double",
    bulky=True,
)
CLIENT_SKETCHES = TableSpec(
    "client_sketches",
    "province string, day string, requests bigint, clients binary",
    ("province", "day"),
)

BATCH_TOP_PROVINCES = TableSpec(
    TOP_PROVINCES.name, f"{TOP_PROVINCES.columns}, batch_date date", TOP_PROVINCES.keys
)
PROVINCE_UPDATES = TableSpec(
    "province_updates", f"batch_date date, {TOP_PROVINCES.columns}", bulky=True
)
DAILY_REQUESTS = TableSpec(
    "daily_requests",
    "day string, province string, requests bigint, fail_cnt bigint, recharge_cnt bigint, money double",
    ("day", "province"),
)
UNIQUE_RECHARGES = TableSpec(
    "unique_recharge_hour", HOURLY_RECHARGE.columns, HOURLY_RECHARGE.keys
)
ORDER_ESTIMATES = TableSpec(
    "order_estimates",
    "day string, records bigint, est_orders bigint, est_succeeded bigint",
    ("day",),
)
FAILURE_ALERTS = TableSpec(
    "failure_alerts",
    "province string, window_start string, cnt bigint, failures bigint, failure_rate double",
    ("province", "window_start"),
)

OPEN_HOURS = TableSpec("open_hours", HOURLY_RECHARGE.columns, HOURLY_RECHARGE.keys)
CLOSED_HOURS = TableSpec("closed_hours", HOURLY_RECHARGE.columns, HOURLY_RECHARGE.keys)
LATE_RECHARGES = TableSpec(
    "late_recharges",
    "hour string, requestId string, arrived_at timestamp_ntz, fee double",
    bulky=True,
)

ORDER_STATUS = TableSpec(
    "order_status",
    "orderId string, status string, last_start string, records bigint",
    ("orderId",),
    bulky=True,
)
MATCHED_ATTEMPTS = TableSpec(
    "matched_attempts",
    "requestId string, request_arrived timestamp_ntz, notify_arrived timestamp_ntz, result string, wait_ms bigint",
    bulky=True,
)
OVERDUE_REQUESTS = TableSpec(
    "overdue_requests",
    "requestId string, request_arrived timestamp_ntz, answered_at timestamp_ntz",
    ("requestId",),
    bulky=True,
)
WAITING_REQUESTS = TableSpec(
    "waiting_requests", OVERDUE_REQUESTS.columns, OVERDUE_REQUESTS.keys
)
CLIENT_SESSIONS = TableSpec(
    "client_sessions_by_day",
    "day string, clientIp string, first_ms bigint, last_ms bigint, requests bigint, failures bigint, money double",
    ("day", "clientIp", "first_ms", "last_ms"),
    partition_by=("day",),
    bulky=True,
    sliced=True,
)
