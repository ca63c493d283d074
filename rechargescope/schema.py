"""Schemas and column names shared by batch and streaming code."""

from __future__ import annotations

from pyspark.sql import types as T

# A message is identified by its position in the broker: copies share all three.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

# The six notification members the monitor reads; names are case-sensitive and
# the misspelling of bussinessRst is the producers' own.
LOG_FIELDS = [
    "serviceName",
    "bussinessRst",
    "chargefee",
    "requestId",
    "receiveNotifyTime",
    "provinceCode",
]

# The recharge service name, matched in any letter case without trimming.
RECHARGE_SERVICE = "rechargenotifyreq"

# Exactly this result code is a success; anything else is a failure.
SUCCESS_CODE = "0000"

# Topics the monitor subscribes to.
DEFAULT_TOPICS = ["topup-notify", "topup-notify-legacy"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Explicit parse schema: every member is read as text.
NOTIFICATION_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in LOG_FIELDS])

FACT_COLUMNS = [
    "topic",
    "kafka_partition",
    "kafka_offset",
    "request_id",
    "day",
    "hour",
    "minute",
    "province_code",
    "is_success",
    "fee",
    "duration_ms",
]

ROLLUP_COLUMNS = ["day", "hour", "minute", "province_code", "total", "succ", "money", "timer"]

COUNTER_COLUMNS = ["key", "field", "value"]

# Reasons a message is quarantined, in the order they are tested.
REJECT_REASONS = [
    "malformed_json",
    "missing_service",
    "missing_result",
    "bad_request_id",
    "bad_fee",
    "bad_notify_time",
    "missing_province",
]
