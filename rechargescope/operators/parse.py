"""Parsing raw broker messages into the six text fields the monitor reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargescope.schema import LOG_FIELDS, MESSAGE_KEY, NOTIFICATION_SCHEMA

# Strict JSON: no single quotes, no raw control characters inside strings, no
# NaN or Infinity.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
}

# The reader stops after the first complete value.  A value is therefore read as
# the only element of a list that another member follows: text after the closing
# brace breaks the list or hides that member.
ENVELOPE = ('{"messages":[', '],"complete":"yes"}')
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("messages", T.ArrayType(NOTIFICATION_SCHEMA)),
    T.StructField("complete", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

# A member that the monitor reads, followed by a JSON number.  The reader would
# write the number anew (4999.60 as 4999.6), so it is quoted before parsing.
NUMERIC_MEMBER = (
    r'("(?:' + "|".join(LOG_FIELDS) + r')"[ \t\n\r]*:[ \t\n\r]*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\n\r,}])"
)

# Few messages hold a number that the reader would write differently: one with a
# fraction or an exponent, or minus zero.  Only these are searched for members.
UNSTABLE_NUMBER = r":\s*+(?:-0|[-0-9]++[^,}\"\s])"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position: copies of a delivery share (topic, partition, offset).

    Copies are whole-row equal, and every derived column is a function of the
    row, so grouping on all carried columns keeps exactly one row per message.
    Unlike ``dropDuplicates(key)``, whose ``first()`` buffers over strings force
    a sort-based aggregate, this stays a hash aggregate; it collapses copies
    map-side before the shuffle, and the shuffle keys include the message
    position, so even a message delivered many times cannot skew one task.
    Callers narrow the rows first so the shuffle carries only what they need.
    """
    missing = [c for c in MESSAGE_KEY if c not in messages.columns]
    if missing:
        raise ValueError(f"message rows need {MESSAGE_KEY}, missing {missing}")
    return messages.distinct()


def parse_fields(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the six member columns to each message row.

    A member is its text as written: strings as is (spaces kept), numbers with
    their digits (``3000`` gives ``'3000'``), absent or JSON null gives null.
    Member names are case-sensitive.  Rows are not deduplicated here, so the
    parse runs map-side and only narrow columns need to travel afterwards.
    """
    before, after = ENVELOPE
    quoted = F.when(F.col("value").rlike(UNSTABLE_NUMBER), F.regexp_replace("value", NUMERIC_MEMBER, '$1"$2"')).otherwise(F.col("value"))
    parsed = F.from_json(F.concat(F.lit(before), quoted, F.lit(after)), ENVELOPE_SCHEMA, JSON_OPTIONS)
    with_json = messages.withColumn("_json", parsed)
    notification = F.get(F.col("_json.messages"), F.lit(0))
    is_object = (
        F.col("_json._corrupt_record").isNull()
        & (F.col("_json.complete") == F.lit("yes"))
        & (F.size("_json.messages") == 1)
        & notification.isNotNull()
    )
    return with_json.select(
        *[F.col(c) for c in messages.columns],
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
        *[F.when(is_object, notification[name]).alias(name) for name in LOG_FIELDS],
    )


def parse_log(messages: DataFrame) -> DataFrame:
    """One parsed row per distinct message, keeping the raw value for quarantine."""
    unique = distinct_messages(messages.select(*MESSAGE_KEY, "value"))
    return parse_fields(unique).select(*MESSAGE_KEY, "value", "is_object", *LOG_FIELDS)
