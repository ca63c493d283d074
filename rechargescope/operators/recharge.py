"""From parsed messages to recharge facts, other services and quarantined rejects.

Every message gets exactly one outcome in a single pass of column expressions:

* ``rejected`` with the first reason that applies (see ``REJECT_REASONS``),
* ``other_service`` when it is a well-formed message of another service,
* ``fact`` when it is a usable recharge notification.

Deduplication by message position happens after the rows are narrowed to what
each consumer needs, so the shuffle never carries the raw JSON of valid facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.functions.formatting import FEE_TYPE
from rechargescope.functions.timecodes import millis_between, millis_code_to_ts, minute_code_to_ts
from rechargescope.operators.parse import distinct_messages, parse_fields
from rechargescope.schema import FACT_COLUMNS, MESSAGE_KEY, RECHARGE_SERVICE, SUCCESS_CODE

# Optional minus, digits, optional fraction; nothing else (no spaces, no exponent).
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_recharge(service: Column) -> Column:
    """Recharge notification: the service name lower-cased is exactly the recharge kind."""
    return F.lower(service) == F.lit(RECHARGE_SERVICE)


def _fee_value(fee_text: Column) -> Column:
    exact = fee_text.try_cast("decimal(38,10)")
    return F.when(fee_text.rlike(DECIMAL_TEXT), F.round(exact, 2).try_cast(FEE_TYPE))


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``outcome``, ``reason`` and the typed fact columns to parsed message rows.

    Times and the fee are parsed once into helper columns that both the
    validity checks and the fact columns read.  Fact columns are null on rows
    whose outcome is not ``fact``.
    """
    service = F.col("serviceName")
    result = F.col("bussinessRst")
    request_id = F.col("requestId")
    success = result == F.lit(SUCCESS_CODE)

    typed = (
        parsed.withColumn("_request_ts", F.when(success, millis_code_to_ts(F.substring(request_id, 1, 17))))
        .withColumn("_request_minute_ts", minute_code_to_ts(F.substring(request_id, 1, 12)))
        .withColumn("_notify_ts", F.when(success, millis_code_to_ts(F.col("receiveNotifyTime"))))
        .withColumn("_fee", F.when(success, _fee_value(F.col("chargefee"))))
    )
    valid_request = F.when(success, F.col("_request_ts").isNotNull()).otherwise(
        F.col("_request_minute_ts").isNotNull()
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed_json"))
        .when(service.isNull(), F.lit("missing_service"))
        .when(~is_recharge(service), F.lit(None))
        .when(result.isNull(), F.lit("missing_result"))
        .when(request_id.isNull() | ~valid_request, F.lit("bad_request_id"))
        .when(success & F.col("_fee").isNull(), F.lit("bad_fee"))
        .when(success & F.col("_notify_ts").isNull(), F.lit("bad_notify_time"))
        .when(F.col("provinceCode").isNull(), F.lit("missing_province"))
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(~is_recharge(service), F.lit("other_service"))
        .otherwise(F.lit("fact"))
    )
    is_fact = F.col("outcome") == F.lit("fact")
    fact_success = is_fact & success

    classified = (
        typed.withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .withColumn("request_id", F.when(is_fact, request_id))
        .withColumn("day", F.when(is_fact, F.substring(request_id, 1, 8)))
        .withColumn("hour", F.when(is_fact, F.substring(request_id, 1, 10)))
        .withColumn("minute", F.when(is_fact, F.substring(request_id, 1, 12)))
        .withColumn("province_code", F.when(is_fact, F.col("provinceCode")))
        .withColumn("is_success", F.when(is_fact, F.coalesce(success, F.lit(False))))
        .withColumn("fee", F.when(fact_success, F.col("_fee")).when(is_fact, F.lit(0).cast(FEE_TYPE)))
        .withColumn(
            "duration_ms",
            F.when(fact_success, millis_between(F.col("_request_ts"), F.col("_notify_ts")))
            .when(is_fact, F.lit(0))
            .cast("long"),
        )
        .drop("_request_ts", "_request_minute_ts", "_notify_ts", "_fee")
    )
    return classified


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pin computed columns so later filters on them cannot be pushed below.

    Catalyst pushes a filter on a derived column (such as ``outcome``) down
    through the projections that compute it, inlining the whole expression:
    the JSON would then be parsed once inside the filter and again for the
    output.  A one-element ``inline`` is a generator, which filters on its
    output cannot cross, so each row is parsed and classified exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def message_outcomes(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Classified rows of raw messages, not deduplicated, narrowed to what callers need.

    ``keep`` names extra columns to carry (for example ``kafka_ts`` or ``value``).
    """
    base = messages.select(*MESSAGE_KEY, *[c for c in ("kafka_ts", "value") if c in messages.columns])
    classified = classify(parse_fields(base))
    wanted = [*MESSAGE_KEY, "outcome", "reason", *FACT_COLUMNS[3:], "serviceName", "bussinessRst", *keep]
    seen: list[str] = []
    for c in wanted:
        if c not in seen:
            seen.append(c)
    return evaluate_once(classified.select(*seen))


def filter_recharge(parsed: DataFrame) -> DataFrame:
    """Keep parsed rows whose service is the recharge kind in any letter case, untrimmed."""
    return parsed.where(is_recharge(F.col("serviceName")))


def facts_of(outcomes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fact rows among classified rows, without deduplication (safe on streams)."""
    return outcomes.where(F.col("outcome") == F.lit("fact")).select(*FACT_COLUMNS, *keep)


def rejects_of(outcomes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected rows among classified rows (which must carry ``value``), without deduplication."""
    return outcomes.where(F.col("outcome") == F.lit("rejected")).select(*MESSAGE_KEY, "value", "reason", *keep)


ROLLUP_INPUT = [*MESSAGE_KEY, "minute", "province_code", "is_success", "fee", "duration_ms"]


def recharge_facts(messages: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """One typed fact per distinct valid recharge message.

    Copies of a message count once; the same value at another offset is another
    fact.  ``keep`` carries extra message columns (``kafka_ts``, ``bussinessRst``,
    ``value``) for reports that need them; ``columns`` narrows the fact columns
    (it must include the message position) so the dedupe shuffle carries only
    what the caller reads.
    """
    facts = facts_of(message_outcomes(messages, keep), keep)
    if columns is not None:
        facts = facts.select(*columns, *[k for k in keep if k not in columns])
    return distinct_messages(facts)


def rejected_records(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct rejected message with its raw value and first failing reason."""
    return distinct_messages(rejects_of(message_outcomes(messages, ["value", *keep]), keep))
