"""One stored rollup for all reports, which reads each message once.

Reports parse the whole log unless the session names a folder for the rollup.
Then each report first adds the messages that have come since the last one, and
reads the stored minutes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargescope.operators.aggregates import all_reports
from rechargescope.operators.rollup import rollup_messages
from rechargescope.plans.stream_jobs import backfill, backfill_rows, latest_load, stored_backfill
from rechargescope.schema import MESSAGE_KEY
from rechargescope.session import run_dir
from rechargescope.sources.tables import TableFolder
from rechargescope.streaming.positions import ranges_of_loads, unread

#: Session setting that names the folder. It belongs to one log, and one report at a time may add to it.
SETTING = "rechargescope.rollup.folder"


def use(spark: SparkSession, store: str | None) -> None:
    """Let this session's reports share the rollup below ``store``; None goes back to reading the whole log."""
    if store is None:
        spark.conf.unset(SETTING)
    else:
        spark.conf.set(SETTING, store)


def refresh(messages: DataFrame, store: str) -> None:
    """Add the messages that no load has seen. Only their positions are read to find out whether there are any."""
    latest = latest_load(messages.sparkSession, store)
    if latest is None or not unread(messages.select(*MESSAGE_KEY), ranges_of_loads(messages.sparkSession, f"{store}/positions", latest)).isEmpty():
        backfill(messages, store, 0 if latest is None else latest + 1)


def rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup that reports start from: the stored one if the session names its folder, else that of the whole log."""
    messages, store = TableFolder(spark, folder).notify_log(), spark.conf.get(SETTING, None)
    if not store:
        return rollup_messages(messages)
    refresh(messages, store)
    return stored_backfill(spark, store)


def report_refresh(spark: SparkSession, folder: str, store: str | None = None, until: Sequence[str] | None = None) -> DataFrame:
    """Renew all reports from the stored rollup after it has taken in the messages that it lacks.

    ``until`` lists the last arrival day (yyyy-MM-dd) of each refresh before the
    final one, which takes everything; by default there is one, halfway through
    the log.  ``store`` is the rollup's folder, a fresh one by default.
    """
    log, store = TableFolder(spark, folder).notify_log(), store or run_dir(spark, "report_refresh")
    arrived = F.to_date("kafka_ts")
    if until is None:
        first, days = log.agg(F.min(arrived), F.date_diff(F.max(arrived), F.min(arrived))).first()
        until = [] if first is None else [str(first + dt.timedelta(days=days // 2))]
    for day in until:
        refresh(log.where(F.col("kafka_ts") < F.date_add(F.lit(day).cast("date"), 1)), store)
    refresh(log, store)
    return all_reports(backfill_rows(spark, store))
