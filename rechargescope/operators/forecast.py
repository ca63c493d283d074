"""Next-day hourly order forecast per province from the weekly and daily pattern.

A multiplicative seasonal model fitted on the rollup:

    forecast(p, h) = level(p) * weekday_factor(weekday of the target day) * hour_share(p, h)

* ``level(p)``: the province's mean daily orders over the last ``level_days``
  training days,
* ``weekday_factor(d)``: network mean orders on weekday ``d`` over the mean of
  all days, each day weighted by its own orders,
* ``hour_share(p, h)``: the province's share of its orders falling in hour
  ``h`` of the day, shrunk toward the network's share by ``prior_orders``
  pseudo-orders so small provinces get a stable profile.

Every input is an aggregate of the rollup (per day, per province and hour), so
the model never touches individual facts.  The day-level windows below run
over one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rechargescope.operators.rollup import regroup
from rechargescope.session import stored

HOURS_PER_DAY = 24


def training_days(hourly: DataFrame, train_until: str | None = None) -> DataFrame:
    """Training days: (day, total, weekday, recency) up to ``train_until``."""
    days = hourly.groupBy("day").agg(F.sum("total").alias("total"))
    if train_until is not None:
        days = days.where(F.col("day") <= F.lit(train_until))
    recency = Window.orderBy(F.col("day").desc())
    return days.select(
        "day",
        "total",
        F.dayofweek(F.to_date("day", "yyyyMMdd")).alias("weekday"),
        F.row_number().over(recency).alias("recency"),
    )


def hourly_volume_forecast(rollup: DataFrame, train_until: str | None = None, level_days: int = 7,
                           prior_orders: float = 100.0) -> DataFrame:
    """Forecast orders per province and hour for the day after the last training day.

    Returns (province_code, forecast_day, hour, forecast_orders); ``hour`` is
    ``yyyyMMddHH`` of the forecast day.
    """
    # The model reads only orders per (day, hour, province): a table of days x 24 x
    # provinces rows, stored once so the log is parsed and rolled up once.
    hourly = stored(regroup(rollup, ["day", "hour", "province_code"], ["total"]), "hourly_orders")
    days = training_days(hourly, train_until)
    target = days.where(F.col("recency") == 1).select(
        F.date_format(F.date_add(F.to_date("day", "yyyyMMdd"), 1), "yyyyMMdd").alias("forecast_day"),
        F.dayofweek(F.date_add(F.to_date("day", "yyyyMMdd"), 1)).alias("weekday"),
    )

    # Weekday factor: mean orders of the target's weekday over the mean of all training days. Days
    # weigh as much as their orders, so a day with a few stragglers hardly counts.
    weighted_mean = F.sum(F.col("total") * F.col("total")) / F.sum("total")
    mean_day = days.select(weighted_mean).scalar()
    weekday_mean = days.groupBy("weekday").agg(weighted_mean.alias("weekday_mean"))
    target = target.join(weekday_mean, "weekday", "left").select(
        "forecast_day", F.coalesce(F.col("weekday_mean") / mean_day, F.lit(1.0)).alias("weekday_factor")
    )

    train = hourly.join(days.select("day"), "day", "left_semi")
    by_hour = train.withColumn("hod", F.substring("hour", 9, 2).cast("int"))
    province_hour = by_hour.groupBy("province_code", "hod").agg(F.sum("total").alias("orders"))
    network_hour = by_hour.groupBy("hod").agg(F.sum("total").alias("net_orders"))
    network_total = network_hour.select(F.sum("net_orders")).scalar()
    network_share = network_hour.select("hod", (F.col("net_orders") / network_total).alias("net_share"))

    recent = hourly.join(days.where(F.col("recency") <= level_days).select("day"), "day", "left_semi")
    n_recent = days.where(F.col("recency") <= level_days).select(F.count(F.lit(1))).scalar()
    level = recent.groupBy("province_code").agg((F.sum("total") / n_recent).alias("level"))
    province_total = province_hour.groupBy("province_code").agg(F.sum("orders").alias("p_total"))

    grid = level.join(province_total, "province_code", "left").withColumn(
        "hod", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
    )
    shares = (
        grid.join(province_hour, ["province_code", "hod"], "left")
        .join(network_share, "hod", "left")
        .withColumn(
            "share",
            (F.coalesce("orders", F.lit(0)) + F.lit(prior_orders) * F.coalesce("net_share", F.lit(0.0)))
            / (F.coalesce("p_total", F.lit(0)) + F.lit(prior_orders)),
        )
    )
    forecast_day = target.select(F.max("forecast_day")).scalar()
    weekday_factor = target.select(F.max("weekday_factor")).scalar()
    forecast = shares.select(
        "province_code",
        forecast_day.alias("forecast_day"),
        F.concat(forecast_day, F.lpad(F.col("hod").cast("string"), 2, "0")).alias("hour"),
        (F.col("level") * weekday_factor * F.col("share")).alias("forecast_orders"),
    )
    return forecast


def forecast_accuracy(rollup: DataFrame, level_days: int = 7, prior_orders: float = 100.0) -> DataFrame:
    """What the model would have forecast for each past day, network-wide, beside the orders that came.

    Each day but the first is forecast as by ``hourly_volume_forecast`` from the
    days before it.  All of the model's inputs are sums over earlier days, so
    windows over one dense table of days, hours and provinces give them for all
    days at once.  Returns (hour, actual, forecast, error).
    """
    hourly = stored(regroup(rollup, ["day", "hour", "province_code"], ["total"]), "hourly_orders")
    in_order = Window.orderBy("day")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    days = hourly.groupBy("day").agg(F.sum("total").alias("total")).withColumn("place", F.row_number().over(in_order)).withColumn(
        "weekday", F.dayofweek(F.to_date("day", "yyyyMMdd")))
    squares = F.col("total") * F.col("total").cast("double")
    same_weekday = Window.partitionBy("weekday").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    mean_day = F.sum(squares).over(before) / F.sum("total").over(before)
    mean_weekday = F.sum(squares).over(same_weekday) / F.sum("total").over(same_weekday)
    days = stored(days.select("day", "place", F.coalesce(mean_weekday / mean_day, F.lit(1.0)).alias("weekday_factor")), "forecast_days")

    # A row for each province, day and hour from the province's first day on, so that sums also reach days without its orders.
    known = hourly.join(days.select("day", "place"), "day").select("province_code", "place", F.substring("hour", 9, 2).cast("int").alias("hod"), "total")
    last_day = days.select(F.max("place")).scalar()
    grid = known.groupBy("province_code").agg(F.min("place").alias("first")).withColumn("place", F.explode(F.sequence("first", last_day))).withColumn(
        "hod", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))).drop("first")
    dense = known.unionByName(grid.withColumn("total", F.lit(0).cast("long"))).groupBy("province_code", "place", "hod").agg(F.sum("total").alias("total"))

    def earlier(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)

    recent = Window.partitionBy("province_code").orderBy("place").rangeBetween(-level_days, -1)
    learnt = dense.select(
        "place", "hod", "total",
        F.coalesce(F.sum("total").over(earlier("province_code", "hod")), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("total").over(earlier("province_code")), F.lit(0)).alias("province_orders"),
        (F.coalesce(F.sum("total").over(recent), F.lit(0)) / F.least(F.col("place") - 1, F.lit(level_days))).alias("level"),
    )
    network = dense.groupBy("place", "hod").agg(F.sum("total").alias("hour_orders")).select(
        "place", "hod", F.sum("hour_orders").over(earlier("hod")).alias("hour_before"), F.sum("hour_orders").over(earlier()).alias("all_before"))
    share = (F.col("orders") + prior_orders * F.col("hour_before") / F.col("all_before")) / (F.col("province_orders") + prior_orders)
    summed = learnt.join(network, ["place", "hod"]).where("place > 1").groupBy("place", "hod").agg(
        F.sum("total").alias("actual"), F.sum(F.col("level") * share).alias("expected"))
    forecast = (F.col("expected") * F.col("weekday_factor")).alias("forecast")
    rows = summed.join(days, "place").select(F.concat("day", F.lpad(F.col("hod").cast("string"), 2, "0")).alias("hour"), "actual", forecast)
    return rows.withColumn("error", F.col("forecast") - F.col("actual"))
