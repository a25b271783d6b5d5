"""Hourly demand forecasts from what all zones have in common and what is a zone's own.

Demand is taken as a zone's level times a daily curve times a season. Curve and
season are learned from all zones together, so a zone with a few days of history gets them
too. With more history its own curve takes over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.time import as_utc, day_type, local_hour, local_time
from gridlens.schema import DEFAULT_TZ, LOAD, ZONE

#: Hours of its own, at one hour of day and day type, after which a zone's curve weighs as much as the common one.
OWN_CURVE_HOURS = 5


def _calendar(df: DataFrame, tz: str) -> DataFrame:
    hour = F.col("hour_start")
    return df.withColumns({
        "hour": local_hour(hour, tz), "day_type": day_type(hour, tz), "month": F.month(local_time(hour, tz))
    })


def _factor(top: Column, bottom: Column) -> Column:
    """A ratio of sums, or 1 where it says nothing."""
    ratio = F.try_divide(top, bottom)
    return F.when(ratio > 0, ratio).otherwise(1.0)


def demand_forecast(
    history: DataFrame, start: dt.datetime | str, days: int = 30, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Expected and measured mean demand of every zone and UTC hour of the ``days`` from ``start`` on.

    ``history`` has ``zone``, ``hour_start`` and ``load``, one row per zone and
    hour. Only hours before ``start`` are learned from. Every zone with a load there gets all its
    rows; one that has nothing but NaN is given the mean level of all zones.
    ``actual_mw`` is null for hours without a measured value.

    The history is read once into sums per zone, month, hour and day type, at
    most 576 rows a zone, from which everything else follows.
    """
    begin = F.lit(as_utc(start))
    history = history.select(ZONE, "hour_start", F.col(LOAD).alias("mw"))
    value = F.nanvl("mw", F.lit(None).cast("double"))
    sums = _calendar(history.where((F.col("hour_start") < begin) & F.col("mw").isNotNull()), tz).groupBy(
        ZONE, "month", "hour", "day_type"
    ).agg(F.sum(value).alias("mw"), F.count(value).alias("n"))

    means = sums.groupBy(ZONE).agg(F.try_divide(F.sum("mw"), F.sum("n")).alias("mean"))
    known = sums.join(means, ZONE).where("mean > 0").withColumn("part", F.col("mw") / F.col("mean"))
    # At most 48 and 12 rows.
    curve = F.broadcast(known.groupBy("hour", "day_type").agg(_factor(F.sum("part"), F.sum("n")).alias("curve")))
    season = F.broadcast(known.join(curve, ["hour", "day_type"]).groupBy("month").agg(
        _factor(F.sum("part"), F.sum(F.col("n") * F.col("curve"))).alias("season")
    ))

    def common(df: DataFrame) -> DataFrame:
        shaped = df.join(curve, ["hour", "day_type"], "left").join(season, "month", "left")
        return shaped.withColumn("common", F.coalesce("curve", F.lit(1.0)) * F.coalesce("season", F.lit(1.0)))

    weighted = common(sums).withColumn("weight", F.col("n") * F.col("common"))
    levels = weighted.groupBy(ZONE).agg(F.try_divide(F.sum("mw"), F.sum("weight")).alias("level"))
    overall = F.broadcast(levels.agg(F.coalesce(F.avg("level"), F.lit(0.0)).alias("overall")))
    own = weighted.groupBy(ZONE, "hour", "day_type").agg(F.sum("mw").alias("mw"), F.sum("weight").alias("weight"))

    hours = F.sequence(F.lit(0), F.lit(24 * days - 1))
    at = F.timestamp_seconds(F.unix_seconds(begin) + 3600 * F.col("i"))
    ahead = levels.join(overall).select(
        ZONE, F.coalesce("level", "overall").alias("level"), F.explode(hours).alias("i")
    ).select(ZONE, "level", at.alias("hour_start"))
    ahead = common(_calendar(ahead, tz)).join(own, [ZONE, "hour", "day_type"], "left")
    # The zone's own curve against the common one, as if a few more hours had followed the latter.
    mine = (F.coalesce("mw", F.lit(0.0)) + OWN_CURVE_HOURS * F.col("level")) / (
        F.coalesce("weight", F.lit(0.0)) + OWN_CURVE_HOURS
    )
    actual = history.where(F.col("hour_start") >= begin).withColumnRenamed("mw", "actual_mw")
    return ahead.select(ZONE, "hour_start", (mine * F.col("common")).alias("forecast_mw")).join(
        actual, [ZONE, "hour_start"], "left"
    )
