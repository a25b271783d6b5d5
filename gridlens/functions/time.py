"""Instants, zone wall time, day types and trailing periods.

Readings store instants (``TIMESTAMP``). Hours and weekdays are read off the
zone's wall time, derived through UTC so the answer never depends on the
session time zone: the instant's UTC wall time is rebuilt as a
``TIMESTAMP_NTZ`` from its epoch microseconds and converted to ``tz``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.schema import DATETIME, WEEKDAY, WEEKEND, ZONE


#: Session setting that pins the report clock for every job of a session.
AS_OF_CONF = "gridlens.asOf"


def utc_wall_time(instant: Column) -> Column:
    """The instant's UTC wall time as ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def local_time(instant: Column, tz: str) -> Column:
    """Wall time in ``tz`` (``TIMESTAMP_NTZ``), following daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_time(instant))


def local_hour(instant: Column, tz: str) -> Column:
    """Hour 0-23 of the wall time in ``tz``."""
    return F.hour(local_time(instant, tz))


def iso_weekday(instant: Column, tz: str) -> Column:
    """1 for Monday to 7 for Sunday, on the wall-time date in ``tz``."""
    return F.weekday(local_time(instant, tz)) + F.lit(1)


def day_type(instant: Column, tz: str) -> Column:
    """``Weekend`` on a local Saturday or Sunday, else ``Weekday``; NULL for NULL."""
    wd = F.weekday(local_time(instant, tz))
    return F.when(wd >= 5, F.lit(WEEKEND)).when(wd.isNotNull(), F.lit(WEEKDAY))


def utc_month(instant: Column) -> Column:
    """``YYYY-MM`` of the instant in UTC: the storage partition of a reading."""
    return F.date_format(utc_wall_time(instant), "yyyy-MM")


def utc_day(instant: Column) -> Column:
    """``YYYY-MM-DD`` of the instant in UTC."""
    return F.date_format(utc_wall_time(instant), "yyyy-MM-dd")


def utc_hour(instant: Column) -> Column:
    """The start of the instant's UTC hour, in any session time zone."""
    us = F.unix_micros(instant)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """A moment in UTC; without an offset it is taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def period_start(as_of: dt.datetime | str, days: int) -> dt.datetime:
    """Inclusive start of a trailing period: ``as_of`` minus ``days`` x 86,400 s."""
    return as_utc(as_of) - dt.timedelta(seconds=86_400 * int(days))


def resolve_as_of(
    spark: SparkSession, readings: DataFrame | None, as_of: dt.datetime | str | None
) -> dt.datetime:
    """The report clock, resolved once per report.

    An explicit ``as_of`` wins, then the session setting ``gridlens.asOf``.
    Otherwise the readings are taken as a snapshot, whose clock is the UTC
    midnight after the newest instant of the median zone: single readings
    dated ahead and stalled zones do not move it. A live table should be read
    with the current time as ``as_of``, so that an outage of all zones shows.
    With no readings at all, the current time is used.
    """
    if as_of is not None:
        return as_utc(as_of)
    conf = spark.conf.get(AS_OF_CONF, None)
    if conf:
        return as_utc(conf)
    newest = None
    if readings is not None:
        by_zone = readings.groupBy(ZONE).agg(F.max(F.unix_micros(F.col(DATETIME))).alias("m"))
        row = by_zone.agg(F.percentile_approx("m", 0.5, 10_000).alias("m")).first()
        newest = row["m"] if row is not None else None
    if newest is None:
        return dt.datetime.now(dt.timezone.utc)
    day_us = 86_400 * 1_000_000
    ceiled = -(-newest // day_us) * day_us
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=ceiled)
