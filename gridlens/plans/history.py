"""History over revisions and spacings: hourly history, energy, every published version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.measures import family_sum
from gridlens.functions.time import as_utc, local_time, period_start, resolve_as_of
from gridlens.operators import merge, payloads
from gridlens.operators.feed_history import is_backfill
from gridlens.operators.forecast import demand_forecast
from gridlens.operators.periods import timestamped_rows
from gridlens.schema import BALANCE, DATETIME, DEFAULT_TZ, FOSSIL, LOAD, RENEWABLE, SHARE, ZONE, measure_columns
from gridlens.plans.workspace import fresh_folder
from gridlens.sources.tables import read_payloads, read_readings

_HOUR = 3600


def _hour(column: str) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_micros(column) / (_HOUR * 1_000_000)) * _HOUR)


def reconcile_backfills(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Hourly means per zone; backfills fill only hours without 15-minute readings.

    The order in which backfills and other responses landed does not matter:
    the others are merged first, then the backfills, each by its newest fetch.
    """
    classified = is_backfill(payloads.classify_payloads(landed))
    columns = measure_columns(stored.schema)
    columns += merge.added_columns(columns, payloads.discover_columns(classified))

    def revisions(wanted: F.Column) -> DataFrame:
        part = classified.withColumn("valid", F.col("valid") & wanted)
        decoded = payloads.decode_rows(part, columns, with_local_time=False, prefix="series__")
        return payloads.newest_revisions(decoded, columns, prefix="series__", carry=())

    names = [ZONE, DATETIME, *columns]
    now = merge.upsert(stored, revisions(~F.col("backfill")), names)
    off_hour = F.unix_micros(DATETIME) % (_HOUR * 1_000_000) != 0
    fine = now.where(off_hour).select(ZONE, _hour(DATETIME).alias(DATETIME)).distinct()
    # An hour's start stands for the hour, as all instants of a backfill are full hours.
    fill = revisions(F.col("backfill")).join(fine, [ZONE, DATETIME], "left_anti")
    history = timestamped_rows(merge.upsert(now, fill, names))
    return history.groupBy(ZONE, _hour(DATETIME).alias("hour_start")).agg(
        F.when(F.max(off_hour), 15).otherwise(60).alias("minutes"),
        F.count(F.lit(1)).alias("n_readings"),
        *[F.avg(f"`{c}`").alias(c) for c in columns],
    )


def energy_by_month(hours: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """MWh per zone and local month, an hour's mean of x MW being x MWh."""
    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    month = F.trunc(local_time(F.col("hour_start"), tz), "month").alias("month")
    balance = F.coalesce(F.col(BALANCE), F.lit(0.0))
    sums = hours.groupBy(ZONE, month).agg(
        F.count(F.lit(1)).alias("n_hours"),
        total(F.col(LOAD)).alias("load_mwh"),
        total(family_sum(hours, RENEWABLE)).alias("renewable_mwh"),
        total(family_sum(hours, FOSSIL)).alias("fossil_mwh"),
        total(F.greatest(balance, F.lit(0.0))).alias("import_mwh"),
        total(F.greatest(-balance, F.lit(0.0))).alias("export_mwh"),
    )
    generated = F.nullif(F.col("renewable_mwh") + F.col("fossil_mwh"), F.lit(0.0))
    return sums.withColumn("renewable_pct", F.col("renewable_mwh") / generated * 100)


def published_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version of each reading with the time it was in force.

    A revision holds from its fetch until the next one's of the same zone and
    instant; revisions that change nothing belong to the version before them. Of
    revisions fetched at the same time the one with the greatest payload id, then
    position, counts. ``stored`` rows, repeats and unknown instants included, were
    in force before any revision: their ``valid_from`` is NULL, and so is the
    ``valid_to`` of what still holds.
    """
    classified = payloads.classify_payloads(landed)
    columns = measure_columns(stored.schema)
    columns += merge.added_columns(columns, payloads.discover_columns(classified))
    decoded = payloads.decode_rows(classified, columns, with_local_time=False, prefix="series__")
    row = F.struct(*[F.col(f"`series__{c}`").alias(f"m{i}") for i, c in enumerate(columns)])
    last = F.max(F.struct("payload_id", "pos", row.alias("row")))["row"].alias("row")
    revisions = decoded.groupBy(ZONE, DATETIME, "fetched_at").agg(last)

    # An instant's revisions are few: the feed is polled for it while it is recent.
    order = Window.partitionBy(ZONE, DATETIME).orderBy("fetched_at")
    before = F.lag(F.struct("row")).over(order)
    changed = revisions.withColumn("same", before.isNotNull() & before["row"].eqNullSafe(F.col("row"))).where("not same")
    versions = changed.select(
        ZONE, DATETIME, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"),
        *[F.col("row")[f"m{i}"].alias(c) for i, c in enumerate(columns)],
    )
    first = revisions.groupBy(ZONE, DATETIME).agg(F.min("fetched_at").alias("_first"))
    exported = merge.append_by_name(stored, stored.limit(0), [ZONE, DATETIME, *columns])
    exported = exported.join(first, [ZONE, DATETIME], "left").select(
        ZONE, DATETIME, F.lit(None).cast("timestamp").alias("valid_from"), F.col("_first").alias("valid_to"),
        *[F.col(f"`{c}`") for c in columns],
    )
    return exported.unionByName(versions)


def as_published(versions: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The readings table as it stood at ``moment``, from :func:`published_versions`."""
    t = F.lit(as_utc(moment))
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= t)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).drop("valid_from", "valid_to")


def hourly_energy(readings: DataFrame, max_hold_minutes: int = 60) -> DataFrame:
    """MWh per zone, UTC hour and series from readings at any spacing, and the minutes covered.

    A reading holds until the zone's next one of that series, for
    ``max_hold_minutes`` at most, and counts in each hour with its part. An instant
    stored more than once has the mean of its values. Uncovered time adds nothing.

    The next reading is looked for within one day of a zone. A day also sees the
    first readings of the following one, as far as a reading can hold, so no task
    needs more than that.
    """
    hold = max_hold_minutes * 60_000_000
    chunk = max(hold, 24 * _HOUR * 1_000_000)
    series = [c for c in measure_columns(readings.schema) if c != SHARE]
    null = F.lit(None).cast("double")
    r = timestamped_rows(readings).groupBy(ZONE, F.unix_micros(DATETIME).alias("at")).agg(
        *[F.avg(F.nanvl(F.col(f"`{c}`"), null)).alias(f"m{i}") for i, c in enumerate(series)]
    )
    own = F.floor(F.col("at") / chunk)
    seen_by = F.when(F.pmod("at", F.lit(chunk)) < hold, F.array(own, own - 1)).otherwise(F.array(own))
    r = r.withColumn("day", F.explode(seen_by))
    window = f"OVER (PARTITION BY {ZONE}, day ORDER BY at)"
    held = [
        F.struct(
            F.lit(c).alias("series"), F.col(f"m{i}").alias("mw"),
            F.least(
                F.expr(f"lead(CASE WHEN m{i} IS NOT NULL THEN at END) IGNORE NULLS {window}"), F.col("at") + hold
            ).alias("until"),
        )
        for i, c in enumerate(series)
    ]
    r = r.select(ZONE, "at", "day", F.array(*held).alias("held")).where(F.col("day") == own)
    r = r.select(ZONE, "at", F.inline(F.filter("held", lambda h: h["mw"].isNotNull())))
    hour_us = _HOUR * 1_000_000
    hours = F.sequence(F.floor(F.col("at") / hour_us), F.floor((F.col("until") - 1) / hour_us))
    r = r.withColumn("hour", F.explode(hours))
    part = F.least(F.col("until"), (F.col("hour") + 1) * hour_us) - F.greatest(F.col("at"), F.col("hour") * hour_us)
    return r.groupBy(ZONE, F.timestamp_seconds(F.col("hour") * _HOUR).alias("hour_start"), "series").agg(
        (F.sum(part) / 60e6).alias("covered_minutes"), (F.sum(F.col("mw") * part) / float(hour_us)).alias("energy_mwh")
    )


#: Reference SQL (DuckDB) for :func:`hourly_energy`.
HOURLY_ENERGY_SQL = """
WITH v AS (
  SELECT zone, epoch_us(datetime) AS us, series, avg(mw) AS mw
  FROM (UNPIVOT grid_readings ON COLUMNS(* EXCLUDE (zone, datetime, renewable_share_of_generation))
        INTO NAME series VALUE mw)
  WHERE datetime IS NOT NULL AND NOT isnan(mw) GROUP BY ALL),
h AS (
  SELECT *, least(us + 3600000000, lead(us) OVER (PARTITION BY zone, series ORDER BY us)) AS until FROM v),
p AS (
  SELECT *, unnest(range(us // 3600000000, (until - 1) // 3600000000 + 1)) AS hour FROM h),
q AS (
  SELECT *, least(until, (hour + 1) * 3600000000) - greatest(us, hour * 3600000000) AS part FROM p)
SELECT zone, to_timestamp(hour * 3600) AS hour_start, series,
       sum(part) / 60e6 AS covered_minutes, sum(mw * part) / 3600e6 AS energy_mwh
FROM q GROUP BY zone, hour, series
"""


def readings_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each reading that was ever in force, and from when to when."""
    return published_versions(read_readings(spark, data_dir), read_payloads(spark, data_dir))


def energy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per zone, hour and series of the stored readings."""
    return hourly_energy(read_readings(spark, data_dir))


def backfill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings and all landed responses as one hourly history."""
    return reconcile_backfills(read_readings(spark, data_dir), read_payloads(spark, data_dir))


def monthly_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy used, generated, imported and exported per zone and month."""
    return energy_by_month(backfill_reconciliation(spark, data_dir))


def forecast_against_actual(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Demand of the last ``days`` as it would have been forecast before them, beside what was measured.

    The hourly history is written once, as the forecast reads it for both.
    """
    start = period_start(resolve_as_of(spark, read_readings(spark, data_dir), None), days)
    path = fresh_folder(spark, "hourly-history")
    backfill_reconciliation(spark, data_dir).select(ZONE, "hour_start", LOAD).write.parquet(path)
    return demand_forecast(spark.read.parquet(path), start, days)
