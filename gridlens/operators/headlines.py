"""Headline numbers: shares, gaps, peaks, pivots and the newest reading.

Most headlines are a second, tiny aggregate over a profile from
:mod:`gridlens.operators.profiles`. Arg-max choices use ``max`` over a struct
whose leading fields encode the tie-break, so each is one partial aggregate
per group rather than a sort or a collect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.measures import family_sum, safe_ratio
from gridlens.operators.periods import trailing_days, without_partition
from gridlens.operators.profiles import (
    load_by_day_type,
    night_mix,
    renewable_share_by_hour,
    solar_vs_load,
)
from gridlens.operators.series import with_trade_direction
from gridlens.functions.measures import measure_or_null
from gridlens.schema import (
    BALANCE,
    DATETIME,
    DEFAULT_TZ,
    FOSSIL,
    LOAD,
    RENEWABLE,
    SHARE,
    WEEKDAY,
    WEEKEND,
    ZONE,
)


def period_share_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``R / (R + F) * 100`` per group, family sums with NULL as 0; NULL when R + F is 0."""
    agg = rows.groupBy(*keys).agg(
        F.sum(family_sum(rows, RENEWABLE)).alias("_r"),
        F.sum(family_sum(rows, FOSSIL)).alias("_f"),
    )
    pct = safe_ratio(F.col("_r"), F.col("_r") + F.col("_f")) * F.lit(100.0)
    return agg.select(*keys, pct.alias("renewable_pct"))


def period_renewable_share(r: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """Share of generation that was renewable over the period, from the two families."""
    return period_share_of(trailing_days(r, days, as_of), [ZONE])


def weekend_gap_of(profile: DataFrame, keys: list[str]) -> DataFrame:
    """``(1 - mean weekend curve / mean weekday curve) * 100`` over rounded hourly means."""
    dt_col = F.col("day_type")
    agg = profile.groupBy(*keys).agg(
        F.bool_or(dt_col == F.lit(WEEKEND)).alias("has_weekend"),
        F.avg(F.when(dt_col == F.lit(WEEKDAY), F.col("load_mw"))).alias("_wd"),
        F.avg(F.when(dt_col == F.lit(WEEKEND), F.col("load_mw"))).alias("_we"),
    )
    gap = (F.lit(1.0) - safe_ratio(F.col("_we"), F.col("_wd"))) * F.lit(100.0)
    return agg.select(*keys, "has_weekend", gap.alias("gap_pct"))


def weekend_load_gap(
    r: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """How much less demand weekends have than weekdays over the period, in percent."""
    return weekend_gap_of(load_by_day_type(r, days, as_of, tz), [ZONE])


def load_curve_pivot(
    r: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Weekday and weekend demand curves side by side, one row per local hour.

    Both columns always exist; a missing combination is NULL. This is the
    two-value pivot written as conditional aggregates.
    """
    p = load_by_day_type(r, days, as_of, tz)
    dt_col = F.col("day_type")
    return p.groupBy(ZONE, "hour").agg(
        F.max(F.when(dt_col == F.lit(WEEKDAY), F.col("load_mw"))).alias("weekday_mw"),
        F.max(F.when(dt_col == F.lit(WEEKEND), F.col("load_mw"))).alias("weekend_mw"),
    )


def night_mix_long(r: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """The night mix as four labelled rows per zone; NULL values are kept."""
    m = night_mix(r, days, as_of)
    pairs = F.array(
        *[
            F.struct(F.lit(label).alias("source"), F.col(f"{label}_mw").alias("mw"))
            for label in ("gas", "renewable", "import", "pumped")
        ]
    )
    return m.select(ZONE, F.inline(pairs))


def _arg_max(df: DataFrame, keys: list[str], score: str, ties: list, fields: list[str]) -> DataFrame:
    """Per group, the row with the highest non-NULL ``score``; ``ties`` break ties
    (greater wins), then ``fields`` are returned."""
    scored = df.where(F.col(score).isNotNull())
    best = F.max(F.struct(F.col(score).alias("_s"), *ties, *[F.col(f) for f in fields]))
    out = scored.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col("_best")[f].alias(f) for f in fields])


def cleanest_hour_of(profile: DataFrame, keys: list[str]) -> DataFrame:
    """The profile hour with the highest rounded share; the earliest hour wins a tie."""
    return _arg_max(
        profile, keys, "renewable_pct", [(-F.col("hour")).alias("_h")], ["hour", "renewable_pct"]
    )


def cleanest_hour(
    r: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per zone, the local hour when the grid is cleanest over the period."""
    return cleanest_hour_of(renewable_share_by_hour(r, days, as_of, tz), [ZONE])


def peak_coverage_of(profile: DataFrame, keys: list[str], lo: int = 10, hi: int = 16) -> DataFrame:
    """Among profile hours ``lo``-``hi``, the one where solar covers most of demand."""
    band = profile.where(F.col("hour").between(lo, hi))
    return _arg_max(
        band,
        keys,
        "coverage_pct",
        [(-F.col("hour")).alias("_h")],
        ["hour", "load_mw", "solar_mw", "coverage_pct"],
    )


def peak_solar_coverage(
    r: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per zone, the local hour from 10 to 16 when solar covers the largest share of demand."""
    return peak_coverage_of(solar_vs_load(r, days, as_of, tz), [ZONE])


def peak_demand_of(profile: DataFrame, keys: list[str]) -> DataFrame:
    """The load-curve cell with the highest rounded mean load: earliest hour, then Weekday."""
    return _arg_max(
        profile,
        keys,
        "load_mw",
        [(-F.col("hour")).alias("_h"), (F.col("day_type") == F.lit(WEEKDAY)).alias("_wd")],
        ["hour", "day_type", "load_mw"],
    )


def peak_demand(
    r: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per zone, the local hour and day type when the mean demand curve peaks."""
    return peak_demand_of(load_by_day_type(r, days, as_of, tz), [ZONE])


def latest_status(r: DataFrame) -> DataFrame:
    """Per zone, the newest reading's time, feed share, demand and balance.

    The values come whole from one newest row, NULLs included: an older value
    never fills in. Among rows sharing the newest instant, one is taken
    deterministically (the greatest by value).

    Each task reduces its rows to one per zone before anything is shuffled.
    """
    r = r.where(F.col(DATETIME).isNotNull())
    newest = F.max(
        F.struct(
            F.col(DATETIME).alias("updated_at"),
            measure_or_null(r, SHARE).alias("renewable_pct"),
            measure_or_null(r, LOAD).alias("load_mw"),
            measure_or_null(r, BALANCE).alias("balance_mw"),
        )
    )
    agg = r.groupBy(ZONE).agg(newest.alias("_n"))
    return agg.select(ZONE, "_n.*")


def status_headline(r: DataFrame) -> DataFrame:
    """The dashboard's top line: latest update, share, demand, trade size and direction."""
    return with_trade_direction(latest_status(r)).select(
        ZONE, "updated_at", "renewable_pct", "load_mw", "trade_mw", "direction"
    )


def latest_rows(r: DataFrame, n: int = 3) -> DataFrame:
    """Per zone, the ``n`` newest readings, whole, with their rank (NULL instants last).

    Rows sharing an instant are ordered by their values, so ranks are stable.

    ``row_number() <= n`` over a per-zone window plans as a group limit that
    keeps only ``n`` rows per zone in each task before the shuffle, so a hot
    zone never moves more than ``n`` rows per task.
    """
    r = without_partition(r)
    ties = [F.desc_nulls_last(f"`{c}`") for c in r.columns if c not in (ZONE, DATETIME)]
    w = Window.partitionBy(ZONE).orderBy(F.desc_nulls_last(DATETIME), *ties)
    ranked = r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    rest = [c for c in r.columns if c != ZONE]
    return ranked.select(ZONE, "rank", *[F.col(f"`{c}`") for c in rest])


def describe_readings(spark: SparkSession, r: DataFrame) -> DataFrame:
    """The table's columns in table order with their Spark SQL type names."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString().upper())
        for i, f in enumerate(without_partition(r).schema.fields)
    ]
    return spark.createDataFrame(rows, "position INT, column_name STRING, column_type STRING")


# Reference SQL (DuckDB) for the headlines. ``{clock}`` is the period CTE of
# :data:`gridlens.operators.periods.CLOCK_SQL`; local hours are Europe/Rome.
_HOUR_SQL = "CAST(hour(timezone('Europe/Rome', datetime)) AS INTEGER)"
_DAY_TYPE_SQL = (
    "CASE WHEN isodow(timezone('Europe/Rome', datetime)) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END"
)
_R_SQL = " + ".join(f"COALESCE({c}, 0)" for c in RENEWABLE)
_F_SQL = " + ".join(f"COALESCE({c}, 0)" for c in FOSSIL)
_CURVE_SQL = (
    "curve AS (SELECT zone, " + _HOUR_SQL + " AS hour, " + _DAY_TYPE_SQL + " AS day_type, "
    "round(avg(load)) AS load_mw FROM period GROUP BY ALL)"
)

PERIOD_RENEWABLE_SHARE_SQL = (
    "WITH {clock} SELECT zone, sum(0 + " + _R_SQL + ") / NULLIF(sum(0 + " + _R_SQL + ") + sum(0 + "
    + _F_SQL + "), 0) * 100 AS renewable_pct FROM period GROUP BY zone"
)

WEEKEND_LOAD_GAP_SQL = (
    "WITH {clock}, " + _CURVE_SQL + " SELECT zone, bool_or(day_type = 'Weekend') AS has_weekend, "
    "(1 - avg(load_mw) FILTER (WHERE day_type = 'Weekend') / "
    "NULLIF(avg(load_mw) FILTER (WHERE day_type = 'Weekday'), 0)) * 100 AS gap_pct "
    "FROM curve GROUP BY zone"
)

LOAD_CURVE_PIVOT_SQL = (
    "WITH {clock}, " + _CURVE_SQL + " SELECT zone, hour, "
    "max(load_mw) FILTER (WHERE day_type = 'Weekday') AS weekday_mw, "
    "max(load_mw) FILTER (WHERE day_type = 'Weekend') AS weekend_mw FROM curve GROUP BY zone, hour"
)

NIGHT_MIX_LONG_SQL = (
    "WITH {clock}, m AS (SELECT zone, round(avg(COALESCE(fossil_gas, 0))) AS gas, "
    "round(avg(0 + " + _R_SQL + ")) AS renewable, "
    "round(avg(GREATEST(COALESCE(cross_border_electricity_trading, 0), 0))) AS import, "
    "round(avg(COALESCE(hydro_pumped_storage, 0))) AS pumped "
    "FROM period WHERE COALESCE(solar, 0) = 0 GROUP BY zone) "
    "SELECT zone, source, mw FROM m UNPIVOT INCLUDE NULLS "
    "(mw FOR source IN (gas, renewable, import, pumped))"
)

CLEANEST_HOUR_SQL = (
    "WITH {clock}, h AS (SELECT zone, " + _HOUR_SQL + " AS hour, "
    "round(avg(renewable_share_of_generation) * 10) / 10 AS renewable_pct FROM period GROUP BY ALL) "
    "SELECT zone, hour, renewable_pct FROM (SELECT *, row_number() OVER (PARTITION BY zone "
    "ORDER BY renewable_pct DESC, hour) AS rn FROM h WHERE renewable_pct IS NOT NULL) WHERE rn = 1"
)

PEAK_SOLAR_COVERAGE_SQL = (
    "WITH {clock}, h AS (SELECT zone, " + _HOUR_SQL + " AS hour, round(avg(load)) AS load_mw, "
    "round(avg(solar)) AS solar_mw, "
    "round(avg(solar) / NULLIF(avg(load), 0) * 100 * 10) / 10 AS coverage_pct FROM period GROUP BY ALL) "
    "SELECT zone, hour, load_mw, solar_mw, coverage_pct FROM (SELECT *, row_number() OVER "
    "(PARTITION BY zone ORDER BY coverage_pct DESC, hour) AS rn FROM h "
    "WHERE hour BETWEEN 10 AND 16 AND coverage_pct IS NOT NULL) WHERE rn = 1"
)

PEAK_DEMAND_SQL = (
    "WITH {clock}, " + _CURVE_SQL + " SELECT zone, hour, day_type, load_mw FROM (SELECT *, "
    "row_number() OVER (PARTITION BY zone ORDER BY load_mw DESC, hour, day_type) AS rn "
    "FROM curve WHERE load_mw IS NOT NULL) WHERE rn = 1"
)

_NEWEST_SQL = (
    "newest AS (SELECT zone, datetime AS updated_at, renewable_share_of_generation AS renewable_pct, "
    "load AS load_mw, cross_border_electricity_trading AS balance_mw, row_number() OVER "
    "(PARTITION BY zone ORDER BY datetime DESC, renewable_share_of_generation DESC NULLS LAST, "
    "load DESC NULLS LAST, cross_border_electricity_trading DESC NULLS LAST) AS rn "
    "FROM grid_readings WHERE datetime IS NOT NULL)"
)

LATEST_STATUS_SQL = (
    "WITH " + _NEWEST_SQL + " SELECT zone, updated_at, renewable_pct, load_mw, balance_mw "
    "FROM newest WHERE rn = 1"
)

STATUS_HEADLINE_SQL = (
    "WITH " + _NEWEST_SQL + " SELECT zone, updated_at, renewable_pct, load_mw, "
    "abs(balance_mw) AS trade_mw, CASE WHEN balance_mw > 0 THEN 'import' "
    "WHEN balance_mw <= 0 THEN 'export' END AS direction FROM newest WHERE rn = 1"
)

DESCRIBE_READINGS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE WHEN data_type = 'VARCHAR' THEN 'STRING'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP' ELSE data_type END AS column_type
FROM information_schema.columns WHERE table_name = 'grid_readings'
"""

#: Measure columns of the readings export, in table order (tie-break of LATEST_ROWS_SQL).
READINGS_MEASURES = (
    "cross_border_electricity_trading", "nuclear", "hydro_run_of_river", "biomass",
    "fossil_brown_coal_lignite", "fossil_hard_coal", "fossil_oil", "fossil_coal_derived_gas",
    "fossil_gas", "geothermal", "hydro_water_reservoir", "hydro_pumped_storage", "others",
    "waste", "wind_offshore", "wind_onshore", "solar", "battery_storage", "load",
    "renewable_share_of_generation",
)

LATEST_ROWS_SQL = (
    "SELECT * FROM (SELECT zone, CAST(row_number() OVER (PARTITION BY zone ORDER BY "
    "datetime DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in READINGS_MEASURES)
    + ") AS INTEGER) AS rank, * EXCLUDE (zone) FROM grid_readings) WHERE rank <= {n}"
)


def country_renewable_share(
    r: DataFrame, zones: DataFrame, days: int, as_of: dt.datetime | str
) -> DataFrame:
    """Renewable share of generation per country over the period, from its zones.

    Family sums are aggregated per zone first (one partial aggregate over the
    readings), then the per-zone totals -- one row per zone -- are joined with
    the registry and summed per country, so the join never sees raw readings.
    Zones missing from the registry have no country and are left out.
    """
    p = trailing_days(r, days, as_of)
    per_zone = p.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(family_sum(p, RENEWABLE)).alias("_r"),
        F.sum(family_sum(p, FOSSIL)).alias("_f"),
    )
    registry = zones.select(ZONE, "country_code").dropDuplicates([ZONE])
    agg = per_zone.join(registry, ZONE).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.sum("_rows").alias("n_rows"),
        F.sum("_r").alias("renewable_mw"),
        F.sum("_f").alias("fossil_mw"),
    )
    pct = safe_ratio(F.col("renewable_mw"), F.col("renewable_mw") + F.col("fossil_mw")) * F.lit(100.0)
    return agg.select(
        "country_code", "n_zones", "n_rows", "renewable_mw", "fossil_mw", pct.alias("renewable_pct")
    )


COUNTRY_RENEWABLE_SHARE_SQL = (
    "WITH {clock}, z AS (SELECT zone, count(*) AS n, sum(0 + " + _R_SQL + ") AS r, "
    "sum(0 + " + _F_SQL + ") AS f FROM period GROUP BY zone) "
    "SELECT g.country_code, count(*) AS n_zones, sum(z.n) AS n_rows, sum(z.r) AS renewable_mw, "
    "sum(z.f) AS fossil_mw, sum(z.r) / NULLIF(sum(z.r) + sum(z.f), 0) * 100 AS renewable_pct "
    "FROM z JOIN (SELECT DISTINCT zone, country_code FROM grid_zones) g USING (zone) "
    "GROUP BY g.country_code"
)
