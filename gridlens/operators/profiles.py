"""Hourly profiles and whole-table summaries of the readings.

Every profile groups on ``(zone, hour)`` -- plus ``day_type`` for the load
curve -- where ``hour`` is the zone's local hour. Grouping keys are few per
zone (at most 48), so each profile is one partial (map-side) aggregate, one
small shuffle and a final aggregate, whatever the table size or key skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.measures import (
    family_sum,
    gross_import,
    measure_or_null,
    round_half_up,
    safe_ratio,
)
from gridlens.functions.time import day_type, local_hour
from gridlens.operators.periods import (
    hour_band,
    night_rows,
    timestamped_rows,
    trailing_days,
)
from gridlens.schema import (
    BALANCE,
    DATETIME,
    DEFAULT_TZ,
    GAS,
    LOAD,
    PUMPED,
    RENEWABLE,
    SHARE,
    SOLAR,
    ZONE,
)


def with_local_hour(r: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add the local ``hour`` of each reading."""
    return r.withColumn("hour", local_hour(F.col(DATETIME), tz))


def with_day_type(r: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add the local ``hour`` and the ``day_type`` label of each reading."""
    return with_local_hour(r, tz).withColumn("day_type", day_type(F.col(DATETIME), tz))


def _mean(df: DataFrame, name: str) -> Column:
    return F.avg(measure_or_null(df, name))


def share_profile(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean feed renewable share per ``keys`` + hour, 1 decimal."""
    return rows.groupBy(*keys, "hour").agg(
        round_half_up(_mean(rows, SHARE), 1).alias("renewable_pct")
    )


def coverage_profile(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean load and solar per ``keys`` + hour, and solar's cover of demand.

    ``coverage_pct`` divides the two unrounded means (a ratio of means, not a
    mean of ratios) and is NULL when mean load is NULL or 0.
    """
    agg = rows.groupBy(*keys, "hour").agg(
        _mean(rows, LOAD).alias("_load"), _mean(rows, SOLAR).alias("_solar")
    )
    return agg.select(
        *keys,
        "hour",
        round_half_up(F.col("_load"), 0).alias("load_mw"),
        round_half_up(F.col("_solar"), 0).alias("solar_mw"),
        round_half_up(safe_ratio(F.col("_solar"), F.col("_load")) * F.lit(100.0), 1).alias(
            "coverage_pct"
        ),
    )


def renewable_share_by_hour(
    r: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Mean renewable share by local hour over the period: when the grid is cleanest."""
    return share_profile(with_local_hour(trailing_days(r, days, as_of), tz), [ZONE])


def solar_vs_load(
    r: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Mean demand and solar by local hour over the period, and solar's share of demand."""
    return coverage_profile(with_local_hour(trailing_days(r, days, as_of), tz), [ZONE])


def daytime_solar_coverage(
    r: DataFrame, lo: int = 10, hi: int = 16, tz: str = DEFAULT_TZ
) -> DataFrame:
    """``solar_vs_load``'s measures for local hours ``lo``-``hi`` over all history."""
    rows = hour_band(timestamped_rows(r), lo, hi, tz)
    return coverage_profile(with_local_hour(rows, tz), [ZONE])


def load_profile(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean load per ``keys`` + hour + day type, whole MW."""
    return rows.groupBy(*keys, "hour", "day_type").agg(
        round_half_up(_mean(rows, LOAD), 0).alias("load_mw")
    )


def load_by_day_type(
    r: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Mean demand curve by local hour, weekdays against weekends, over the period."""
    return load_profile(with_day_type(trailing_days(r, days, as_of), tz), [ZONE])


def night_mix_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Means over night rows of gas, the renewable sum, clipped imports and pumped storage.

    NULL counts as 0 and imports are clipped per row before averaging; each
    mean is rounded to whole MW. A group without night rows has no row.
    """
    n = night_rows(rows)

    def zero_mean(c: Column) -> Column:
        return round_half_up(F.avg(c), 0)

    return n.groupBy(*keys).agg(
        zero_mean(F.coalesce(measure_or_null(n, GAS), F.lit(0.0))).alias("gas_mw"),
        zero_mean(family_sum(n, RENEWABLE)).alias("renewable_mw"),
        zero_mean(gross_import(measure_or_null(n, BALANCE))).alias("import_mw"),
        zero_mean(F.coalesce(measure_or_null(n, PUMPED), F.lit(0.0))).alias("pumped_mw"),
    )


def night_mix(r: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """What supplies the grid when solar is zero, per zone, over the period."""
    return night_mix_of(trailing_days(r, days, as_of), [ZONE])


def data_coverage(r: DataFrame) -> DataFrame:
    """Earliest and latest instant and the row count per zone, over the whole table."""
    return r.groupBy(ZONE).agg(
        F.min(DATETIME).alias("first_ts"),
        F.max(DATETIME).alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def cleanest_hours(r: DataFrame, k: int = 5, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``k`` local hours with the highest mean renewable share over all history.

    Mean share (1 decimal), solar and gas (whole MW), each skipping NULLs;
    ranked by the rounded share, NULL last, ties to the earlier hour.
    """
    rows = with_local_hour(timestamped_rows(r), tz)
    agg = rows.groupBy(ZONE, "hour").agg(
        round_half_up(_mean(rows, SHARE), 1).alias("renewable_pct"),
        round_half_up(_mean(rows, SOLAR), 0).alias("solar_mw"),
        round_half_up(_mean(rows, GAS), 0).alias("gas_mw"),
    )
    w = Window.partitionBy(ZONE).orderBy(F.desc_nulls_last("renewable_pct"), F.asc("hour"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(ZONE, "rank", "hour", "renewable_pct", "solar_mw", "gas_mw")


# Reference SQL (DuckDB) for the profiles. ``{clock}`` is the period CTE of
# :data:`gridlens.operators.periods.CLOCK_SQL`; local hours are Europe/Rome.
_HOUR_SQL = "CAST(hour(timezone('Europe/Rome', datetime)) AS INTEGER)"
_DAY_TYPE_SQL = (
    "CASE WHEN isodow(timezone('Europe/Rome', datetime)) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END"
)
_RENEWABLE_SUM_SQL = " + ".join(f"COALESCE({c}, 0)" for c in RENEWABLE)

RENEWABLE_SHARE_BY_HOUR_SQL = (
    "WITH {clock} SELECT zone, " + _HOUR_SQL + " AS hour, "
    "round(avg(renewable_share_of_generation) * 10) / 10 AS renewable_pct "
    "FROM period GROUP BY ALL"
)

_COVERAGE_SQL = (
    "SELECT zone, " + _HOUR_SQL + " AS hour, round(avg(load)) AS load_mw, "
    "round(avg(solar)) AS solar_mw, "
    "round(avg(solar) / NULLIF(avg(load), 0) * 100 * 10) / 10 AS coverage_pct "
)

SOLAR_VS_LOAD_SQL = "WITH {clock} " + _COVERAGE_SQL + "FROM period GROUP BY ALL"

DAYTIME_SOLAR_COVERAGE_SQL = (
    _COVERAGE_SQL + "FROM grid_readings WHERE datetime IS NOT NULL AND "
    + _HOUR_SQL + " BETWEEN 10 AND 16 GROUP BY ALL"
)

LOAD_BY_DAY_TYPE_SQL = (
    "WITH {clock} SELECT zone, " + _HOUR_SQL + " AS hour, " + _DAY_TYPE_SQL + " AS day_type, "
    "round(avg(load)) AS load_mw FROM period GROUP BY ALL"
)

NIGHT_MIX_SQL = (
    "WITH {clock} SELECT zone, round(avg(COALESCE(fossil_gas, 0))) AS gas_mw, "
    f"round(avg(0 + {_RENEWABLE_SUM_SQL})) AS renewable_mw, "
    "round(avg(GREATEST(COALESCE(cross_border_electricity_trading, 0), 0))) AS import_mw, "
    "round(avg(COALESCE(hydro_pumped_storage, 0))) AS pumped_mw "
    "FROM period WHERE COALESCE(solar, 0) = 0 GROUP BY zone"
)

DATA_COVERAGE_SQL = (
    "SELECT zone, min(datetime) AS first_ts, max(datetime) AS last_ts, count(*) AS n_rows "
    "FROM grid_readings GROUP BY zone"
)

CLEANEST_HOURS_SQL = """
WITH h AS (
  SELECT zone, CAST(hour(timezone('Europe/Rome', datetime)) AS INTEGER) AS hour,
         round(avg(renewable_share_of_generation) * 10) / 10 AS renewable_pct,
         round(avg(solar)) AS solar_mw, round(avg(fossil_gas)) AS gas_mw
  FROM grid_readings WHERE datetime IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY renewable_pct DESC NULLS LAST, hour)
                 AS INTEGER) AS rank
  FROM h
)
SELECT zone, rank, hour, renewable_pct, solar_mw, gas_mw FROM ranked WHERE rank <= {k}
"""
