"""Per-reading series: generation mix, border balance, trade direction, local time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.measures import family_sum, gross_import, measure_or_null
from gridlens.functions.time import day_type, iso_weekday, local_time
from gridlens.operators.periods import timestamped_rows, trailing_days
from gridlens.schema import BALANCE, DATETIME, DEFAULT_TZ, FOSSIL, RENEWABLE, ZONE


def generation_mix(r: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """Renewable, fossil and gross-import MW per period reading (NULL as 0, unrounded)."""
    p = trailing_days(r, days, as_of)
    return p.select(
        ZONE,
        DATETIME,
        family_sum(p, RENEWABLE).alias("renewable_mw"),
        family_sum(p, FOSSIL).alias("fossil_mw"),
        gross_import(measure_or_null(p, BALANCE)).alias("import_mw"),
    )


def border_balance(r: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """Signed cross-border balance per period reading; positive is import, NULL kept."""
    p = trailing_days(r, days, as_of)
    return p.select(ZONE, DATETIME, measure_or_null(p, BALANCE).alias("balance_mw"))


def with_trade_direction(df: DataFrame, balance: str = "balance_mw") -> DataFrame:
    """Add ``trade_mw`` (absolute balance) and ``direction``.

    ``import`` when the balance is above 0, ``export`` when it is 0 or below
    (zero counts as export); both NULL when the balance is NULL.
    """
    b = F.col(balance)
    return df.withColumn("trade_mw", F.abs(b)).withColumn(
        "direction",
        F.when(b > 0, F.lit("import")).when(b <= 0, F.lit("export")),
    )


def trade_direction(r: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """Each period reading's trade size and direction."""
    return with_trade_direction(border_balance(r, days, as_of)).select(
        ZONE, DATETIME, "trade_mw", "direction"
    )


def local_time_rows(r: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Wall time, local hour, ISO weekday and day type of every timestamped reading."""
    ts = F.col(DATETIME)
    lt = local_time(ts, tz)
    return timestamped_rows(r).select(
        ZONE,
        DATETIME,
        lt.alias("local_time"),
        F.hour(lt).alias("hour"),
        iso_weekday(ts, tz).alias("weekday"),
        day_type(ts, tz).alias("day_type"),
    )


# Reference SQL (DuckDB) for the per-reading series; ``{days}`` is the period length.
_RENEWABLE_SUM_SQL = " + ".join(f"COALESCE({c}, 0)" for c in RENEWABLE)
_FOSSIL_SUM_SQL = " + ".join(f"COALESCE({c}, 0)" for c in FOSSIL)

GENERATION_MIX_SQL = (
    "WITH {clock} SELECT zone, datetime, "
    + f"0 + {_RENEWABLE_SUM_SQL} AS renewable_mw, 0 + {_FOSSIL_SUM_SQL} AS fossil_mw, "
    + "GREATEST(COALESCE(cross_border_electricity_trading, 0), 0) AS import_mw FROM period"
)

BORDER_BALANCE_SQL = (
    "WITH {clock} SELECT zone, datetime, cross_border_electricity_trading AS balance_mw FROM period"
)

TRADE_DIRECTION_SQL = (
    "WITH {clock} SELECT zone, datetime, abs(cross_border_electricity_trading) AS trade_mw, "
    "CASE WHEN cross_border_electricity_trading > 0 THEN 'import' "
    "WHEN cross_border_electricity_trading <= 0 THEN 'export' END AS direction FROM period"
)

LOCAL_TIME_ROWS_SQL = """
SELECT zone, datetime, timezone('Europe/Rome', datetime) AS local_time,
       CAST(hour(timezone('Europe/Rome', datetime)) AS INTEGER) AS hour,
       CAST(isodow(timezone('Europe/Rome', datetime)) AS INTEGER) AS weekday,
       CASE WHEN isodow(timezone('Europe/Rome', datetime)) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END
         AS day_type
FROM grid_readings WHERE datetime IS NOT NULL
"""
