"""Row filters: trailing periods, night rows, hour bands, timestamped rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.measures import measure_or_null
from gridlens.functions.time import local_hour, period_start
from gridlens.schema import DATETIME, DEFAULT_TZ, SOLAR

#: Storage partition column of the readings table (UTC month, ``YYYY-MM``).
PARTITION = "ts__month"  # no series name gives a double underscore


def without_partition(df: DataFrame) -> DataFrame:
    """Drop the storage partition column, if the frame carries one."""
    return df.drop(PARTITION) if PARTITION in df.columns else df


def since(r: DataFrame, start: dt.datetime) -> DataFrame:
    """Rows with ``datetime >= start`` (NULL never qualifies, no upper bound).

    The bound is a literal on the bare column, so it reaches the Parquet scan
    as a pushed filter; on the stored table the same bound on the month
    partition prunes whole folders.
    """
    out = r.where(F.col(DATETIME) >= F.lit(start))
    if PARTITION in r.columns:
        out = out.where(F.col(PARTITION) >= F.lit(start.strftime("%Y-%m")))
    return out


def trailing_days(r: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """Readings of the last ``days`` x 86,400 s before ``as_of``, whole and unchanged.

    Inclusive start, no upper bound: rows later than ``as_of`` pass, repeats
    are kept and a NULL instant never qualifies.
    """
    return without_partition(since(r, period_start(as_of, days)))


def timestamped_rows(r: DataFrame) -> DataFrame:
    """Rows whose instant is known."""
    return r.where(F.col(DATETIME).isNotNull())


def night_rows(r: DataFrame) -> DataFrame:
    """Rows where solar output is exactly 0 or NULL, whatever the clock hour."""
    return r.where(F.coalesce(measure_or_null(r, SOLAR), F.lit(0.0)) == F.lit(0.0))


def zero_solar_rows(r: DataFrame, days: int, as_of: dt.datetime | str) -> DataFrame:
    """The period's night rows (solar 0 or NULL), whole and unchanged."""
    return night_rows(trailing_days(r, days, as_of))


def hour_band(r: DataFrame, lo: int = 10, hi: int = 16, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows whose local hour is in ``[lo, hi]``, so ``hi``:45 is in."""
    return r.where(local_hour(F.col(DATETIME), tz).between(lo, hi))


# Reference SQL (DuckDB, over a view ``grid_readings``) for the period filters.
# ``{days}`` is the period length; the clock is the snapshot horizon, as in
# :func:`gridlens.functions.time.resolve_as_of`.
CLOCK_SQL = """params AS (
  SELECT to_timestamp(ceil(epoch(max(datetime)) / 86400) * 86400) AS as_of FROM grid_readings
), period AS (
  SELECT r.* FROM grid_readings r, params p
  WHERE r.datetime >= p.as_of - to_seconds({days} * 86400)
)"""

TRAILING_DAYS_SQL = "WITH " + CLOCK_SQL + " SELECT * FROM period"

ZERO_SOLAR_ROWS_SQL = "WITH " + CLOCK_SQL + " SELECT * FROM period WHERE COALESCE(solar, 0) = 0"
