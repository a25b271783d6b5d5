"""Reports from the stored hourly rollup instead of the readings.

The rollup has one row per zone, UTC hour and series, as
:func:`gridlens.operators.quality.hourly_rollup` gives it. A mean over any whole
hours is the sum of their sums over the sum of their counts. Periods must begin on
a full hour, and a zone's clock must differ from UTC by whole hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.measures import round_half_up, safe_ratio
from gridlens.functions.time import local_hour, period_start
from gridlens.operators.headlines import cleanest_hour_of, peak_coverage_of
from gridlens.operators.periods import PARTITION
from gridlens.schema import DEFAULT_TZ, LOAD, SHARE, SOLAR, ZONE


def with_values(rollup: DataFrame) -> DataFrame:
    """The rollup without series that have no value in an hour."""
    return rollup.where(F.col("n_values") > 0)


def _means_by_hour(
    rollup: DataFrame, days: int, as_of: dt.datetime | str, tz: str, series: tuple[str, ...]
) -> DataFrame:
    """Unrounded mean of each of ``series`` per zone and local hour over the period."""
    start = period_start(as_of, days)
    if (start.minute, start.second, start.microsecond) != (0, 0, 0):
        raise ValueError("a rollup answers only periods that begin on a full hour")
    rows = rollup.where((F.col("hour_start") >= F.lit(start)) & F.col("series").isin(*series))
    if PARTITION in rollup.columns:
        rows = rows.where(F.col(PARTITION) >= F.lit(start.strftime("%Y-%m")))

    def mean(name: str) -> Column:
        own = F.col("series") == name
        total, n = F.sum(F.when(own, F.col("sum_mw"))), F.sum(F.when(own, F.col("n_values")))
        return safe_ratio(total, n.cast("double")).alias(name)

    return rows.groupBy(ZONE, local_hour(F.col("hour_start"), tz).alias("hour")).agg(*map(mean, series))


def cleanest_hour(
    rollup: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per zone, the local hour when the grid is cleanest over the period."""
    means = _means_by_hour(rollup, days, as_of, tz, (SHARE,))
    profile = means.select(ZONE, "hour", round_half_up(F.col(SHARE), 1).alias("renewable_pct"))
    return cleanest_hour_of(profile, [ZONE])


def peak_solar_coverage(
    rollup: DataFrame, days: int, as_of: dt.datetime | str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per zone, the local hour from 10 to 16 when solar covers the largest share of demand."""
    means = _means_by_hour(rollup, days, as_of, tz, (LOAD, SOLAR))
    share = safe_ratio(F.col(SOLAR), F.col(LOAD)) * F.lit(100.0)
    profile = means.select(
        ZONE, "hour", round_half_up(F.col(LOAD), 0).alias("load_mw"),
        round_half_up(F.col(SOLAR), 0).alias("solar_mw"), round_half_up(share, 1).alias("coverage_pct"),
    )
    return peak_coverage_of(profile, [ZONE])
