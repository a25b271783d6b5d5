"""Reference SQL for the reports, for DuckDB over views named after the tables.

Each statement states what a report returns with the default parameters of
:mod:`gridlens.plans.jobs`; the tests compare the Spark reports with them.
Payload validation and loading have no entry here: they are checked against
hand-built payloads and exact round trips instead.
"""

from __future__ import annotations

from gridlens.operators import headlines, periods, profiles, series
from gridlens.plans import jobs
from gridlens.schema import PERIODS


def _fill(sql: str, days: int | None = None, periods_: tuple[int, ...] | None = None) -> str:
    out = sql.replace("{clock}", periods.CLOCK_SQL)
    if days is not None:
        out = out.replace("{days}", str(days))
    if periods_ is not None:
        out = out.replace("{periods}", ", ".join(f"({d})" for d in periods_))
    return (
        out.replace("{k}", str(jobs.TOP_HOURS))
        .replace("{n}", str(jobs.TOP_ROWS))
        .replace("{max_gap_minutes}", str(jobs.MAX_GAP_MINUTES))
    )


def all_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL."""
    d = jobs.DAYS
    return {
        "trailing_days": _fill(periods.TRAILING_DAYS_SQL, d),
        "zero_solar_rows": _fill(periods.ZERO_SOLAR_ROWS_SQL, d),
        "generation_mix": _fill(series.GENERATION_MIX_SQL, d),
        "border_balance": _fill(series.BORDER_BALANCE_SQL, d),
        "trade_direction": _fill(series.TRADE_DIRECTION_SQL, d),
        "local_time_rows": _fill(series.LOCAL_TIME_ROWS_SQL),
        "renewable_share_by_hour": _fill(profiles.RENEWABLE_SHARE_BY_HOUR_SQL, d),
        "solar_vs_load": _fill(profiles.SOLAR_VS_LOAD_SQL, d),
        "daytime_solar_coverage": _fill(profiles.DAYTIME_SOLAR_COVERAGE_SQL),
        "load_by_day_type": _fill(profiles.LOAD_BY_DAY_TYPE_SQL, d),
        "night_mix": _fill(profiles.NIGHT_MIX_SQL, d),
        "data_coverage": _fill(profiles.DATA_COVERAGE_SQL),
        "cleanest_hours": _fill(profiles.CLEANEST_HOURS_SQL),
        "period_renewable_share": _fill(headlines.PERIOD_RENEWABLE_SHARE_SQL, d),
        "weekend_load_gap": _fill(headlines.WEEKEND_LOAD_GAP_SQL, d),
        "load_curve_pivot": _fill(headlines.LOAD_CURVE_PIVOT_SQL, d),
        "night_mix_long": _fill(headlines.NIGHT_MIX_LONG_SQL, d),
        "cleanest_hour": _fill(headlines.CLEANEST_HOUR_SQL, d),
        "peak_solar_coverage": _fill(headlines.PEAK_SOLAR_COVERAGE_SQL, d),
        "peak_demand": _fill(headlines.PEAK_DEMAND_SQL, d),
        "country_renewable_share": _fill(headlines.COUNTRY_RENEWABLE_SHARE_SQL, d),
        "latest_status": _fill(headlines.LATEST_STATUS_SQL),
        "status_headline": _fill(headlines.STATUS_HEADLINE_SQL),
        "latest_rows": _fill(headlines.LATEST_ROWS_SQL),
        "describe_readings": _fill(headlines.DESCRIBE_READINGS_SQL),
        "landed_payloads": "SELECT DISTINCT * FROM grid_payloads",
    }
