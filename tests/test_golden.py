"""Hand-worked answers on six readings of one zone (UTC clock, as_of 2024-01-08)."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlens.operators import headlines, periods, profiles, series

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 8, tzinfo=UTC)
TZ = "UTC"
COLS = (
    "zone STRING, datetime TIMESTAMP, solar DOUBLE, wind_onshore DOUBLE, fossil_gas DOUBLE, "
    "hydro_pumped_storage DOUBLE, cross_border_electricity_trading DOUBLE, load DOUBLE, "
    "renewable_share_of_generation DOUBLE"
)


def t(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


ROWS = [
    ("z", t(5, 2), 0.0, 20.0, 60.0, 4.0, 20.0, 100.0, 25.0),
    ("z", t(5, 12), 80.0, 20.0, 100.0, 0.0, -10.0, 200.0, 50.0),
    ("z", t(5, 12, 15), 100.0, None, 100.0, None, 0.0, None, 50.0),
    ("z", t(6, 2), None, 30.0, None, 1.0, -5.0, 80.0, 75.0),
    ("z", t(6, 12), 60.0, 10.0, 40.0, 0.0, 30.0, 120.0, None),
    ("z", t(7, 18), 5.0, 5.0, 195.0, 0.0, None, 0.0, 25.0),
]


@pytest.fixture(scope="module")
def r(spark):
    return spark.createDataFrame(ROWS, COLS)


def _aware(v):
    return v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) and v.tzinfo is None else v


def rows(df, *cols):
    return sorted(tuple(_aware(x[c]) for c in cols) for x in df.collect())


def test_trailing_day_is_inclusive_without_upper_bound(r):
    out = periods.trailing_days(r, 1, dt.datetime(2024, 1, 7, 12, tzinfo=UTC))
    assert rows(out, "datetime") == [(t(6, 12),), (t(7, 18),)]


def test_generation_mix_counts_null_as_zero_and_clips_exports(r):
    out = series.generation_mix(r, 7, AS_OF)
    assert rows(out, "renewable_mw", "fossil_mw", "import_mw") == sorted(
        [(20, 60, 20), (100, 100, 0), (100, 100, 0), (30, 0, 0), (70, 40, 30), (10, 195, 0)]
    )


def test_night_rows_include_null_solar(r):
    assert rows(periods.zero_solar_rows(r, 7, AS_OF), "datetime") == [(t(5, 2),), (t(6, 2),)]


def test_trade_direction_zero_is_export_and_null_stays_null(r):
    out = {_aware(x["datetime"]): x["direction"] for x in series.trade_direction(r, 7, AS_OF).collect()}
    assert [out[k[1]] for k in ROWS] == ["import", "export", "export", "export", "import", None]


def test_share_and_solar_profiles(r):
    assert rows(profiles.renewable_share_by_hour(r, 7, AS_OF, TZ), "hour", "renewable_pct") == [
        (2, 50.0), (12, 50.0), (18, 25.0)
    ]
    got = rows(profiles.solar_vs_load(r, 7, AS_OF, TZ), "hour", "load_mw", "solar_mw", "coverage_pct")
    assert got == [(2, 90.0, 0.0, 0.0), (12, 160.0, 80.0, 50.0), (18, 0.0, 5.0, None)]


def test_load_by_day_type_friday_is_a_weekday(r):
    got = rows(profiles.load_by_day_type(r, 7, AS_OF, TZ), "hour", "day_type", "load_mw")
    assert got == [
        (2, "Weekday", 100.0), (2, "Weekend", 80.0), (12, "Weekday", 200.0),
        (12, "Weekend", 120.0), (18, "Weekend", 0.0),
    ]


def test_night_mix_rounds_half_away_from_zero(r):
    (m,) = profiles.night_mix(r, 7, AS_OF).collect()
    assert (m["gas_mw"], m["renewable_mw"], m["import_mw"], m["pumped_mw"]) == (30, 25, 10, 3)


def test_headlines(r):
    (share,) = headlines.period_renewable_share(r, 7, AS_OF).collect()
    assert share["renewable_pct"] == pytest.approx(40.0)
    (gap,) = headlines.weekend_load_gap(r, 7, AS_OF, TZ).collect()
    assert gap["has_weekend"] is True
    assert gap["gap_pct"] == pytest.approx(55.5556, abs=1e-4)
    assert rows(headlines.load_curve_pivot(r, 7, AS_OF, TZ), "hour", "weekday_mw", "weekend_mw") == [
        (2, 100.0, 80.0), (12, 200.0, 120.0), (18, None, 0.0)
    ]
    assert rows(headlines.cleanest_hour(r, 7, AS_OF, TZ), "hour", "renewable_pct") == [(2, 50.0)]
    assert rows(headlines.peak_demand(r, 7, AS_OF, TZ), "hour", "day_type", "load_mw") == [
        (12, "Weekday", 200.0)
    ]
    assert rows(headlines.peak_solar_coverage(r, 7, AS_OF, TZ), "hour", "coverage_pct") == [(12, 50.0)]


def test_latest_status_keeps_a_null_of_the_newest_row(r):
    (s,) = headlines.latest_status(r).collect()
    assert (_aware(s["updated_at"]), s["renewable_pct"], s["load_mw"], s["balance_mw"]) == (
        t(7, 18), 25.0, 0.0, None
    )
    assert [_aware(x["datetime"]) for x in sorted(headlines.latest_rows(r, 3).collect(), key=lambda x: x["rank"])] == [
        t(7, 18), t(6, 12), t(6, 2)
    ]


def test_cleanest_hours_skip_null_gas(r):
    got = rows(profiles.cleanest_hours(r, 5, TZ), "rank", "hour", "renewable_pct", "solar_mw", "gas_mw")
    assert got == [(1, 2, 50.0, 0.0, 60.0), (2, 12, 50.0, 80.0, 80.0), (3, 18, 25.0, 5.0, 195.0)]


def test_night_mix_long_keeps_four_labelled_rows(r):
    got = rows(headlines.night_mix_long(r, 7, AS_OF), "source", "mw")
    assert got == [("gas", 30.0), ("import", 10.0), ("pumped", 3.0), ("renewable", 25.0)]


def test_empty_period_gives_no_rows(r):
    late = dt.datetime(2030, 1, 1, tzinfo=UTC)
    assert headlines.cleanest_hour(r, 1, late, TZ).count() == 0
    assert headlines.period_renewable_share(r, 1, late).count() == 0
    assert profiles.night_mix(r, 1, late).count() == 0
