"""Local time follows the zone's clock, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlens.operators import periods, series

EPOCHS = {
    1704497400: ("2024-01-06 00:30:00", 0, 6, "Weekend"),  # Fri 23:30 UTC is Saturday in Rome
    1711845900: ("2024-03-31 01:45:00", 1, 7, "Weekend"),
    1711846800: ("2024-03-31 03:00:00", 3, 7, "Weekend"),  # local 02:00 does not exist
    1729989000: ("2024-10-27 02:30:00", 2, 7, "Weekend"),
    1729992600: ("2024-10-27 02:30:00", 2, 7, "Weekend"),  # the second 02:30
}


@pytest.mark.parametrize("session_tz", ["UTC", "Europe/Rome", "America/New_York"])
def test_local_time_is_session_independent(spark, session_tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([(e,) for e in EPOCHS], "e LONG").selectExpr(
            "'z' AS zone", "timestamp_seconds(e) AS datetime", "e"
        )
        out = series.local_time_rows(df).join(df, ["zone", "datetime"]).collect()
        assert len(out) == len(EPOCHS)
        for row in out:
            want = EPOCHS[row["e"]]
            assert (str(row["local_time"]), row["hour"], row["weekday"], row["day_type"]) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_band_edges(spark):
    # Winter: Rome is UTC+1, so these UTC instants are local 09:45, 10:00, 16:45 and 17:00.
    utc = [dt.datetime(2024, 1, 10, h, m, tzinfo=dt.timezone.utc) for h, m in
           [(8, 45), (9, 0), (15, 45), (16, 0)]]
    df = spark.createDataFrame([("z", u) for u in utc], "zone STRING, datetime TIMESTAMP")
    kept = sorted(r["datetime"].replace(tzinfo=dt.timezone.utc) for r in periods.hour_band(df).collect())
    assert kept == utc[1:3]


def test_day_is_86400_seconds_across_a_clock_change(spark):
    as_of = dt.datetime(2024, 3, 31, 12, tzinfo=dt.timezone.utc)
    edge = as_of - dt.timedelta(seconds=86_400)
    df = spark.createDataFrame(
        [("z", edge), ("z", edge - dt.timedelta(seconds=1)), ("z", None)],
        "zone STRING, datetime TIMESTAMP",
    )
    got = [r["datetime"].replace(tzinfo=dt.timezone.utc) for r in periods.trailing_days(df, 1, as_of).collect()]
    assert got == [edge]
