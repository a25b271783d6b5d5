"""Loads that are interrupted, come late or out of order, or carry odd payloads (made up for the tests)."""

import datetime as dt
import glob
import os

import pytest

from gridlens.functions.time import resolve_as_of
from gridlens.operators.headlines import latest_status
from gridlens.operators.payloads import validate_payloads
from gridlens.plans.history import energy_by_month, reconcile_backfills
from payload_fixtures import LANDING, at, body, row, ts

READINGS = "zone STRING, datetime TIMESTAMP, load DOUBLE"


def values(table):
    return sorted((r["datetime"].day, r["load"]) for r in table.collect())


def landed(spark, *rows):
    return spark.createDataFrame(list(rows), LANDING)


def test_invalid_json_and_types(spark):
    good = body([ts(1)], {"Load": [1]})
    bodies = {
        good: None,
        " " + good + "\n": None,
        good.replace("[1]", "[NaN]"): None,
        good.replace('"', "'"): "bad_json",
        good + " x": "bad_json",
        good + good: "bad_json",
        good + "}": "bad_json",
        good.replace('"Load"', "5"): "missing_name",
        good.replace("[1]", '["NaN"]'): "non_numeric",
        good.replace("[1]", '[ "Infinity" ]'): "non_numeric",
        # Fields that the feed may add, at every level, with names and values of any kind.
        good.replace('"deprecated"', '"meta": {"name": 5, "data": ["NaN"]}, "name": ["x"], "tags": ["a", "NaN"], "deprecated"'): None,
        good.replace('"name"', '"unit": {"name": 1, "data": "x"}, "tags": ["NaN"], "name"'): None,
        good.replace('"name"', '"unit": {"name": 1}, "tags": ["NaN"], "name"').replace("[1]", '[NaN]'): None,
        good.replace('"name"', '"unit": {"name": 1}, "name"').replace('"Load"', "[1]"): "missing_name",
        good.replace('"name"', '"unit": {"name": 1}, "name"').replace("[1]", '["-INF"]'): "non_numeric",
    }
    rows = [row(i, "a", at(2), text) for i, text in enumerate(bodies)]
    got = {r["payload_id"]: r["reason"] for r in validate_payloads(landed(spark, *rows)).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_one_reading_ahead_of_time_does_not_move_the_clock(spark):
    rows = [(z, at(9, 6), 1.0) for z in "abc"] + [("a", at(1).replace(year=2030), 1.0)]
    clock = resolve_as_of(spark, spark.createDataFrame(rows, READINGS), None)
    assert clock == dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)


def test_backfills_fill_only_hours_without_finer_readings(spark):
    stored = spark.createDataFrame([("a", at(1, 5), 5.0), ("a", None, 1.0)], READINGS)
    quarter = [ts(1, 3) + 900 * k for k in range(4)]
    responses = landed(
        spark,
        row(1, "a", at(2), body(quarter, {"Load": [10, 20, 30, None]})),
        row(2, "a", at(3), body([ts(1, h) for h in (3, 4, 5)], {"Load": [1, 2, 3], "Solar": [1, 1, 1]})),
        row(3, "a", at(4), body([ts(1, 5)], {"Load": [9]})),  # a single instant is no backfill
    )
    hours = reconcile_backfills(stored, responses)
    got = {r["hour_start"].hour: (r["minutes"], r["n_readings"], r["load"], r["solar"]) for r in hours.collect()}
    offset = min(got) - 3  # the session's clock
    assert {h - offset: v for h, v in got.items()} == {3: (15, 4, 20.0, None), 4: (60, 1, 2.0, 1.0), 5: (60, 1, 3.0, 1.0)}
    full = hours.selectExpr("*", "-load AS cross_border_electricity_trading")
    month = energy_by_month(full).first()
    assert (month["n_hours"], month["load_mwh"], month["export_mwh"], month["renewable_mwh"]) == (3, 25.0, 25.0, 2.0)
    assert month["month"] == dt.date(2024, 1, 1) and month["renewable_pct"] == 100.0
