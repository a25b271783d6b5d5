"""Published versions against replays of loads, energy against a plain integration, unusual values."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from compare import diff
from gridlens.plans import history, jobs
from payload_fixtures import LANDING, at, body, row, ts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)


def test_versions_by_hand(spark):
    stored = spark.createDataFrame(
        [("a", at(1), 1.0), ("a", at(1), 2.0), ("a", None, 3.0), ("b", at(1), 4.0)], "zone STRING, datetime TIMESTAMP, load DOUBLE"
    )
    polls = [
        row(1, "a", at(2), body([ts(1)], {"Load": [2]})),
        row(2, "a", at(3), body([ts(1)], {"Load": [2]})),  # changes nothing
        row(3, "a", at(4), body([ts(1)], {"Solar": [5]})),
        row(5, "a", at(5), body([ts(1), ts(1)], {"Load": [7, 8]})),
        row(4, "a", at(5), body([ts(1)], {"Load": [9]})),
        row(6, "a", at(6), "no document"),
    ]
    got = history.published_versions(stored, spark.createDataFrame(polls, LANDING)).collect()
    day = lambda t: t and t.day
    assert sorted(((r["zone"], day(r["datetime"]), day(r["valid_from"]), day(r["valid_to"]), r["load"], r["solar"]) for r in got), key=str) == sorted([
        ("a", 1, None, 2, 1.0, None), ("a", 1, None, 2, 2.0, None), ("a", None, None, None, 3.0, None), ("b", 1, None, None, 4.0, None),
        ("a", 1, 2, 4, 2.0, None), ("a", 1, 4, 5, None, 5.0), ("a", 1, 5, None, 8.0, None),
    ], key=str)


def test_energy_equals_reference_sql(spark, folder):
    assert diff(history.energy_by_hour(spark, folder), folder, history.HOURLY_ENERGY_SQL) is None


@pytest.mark.parametrize("hold", [20, 60, 2000])
def test_energy_equals_a_plain_integration_by_minutes(spark, hold):
    rng = random.Random(hold)
    rows = [("a", at(1 + m // 1440, m // 60 % 24).replace(minute=m % 60), rng.choice([None, float("nan"), 1.0, 2.0, -3.0]), 1.0 if m % 7 else None)
            for m in rng.sample(range(4 * 1440), 150)]
    rows += [(z, t, 5.0, None) for z, t, _, _ in rows[:20]] + [("a", None, 1.0, 1.0)]
    values = defaultdict(list)
    for _, t, load, solar in rows:
        for name, v in (("load", load), ("solar", solar)):
            if t and v is not None and v == v:
                values[name, (t.day - 1) * 1440 + t.hour * 60 + t.minute].append(v)
    want = defaultdict(lambda: [0, 0.0])
    for name in ("load", "solar"):
        times = sorted(m for s, m in values if s == name)
        for m, after in zip(times, [*times[1:], 10**9]):
            for minute in range(m, min(after, m + hold)):
                cell = want[name, minute // 60]
                cell[0] += 1
                cell[1] += sum(values[name, m]) / len(values[name, m]) / 60
    readings = spark.createDataFrame(rows, "zone STRING, datetime TIMESTAMP, load DOUBLE, solar DOUBLE")
    got = history.hourly_energy(readings, hold).selectExpr("series", "(unix_seconds(hour_start) - %d) div 3600 AS h" % ts(1), "covered_minutes", "energy_mwh")
    got = {(r[0], r[1]): (r[2], r[3]) for r in got.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(tuple(v)) for k, v in want.items())
