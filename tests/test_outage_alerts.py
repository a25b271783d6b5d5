"""Outage alerts against a minute-by-minute replay. Zones and responses are made up for the tests."""

import datetime as dt
import random

import pytest

from gridlens.streaming.outage_alerts import read_alerts, start_outage_alerts
from payload_fixtures import LANDING, at, body, row, ts

ZONES = "zone STRING, active BOOLEAN, poll_minutes INT, added_at TIMESTAMP"
GOOD = body([ts(1)], {"Load": [1]})
MINUTE = dt.timedelta(minutes=1)


def replayed(zones, rows, as_of):
    """Ask at every half minute whether each zone is silent; all times of the input are whole minutes."""
    found = []
    for zone, active, poll, added in zones:
        allowed, alert, last, t = 2 * poll * MINUTE, None, added, added
        while active and t <= as_of:
            last_sign = max([added, *[r[2] for r in rows if r[1] == zone and r[3] <= t and r[4] == GOOD]])
            if t - last_sign > allowed:
                alert = alert or [zone, last + allowed, last, None]
            elif alert:
                found.append((*alert[:3], t))
                alert = None
            last, t = last_sign, t + MINUTE / 2
        found += [tuple(alert)] if alert else []
    return sorted(found, key=str)


@pytest.mark.parametrize("n_batches", [1, 4])
def test_equals_replay_whatever_the_batches(spark, scratch, n_batches):
    rng = random.Random(5)
    zones = [("a", True, 10, at(1)), ("b", True, 15, at(1)), ("never", True, 60, at(1, 2)), ("off", False, 10, at(1)), ("new", True, 600, at(1))]
    rows = []
    for i in range(50):
        fetched = at(1) + rng.randrange(600) * MINUTE
        late = rng.choice([0, 0, 1, 3, 70]) * MINUTE
        rows.append(row(i, rng.choice("ab") if i else "off", fetched, GOOD if rng.random() < 0.8 else "{", fetched + late))
    as_of = at(1, 11)
    rows = sorted([r for r in rows if r[3] <= as_of], key=lambda r: r[3])
    expected = replayed(zones, rows, as_of)
    assert sum(r[3] is None for r in expected) >= 2 and len(expected) > 8
    registry = spark.createDataFrame(zones, ZONES)
    land, tick = f"{scratch}/land", f"{scratch}/clock"
    spark.createDataFrame([], "at timestamp").write.parquet(tick)
    size = -(-len(rows) // n_batches)
    # The files of each run repeat the last listing of the one before; the clock moves in the last.
    for start in [*range(0, len(rows), size), None]:
        if start is None:
            spark.createDataFrame([(as_of,)], "at timestamp").write.mode("append").parquet(tick)
        else:
            spark.createDataFrame(rows[max(0, start - 1) : start + size], LANDING).write.mode("append").parquet(land)
        start_outage_alerts(
            spark.readStream.schema(LANDING).parquet(land), spark.readStream.schema("at timestamp").parquet(tick),
            registry, f"{scratch}/alerts", f"{scratch}/ck", available_now=True,
        ).awaitTermination()
    got = read_alerts(spark, f"{scratch}/alerts").selectExpr(
        "zone", "unix_seconds(raised_at)", "unix_seconds(silent_since)", "unix_seconds(cleared_at)"
    )
    seconds = lambda t: None if t is None else int(t.timestamp())
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(r[0], *map(seconds, r[1:])) for r in expected], key=str)
