"""Payload and load reports equal plain-Python computations over the same tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridlens.plans import jobs
from gridlens.schema import column_name
from test_load_bruteforce import _us, replay
from test_validation_bruteforce import classify


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


@pytest.fixture(scope="module")
def landed(folder):
    rows = pq.read_table(os.path.join(folder, "grid_payloads.parquet")).to_pylist()
    for r in rows:
        r["reason"], r["n"] = classify(r["body"])
    return rows


@pytest.fixture(scope="module")
def stored(folder):
    return pq.read_table(os.path.join(folder, "grid_readings.parquet")).to_pylist()


def distinct(rows):
    out = {}
    for r in rows:
        out.setdefault(r["payload_id"], r)
    return list(out.values())


def test_rejections_by_reason(spark, folder, landed):
    want = defaultdict(list)
    for r in distinct(landed):
        if r["reason"]:
            want[(r["zone"], r["reason"])].append(_us(r["fetched_at"]))
    got = {
        (r["zone"], r["reason"]): (r["n_payloads"], _us(r["first_fetched_at"]), _us(r["last_fetched_at"]))
        for r in jobs.rejections_by_reason(spark, folder).collect()
    }
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_payload_quality_summary(spark, folder, landed):
    per_zone = defaultdict(list)
    for r in landed:
        per_zone[r["zone"]].append(r)
    want = {}
    for zone, rows in per_zone.items():
        files = distinct(rows)
        delays = [(_us(r["landed_at"]) - _us(r["fetched_at"])) / 60e6 for r in files]
        want[zone] = (
            len(files), len(rows) - len(files), sum(r["reason"] is None for r in files),
            sum(r["reason"] is not None for r in files), sum(d > jobs.LATE_MINUTES for d in delays),
        )
        want[zone] += (max(delays),)
    got = {
        r["zone"]: (r["n_files"], r["n_repeats"], r["n_valid"], r["n_rejected"], r["n_late"],
                    r["max_delay_minutes"])
        for r in jobs.payload_quality_summary(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    for z in want:
        assert got[z][:5] == want[z][:5]
        assert got[z][5] == pytest.approx(want[z][5], rel=1e-9)


def test_feed_lag_percentiles_pick_a_payload_near_the_nearest_rank(spark, folder, landed):
    lags = defaultdict(list)
    for r in distinct(landed):
        if r["reason"] is None and r["n"]:
            newest = max(json.loads(r["body"])["unix_seconds"])
            lags[r["zone"]].append((_us(r["fetched_at"]) / 1e6 - newest) / 60.0)
    got = {r["zone"]: r for r in jobs.feed_lag_percentiles(spark, folder).collect()}
    assert got.keys() == lags.keys()
    for zone, values in lags.items():
        values.sort()
        n = len(values)
        assert got[zone]["n_payloads"] == n
        for q, col in ((0.5, "p50_minutes"), (0.95, "p95_minutes")):
            exact = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            window = values[max(0, exact - 1 - slack): exact + slack]
            assert any(abs(got[zone][col] - v) < 1e-9 for v in window)


def test_newest_revisions_and_load_summary(spark, folder, stored):
    cols, table = replay(folder, ("fetched_at", "payload_id", "pos"))
    revisions = jobs.newest_revisions(spark, folder)
    assert revisions.columns[:4] == ["zone", "datetime", "payload_id", "fetched_at"]
    assert revisions.columns[4:] == cols[2:]
    keys = {(r["zone"], _us(r["datetime"])) for r in revisions.collect()}
    stored_keys = {(r["zone"], _us(r["datetime"])) for r in stored if r["datetime"] is not None}
    totals = defaultdict(int)
    for row in table:
        totals[row[0]] += 1
    want = {}
    for zone in totals:
        written = sum(1 for k in keys if k[0] == zone)
        replaced = sum(1 for k in keys if k[0] == zone and k in stored_keys)
        want[zone] = (written, replaced, written - replaced, totals[zone])
    got = {
        r["zone"]: (r["rows_written"], r["rows_replaced"], r["rows_added"], r["rows_total"])
        for r in jobs.load_summary(spark, folder).collect()
    }
    assert got == want


def test_evolve_schema_lists_new_columns_in_order_of_first_appearance(spark, folder, landed, stored):
    have = list(stored[0].keys())
    firsts = {}
    for r in distinct(landed):
        if r["reason"] is None:
            for i, s in enumerate(json.loads(r["body"])["production_types"]):
                key = (_us(r["fetched_at"]), r["payload_id"], i)
                c = column_name(s["name"])
                if c not in firsts or key < firsts[c]:
                    firsts[c] = key
    new = sorted((k for c, k in firsts.items() if c not in have))
    names = [c for k in new for c, kk in firsts.items() if kk == k]
    got = sorted(jobs.evolve_schema(spark, folder).collect(), key=lambda r: r["position"])
    assert [(r["column_name"], r["column_type"], r["position"]) for r in got] == [
        (c, "DOUBLE", len(have) + i + 1) for i, c in enumerate(names)
    ]


def test_stream_quarantine_and_status(spark, folder, landed):
    rejected = {r["payload_id"]: r for r in distinct(landed) if r["reason"]}
    got = {r["payload_id"]: r for r in jobs.stream_quarantine(spark, folder).collect()}
    assert got.keys() == rejected.keys()
    assert all(got[k]["reason"] == rejected[k]["reason"] and got[k]["body"] == rejected[k]["body"]
               for k in got)
    cols, table = replay(folder, ("landed_at", "fetched_at", "payload_id", "pos"))
    i_share, i_load, i_bal = (cols.index(c) for c in
                              ("renewable_share_of_generation", "load", "cross_border_electricity_trading"))
    newest = {}
    for row in table:
        if row[1] is not None and (row[0] not in newest or row[1] > newest[row[0]][0]):
            newest[row[0]] = (row[1],)
    status = {r["zone"]: r for r in jobs.stream_latest_status(spark, folder).collect()}
    assert status.keys() == newest.keys()
    for zone, (t,) in newest.items():
        candidates = [(r[i_share], r[i_load], r[i_bal]) for r in table if r[0] == zone and r[1] == t]
        s = status[zone]
        assert _us(s["updated_at"]) == t
        assert (s["renewable_pct"], s["load_mw"], s["balance_mw"]) in candidates


def test_decode_payload_rows(spark, folder, landed, stored):
    columns = [c for c in stored[0] if c not in ("zone", "datetime")]
    want = {}
    for r in distinct(landed):
        if r["reason"] is not None:
            continue
        doc = json.loads(r["body"])
        series = {}
        for s in doc["production_types"]:
            series[column_name(s["name"])] = s["data"]
        for c in series:
            if c not in columns:
                columns.append(c)
        for pos, t in enumerate(doc["unix_seconds"]):
            values = {}
            for c, data in series.items():
                v = data[pos]
                values[c] = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
            want[(r["payload_id"], pos)] = (t * 1_000_000, values)
    got = jobs.decode_payload_rows(spark, folder)
    assert got.columns[:7] == ["payload_id", "zone", "fetched_at", "landed_at", "pos", "datetime", "local_time"]
    assert got.columns[7:] == columns
    rows = got.collect()
    assert len(rows) == len(want)
    for row in rows:
        t, values = want[(row["payload_id"], row["pos"])]
        assert _us(row["datetime"]) == t
        assert all(row[c] == values.get(c) for c in columns)
