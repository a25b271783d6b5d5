"""Batch and streaming loads equal a plain-Python replay of the landed payloads."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from gridlens.plans import jobs
from gridlens.schema import column_name
from test_validation_bruteforce import classify

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _us(t):
    if t is None:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def replay(folder: str, order: tuple[str, ...]):
    """The table after applying every valid payload, newest by ``order`` per key."""
    stored = pq.read_table(os.path.join(folder, "grid_readings.parquet")).to_pylist()
    landed = pq.read_table(os.path.join(folder, "grid_payloads.parquet")).to_pylist()
    columns = [c for c in stored[0] if c not in ("zone", "datetime")] if stored else []
    best: dict[tuple, tuple] = {}
    seen: set = set()
    for p in sorted(landed, key=lambda r: r["payload_id"]):
        if p["payload_id"] in seen or classify(p["body"])[0] is not None:
            continue
        seen.add(p["payload_id"])
        doc = json.loads(p["body"])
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
            rank = tuple(
                {"landed_at": _us(p["landed_at"]), "fetched_at": _us(p["fetched_at"]),
                 "payload_id": p["payload_id"], "pos": pos}[o] for o in order
            )
            key = (p["zone"], t * 1_000_000)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, values)
    rows = [
        (r["zone"], _us(r["datetime"]), *[r.get(c) for c in columns])
        for r in stored
        if (r["zone"], _us(r["datetime"])) not in best
    ]
    rows += [(z, t, *[v.get(c) for c in columns]) for (z, t), (_, v) in best.items()]
    return ["zone", "datetime", *columns], rows


def spark_rows(df):
    return [(r[0], _us(r[1]), *r[2:]) for r in df.collect()]


def norm(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


def test_batch_load_equals_replay(spark, folder):
    cols, want = replay(folder, ("fetched_at", "payload_id", "pos"))
    got = jobs.ingest_payloads(spark, folder)
    assert got.columns == cols
    assert norm(spark_rows(got)) == norm(want)


def test_stream_load_equals_replay_in_landing_order(spark, folder):
    cols, want = replay(folder, ("landed_at", "fetched_at", "payload_id", "pos"))
    got = jobs.stream_ingest_payloads(spark, folder)
    assert got.columns == cols
    assert norm(spark_rows(got)) == norm(want)
