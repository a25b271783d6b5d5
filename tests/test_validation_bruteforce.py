"""Payload validation equals a plain-Python classifier of the same rules."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from gridlens.operators.payloads import validate_payloads
from gridlens.schema import RESERVED_NAMES, column_name


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def _is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def classify(body: str):
    """(reason, n_timestamps) by the rules, checked in order."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    us, pt = doc.get("unix_seconds"), doc.get("production_types")
    readable = isinstance(us, list) and all(x is None or _is_int(x) for x in us)
    n = len(us) if readable else None
    if (
        not readable
        or not isinstance(pt, list)
        or any(not isinstance(s, dict) for s in pt)
        or any(not isinstance(s.get("data"), list) for s in pt)
    ):
        return "missing_field", n
    if any(x is None for x in us):
        return "null_timestamp", n
    if any(not isinstance(s.get("name"), str) for s in pt):
        return "missing_name", n
    if any(column_name(s["name"]) in RESERVED_NAMES for s in pt):
        return "reserved_name", n
    if any(not (v is None or _is_number(v)) for s in pt for v in s["data"]):
        return "non_numeric", n
    if any(len(s["data"]) != len(us) for s in pt):
        return "length_mismatch", n
    return None, n


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_bruteforce(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), name)
    path = os.path.join(folder, "grid_payloads.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {name} payloads")
    table = pq.read_table(path, columns=["payload_id", "body"]).to_pylist()
    want = {r["payload_id"]: classify(r["body"]) for r in table}
    got = {
        r["payload_id"]: (r["reason"], r["n_timestamps"])
        for r in validate_payloads(spark.read.parquet(path)).collect()
    }
    assert got == want
