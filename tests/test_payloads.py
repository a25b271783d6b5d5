"""Validation rules, wide decoding and revision choice on hand-built payloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlens.operators import payloads as P
from gridlens.schema import column_name
from payload_fixtures import LANDING, at, body, row, ts

T2 = [ts(1, 0), ts(1, 1)]

CASES = {
    # made-up bodies, one per rule, in rule order
    "ok": body(T2, {"Solar": [1, None], "Load": [10, 11]}),
    "ok_nan": body(T2, raw='{"unix_seconds":[%d,%d],"production_types":[{"name":"Solar","data":[NaN,2]}]}' % tuple(T2)),
    "ok_empty": body([], {}),
    "ok_no_series": body(T2, {}),
    "bad_json_empty": "",
    "bad_json_truncated": body(T2, {"Solar": [1, 2]})[:-7],
    "bad_json_array": "[1, 2]",
    "bad_json_null": "null",
    "bad_json_string": '"text"',
    "wrong_types": '{"unix_seconds": "x", "production_types": 5}',
    "missing_unix": '{"production_types": []}',
    "missing_types": '{"unix_seconds": [1, 2]}',
    "missing_data": '{"unix_seconds": [1], "production_types": [{"name": "Solar"}]}',
    "data_not_array": '{"unix_seconds": [1], "production_types": [{"name": "Solar", "data": 5}]}',
    "null_timestamp": '{"unix_seconds": [1, null], "production_types": [{"name": "S", "data": [1, 2]}]}',
    "missing_name": '{"unix_seconds": [1], "production_types": [{"data": [1]}]}',
    "reserved_name": body([1], {"Datetime": [1]}),
    "reserved_empty": body([1], {"--": [1]}),
    "non_numeric": body([1, 2], {"Solar": [1, "n/a"]}),
    "length_mismatch": body([1, 2], {"Solar": [1]}),
}
EXPECTED = {
    "ok": None, "ok_nan": None, "ok_empty": None, "ok_no_series": None,
    "bad_json_empty": "bad_json", "bad_json_truncated": "bad_json", "bad_json_array": "bad_json",
    "bad_json_null": "bad_json", "bad_json_string": "bad_json", "wrong_types": "missing_field",
    "missing_unix": "missing_field", "missing_types": "missing_field",
    "missing_data": "missing_field", "data_not_array": "missing_field",
    "null_timestamp": "null_timestamp", "missing_name": "missing_name",
    "reserved_name": "reserved_name", "reserved_empty": "reserved_name",
    "non_numeric": "non_numeric", "length_mismatch": "length_mismatch",
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [row(i, "z", at(2), text) for i, text in enumerate(CASES.values())]
    return spark.createDataFrame(rows + rows[:2], LANDING)  # two files listed twice


def test_each_rule_is_named_in_order(raw):
    got = {r["payload_id"]: r["reason"] for r in P.validate_payloads(raw).collect()}
    names = list(CASES)
    assert len(got) == len(CASES)
    for pid, reason in got.items():
        assert reason == EXPECTED[names[pid]], names[pid]


def test_n_timestamps_null_when_unreadable(raw):
    got = {r["payload_id"]: r["n_timestamps"] for r in P.validate_payloads(raw).collect()}
    names = list(CASES)
    assert got[names.index("ok")] == 2
    assert got[names.index("bad_json_empty")] is None
    assert got[names.index("missing_unix")] is None


def test_column_names():
    assert column_name("Hydro Run-of-River") == "hydro_run_of_river"
    assert column_name("Fossil brown coal / lignite") == "fossil_brown_coal_lignite"
    assert column_name('Others "misc." `tie`') == "others_misc_tie"
    assert column_name("--") == ""


def test_decode_aligns_by_position_and_last_series_wins(spark):
    text = body(
        [ts(3, 0), ts(3, 1), ts(3, 1)],
        [("Solar", [1, 2, 3]), ("Wind onshore", [None, 5, 6]), ("SOLAR", [7, 8, 9]),
         ('Odd "name". `x`', [0, 0, 1])],
    )
    nan = '{"unix_seconds":[%d],"production_types":[{"name":"Load","data":[NaN]}]}' % ts(4)
    raw = spark.createDataFrame(
        [row(1, "z", at(5), text), row(2, "z", at(5), nan), row(3, "z", at(5), body(T2, {})),
         row(4, "z", at(5), body([], {}))], LANDING
    )
    c = P.classify_payloads(raw)
    cols = P.discover_columns(c)
    assert cols == ["solar", "wind_onshore", "odd_name_x", "load"]
    out = {(r["payload_id"], r["pos"]): r for r in P.decode_rows(c, cols).collect()}
    assert sorted(out) == [(1, 0), (1, 1), (1, 2), (2, 0), (3, 0), (3, 1)]
    assert [out[(1, i)]["solar"] for i in range(3)] == [7.0, 8.0, 9.0]
    assert out[(1, 0)]["wind_onshore"] is None and out[(1, 2)]["odd_name_x"] == 1.0
    assert out[(2, 0)]["load"] is None
    assert all(out[(3, i)][c] is None for i in range(2) for c in cols)


def test_newest_revision_is_taken_whole(spark):
    old = body([ts(6)], {"Solar": [1], "Load": [10]})
    new = body([ts(6)], {"Load": [20]})
    raw = spark.createDataFrame(
        [row(1, "z", at(6, 2), old), row(2, "z", at(6, 3), new), row(3, "Z", at(6, 1), old)], LANDING
    )
    c = P.classify_payloads(raw)
    cols = P.discover_columns(c)
    rev = {r["zone"]: r for r in P.newest_revisions(P.decode_rows(c, cols), cols).collect()}
    assert rev["z"]["payload_id"] == 2 and rev["z"]["solar"] is None and rev["z"]["load"] == 20
    assert rev["Z"]["solar"] == 1.0


def test_round_trip_readings_to_payloads_and_back(spark):
    """Readings packed into one payload per zone and day decode back to themselves."""
    readings = spark.createDataFrame(
        [("a", at(1, h), float(h), None if h % 3 else 1.5) for h in range(24)]
        + [("b", at(2, h), -float(h), 2.0) for h in range(5)],
        "zone STRING, datetime TIMESTAMP, solar DOUBLE, load DOUBLE",
    )
    day = F.date_format(F.col("datetime"), "yyyy-MM-dd")
    packed = readings.groupBy("zone", day.alias("day")).agg(
        F.sort_array(F.collect_list(F.struct(F.unix_seconds("datetime").alias("t"), "solar", "load"))).alias("p")
    ).select(
        F.xxhash64("zone", "day").alias("payload_id"), "zone",
        F.lit(at(9)).alias("fetched_at"), F.lit(at(9)).alias("landed_at"),
        F.to_json(F.struct(
            F.col("p.t").alias("unix_seconds"),
            F.array(
                F.struct(F.lit("Solar").alias("name"), F.col("p.solar").alias("data")),
                F.struct(F.lit("Load").alias("name"), F.col("p.load").alias("data")),
            ).alias("production_types"),
        ), {"ignoreNullFields": "false"}).alias("body"),
    )
    c = P.classify_payloads(packed)
    assert c.where("NOT valid").count() == 0
    back = P.decode_rows(c, ["solar", "load"]).select("zone", "datetime", "solar", "load")
    assert sorted(back.collect()) == sorted(readings.collect())


def test_quality_and_lag_reports(spark, raw):
    c = P.classify_payloads(raw)
    q = P.payload_quality_summary(c, 60).collect()[0]
    assert q["n_files"] == len(CASES) and q["n_repeats"] == 2
    assert q["n_valid"] == 4 and q["n_rejected"] == len(CASES) - 4
    rej = {r["reason"]: r["n_payloads"] for r in P.rejections_by_reason(P.validate_payloads(raw)).collect()}
    assert rej["bad_json"] == 5 and rej["missing_field"] == 5
    lag = P.feed_lag_percentiles(c).collect()[0]
    assert lag["n_payloads"] == 3  # valid with a non-empty time axis, each file once


def test_parse_and_epoch_to_local(spark):
    raw = spark.createDataFrame([row(1, "z", at(2), body([1704497400], {"Solar": [1.5]}))], LANDING)
    (p,) = P.parse_payloads(raw).collect()
    assert p["unix_seconds"] == [1704497400] and p["production_types"][0]["name"] == "Solar"
    local = P.epoch_to_local(spark.createDataFrame([(1704497400,)], "e LONG"), "e").collect()[0]
    assert str(local["local_time"]) == "2024-01-06 00:30:00"
