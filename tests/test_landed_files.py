"""Landed JSON files are read one document each, zero-byte files included."""

from __future__ import annotations

import os

from gridlens.operators.payloads import validate_payloads
from gridlens.sources.landed_files import read_landed_files, response_path
from payload_fixtures import at, body, ts


def land(root, zone, epoch, text):
    folder = os.path.join(root, f"zone={zone}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{epoch}.json"), "w", encoding="utf-8") as f:
        f.write(text)


def test_reads_every_file_whole(spark, scratch):
    # made-up responses: a two-line document, an empty file and a numeric-looking zone code
    doc = body([ts(1), ts(1, 1)], {"Solar": [1, 2]}).replace(',"production_types"', ',\n"production_types"')
    land(scratch, "a-01", 1704067200, doc)
    land(scratch, "a-01", 1704070800, "")
    land(scratch, "01", 1704074400, body([ts(1)], {"Load": [3]}))
    rows = {(r["zone"], r["fetched_at"].isoformat()): r for r in read_landed_files(spark, scratch).collect()}
    assert len(rows) == 3
    assert rows[("a-01", "2024-01-01T00:00:00")]["body"] == doc
    assert rows[("a-01", "2024-01-01T01:00:00")]["body"] == ""
    assert ("01", "2024-01-01T02:00:00") in rows
    assert all(r["landed_at"] is not None for r in rows.values())
    reasons = sorted((r["reason"] or "") for r in validate_payloads(read_landed_files(spark, scratch)).collect())
    assert reasons == ["", "", "bad_json"]


ODD_ZONES = ["a b", "x/y", "..", "zone=1", "100%", "%41", "é\n\"'", "01", ""]


def test_odd_zone_codes_come_back_exactly(spark, scratch):
    # made-up zone codes; every second file is empty
    for i, zone in enumerate(ODD_ZONES):
        path = os.path.join(scratch, response_path(zone, -i, at(1, i), at(2, i).replace(microsecond=i)))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("{}" * (i % 2))
    os.makedirs(os.path.join(scratch, "zone=a b"), exist_ok=True)
    open(os.path.join(scratch, "zone=a b", "1704067200.json"), "w").close()
    rows = read_landed_files(spark, scratch).collect()
    got = {(r["payload_id"], r["zone"], r["fetched_at"].hour - rows[0]["fetched_at"].hour, r["landed_at"].microsecond, r["body"])
           for r in rows if r["payload_id"] <= 0 and r["payload_id"] > -100}
    first = rows[0]["fetched_at"].hour
    assert {(i, z, (h + first) % 24, us, b) for i, z, h, us, b in got} == {
        (-i, zone, i, i, "{}" * (i % 2)) for i, zone in enumerate(ODD_ZONES)
    }
    assert [r["zone"] for r in rows if not -100 < r["payload_id"] <= 0] == ["a b"]
    assert read_landed_files(spark, f"{scratch}/none").count() == 0
