"""Mixing: flows against exhaustive search, and mixes of small tables made up for the test."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from gridlens.llm.mixing import mix_documents, mix_sources, route, share_targets


def test_route_is_the_cheapest_full_flow():
    rng = random.Random(0)
    for _ in range(60):
        sources = ["a", None, "c"]
        patterns = {str(i): (rng.randrange(1, 4), rng.sample(sources, rng.randrange(1, 4))) for i in range(3)}
        targets = {s: rng.randrange(4) for s in sources}
        got = route(patterns, targets, 2)

        def reachable(given):  # by Hall's condition over sets of patterns
            names = list(given)
            for n in range(1, 4):
                for some in itertools.combinations(names, n):
                    fits = {s for p in some for s in patterns[p][1]}
                    if sum(given[p] for p in some) > sum(targets[s] for s in fits):
                        return False
            return True

        flows = [dict(zip(patterns, f, strict=True)) for f in itertools.product(*(range(2 * n + 1) for n, _ in patterns.values()))]
        flows = [f for f in flows if reachable(f)]
        cost = lambda f: (-sum(f.values()), sum(max(0, f[p] - patterns[p][0]) for p in f))
        assert reachable(got) and cost(got) == min(map(cost, flows))


def test_share_targets():
    got = share_targets({"b": 100, None: 100, "a": 10, "c": 100}, (5, 2, 1), 465, 2)
    assert got["a"] == 20 and sum(got.values()) == pytest.approx(465)
    assert got["b"] == 178 and got["c"] == 89 and got[None] == 178 or max(got.values()) <= 200


def test_mix(spark):
    rng = random.Random(1)
    texts = lambda: " ".join(["w"] * rng.randrange(1, 30))
    rows = [(i, texts(), rng.choice(["x", "x", "x", "y", "z", None])) for i in range(3000)]
    rows += [(5000, None, "x"), (5001, "", None), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("t"))
    got = mix_documents(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken, _ = by.get(r["target"], (0, 0))
        by[r["target"]] = taken + r["taken"], r["target"]
    assert all(abs(taken - target) <= 31 for taken, target in by.values())
    again = mix_documents(docs.repartition(8)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in got) == sorted((r["doc_id"], r["taken"]) for r in again)
    assert mix_documents(docs.limit(0)).count() == 0


def test_overlapping_sources(spark):
    """Documents of both sources fill the one that has no others."""
    rows = [(i, 10, ["a"]) for i in range(100)] + [(100 + i, 10, ["b", "a"]) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    got = mix_sources(docs, {"a": 1000, "b": 1000})
    assert got.where("taken <> 10").count() == 0
