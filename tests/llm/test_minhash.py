"""Near duplicates by MinHash against all pairs compared one by one."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm.minhash import join_groups, near_duplicates, signature
from test_similarity_join import expected, made_up_corpus


@pytest.mark.parametrize("block", [1_000_000, 1500])
def test_equals_all_pairs(spark, block):
    rows = made_up_corpus(9)
    rows += [(rows[20][0], rows[20][1]), (rows[21][0], "another text under an id used before")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_id", F.lit("x"))
    got = near_duplicates(docs.repartition(5), block=block).collect()
    assert sorted(tuple(r)[:3] for r in got) == [r[:3] for r in expected(rows)]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    for n in (5, 40, 3000):
        agree = []
        for _ in range(60):
            s = rng.integers(0, 2**63, n + n // 5, dtype=np.uint64) * np.uint64(2)
            a, b = np.unique(s[:n]), np.unique(s[n // 5 :])  # they share two thirds of their union
            agree.append((signature(a) == signature(b)).mean())
        assert abs(np.mean(agree) - 2 / 3) < 0.04


def test_sets_similar_to_each_other_but_not_to_the_hub():
    rng = random.Random(3)
    base = list(range(100))
    sets = [sorted(base[k : k + 60]) for k in (0, 3, 6, 9, 30, 33)] + [[rng.randrange(10**6) for _ in range(60)]]
    found = join_groups([np.array(s) for s in sets], np.arange(len(sets)), 80)
    assert len({*found[:4]}) == 1 and found[4] == found[5] and len({*found}) == 3


def test_rows_without_text_or_id_and_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (4, text), (None, "only here once"), (5, None), (6, " \n")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {
        (None, 26, 4, False), (4, 26, 4, True), (None, 1, None, True), (5, 0, 5, True), (6, 0, 6, True)
    }
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
