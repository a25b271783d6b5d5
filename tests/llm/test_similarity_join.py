"""The n-gram Jaccard join against all pairs compared one by one."""

import random

import pytest
from pyspark.sql import functions as F

from gridlens.llm.similarity_join import ngram_jaccard_join


def shingles(text, width=5):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    links = [[] for _ in sets]
    for a in range(len(sets)):
        for b in range(len(sets)):
            x, y = sets[a][1], sets[b][1]
            if a != b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                links[a].append(b)
    out = []
    for a, (i, s) in enumerate(sets):
        seen, todo = {a}, [a]
        while todo:
            for b in links[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        out.append((i, len(s), min(sets[b][0] for b in seen), len(links[a])))
    return sorted(out)


def made_up_corpus(seed):
    """Texts invented for the test: copies, near copies, chains of edits, shared passages."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(400))
    base = [[word() for _ in range(n)] for n in (3, 30, 60, 150, 150, 700)]
    passage = [word() for _ in range(80)]
    texts = [None, "", " \n\t", "one", "One", "one two", "É x", "é x", "a b"]
    for words in base:
        for _ in range(12):
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words = [*words]
                words[rng.randrange(len(words))] = word()
            texts.append(rng.choice([" ", "\n"]).join(words).title())
            texts.append(" ".join(passage + words[:20]))
    rng.shuffle(texts)
    return [(7 * k, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1_000_000, 1500])
def test_equals_all_pairs(spark, block):
    rows = made_up_corpus(5)
    rows += [(rows[20][0], rows[20][1]), (rows[21][0], "another text under an id used before")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_id", F.lit("x"))
    got = ngram_jaccard_join(docs.repartition(5), block=block).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_empty_table(spark):
    out = ngram_jaccard_join(spark.createDataFrame([], "doc_id long, text string"))
    assert out.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert out.count() == 0
