"""Spelling variants against all pairs of words compared by edit distance."""

import random

import pytest

from gridlens.llm.spelling import count_words, group_variants


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(counts, ratio=5):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and distance(v, w) == 1] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return out


@pytest.mark.parametrize("cell_words", [20_000, 4])
def test_equals_all_pairs(spark, cell_words):
    rng = random.Random(2)
    letters = "aeinrstÉéÿ"
    words = {"".join(rng.choices(letters, k=rng.randint(6, 8))) for _ in range(60)}
    for w in sorted(words):  # variants of variants, some with letters in another order
        for _ in range(3):
            at = rng.randrange(len(w))
            w = rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1 :], w[::-1]])
            words.add(w)
    words.add("x" * 300)
    words.add("x" * 301)
    counts = {w: 5 ** rng.randrange(6) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    got = group_variants(table, cell_words=cell_words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == expected(counts)


def test_words_of_whole_texts(spark):
    rows = [("Straße straßE, STRASSE_strasse×x",), (None,), ("",), ("abcdef1abcdef ÀBCDEF àbcdef abcde " * 2,)]
    got = {r["word"]: r["n"] for r in count_words(spark.createDataFrame(rows, "text string"), min_count=1).collect()}
    assert got == {"straße": 2, "strasse": 1, "strasse×x": 1, "abcdef": 4, "Àbcdef": 2, "àbcdef": 2}
    assert group_variants(count_words(spark.createDataFrame([], "text string"))).count() == 0
