"""Group spelling variants: words one letter apart, led by the far more frequent one.

One inserted, deleted or replaced letter changes a word's letter counts by two in
all at most. So words are points whose coordinates count their letters, neighbours
are found in a K-d tree over these points, and only what lies within that distance
is compared letter by letter. Trees hold words of one length; a word searches those
of its own length, one less and one more.

The upper levels of the trees are laid out beforehand, by letters that about half
of the words have. They cut the words of a length into cells, each searched in a
task of its own, and a word is sent to those cells only that it can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import ceil, log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored
from gridlens.llm.words import encode

#: Cells are cut until they hold about this many words.
CELL_WORDS = 20_000
_DIMS = 32
_REACH = 2
_LEAF = 32
_RUN = "[a-zÀ-ÿ]{%d,}"


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: runs of Latin letters in whole texts, A-Z as a-z, and how often each occurs.

    Runs of fewer than ``min_chars`` letters and words found fewer than
    ``min_count`` times are left out. Null and empty texts have no words.
    """
    run_of_letters = re.compile(_RUN % min_chars)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(run_of_letters.findall(encode(text).lower().decode("utf-8", "surrogatepass")))
                if len(seen) > 200_000:
                    yield rows()
                    seen.clear()
        yield rows()

    found = docs.select(text_col).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs per word; some rare letters share a coordinate."""
    out = np.zeros((len(words), _DIMS), np.int16)
    if words:
        codes = np.array([ord(c) % _DIMS for w in words for c in w], np.int64)
        np.add.at(out, (np.repeat(np.arange(len(words)), [len(w) for w in words]), codes), 1)
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1) if words else np.empty((0, 0), np.uint32)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by one edit; rows of ``a`` are as long as those of ``b`` or differ by one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def tree_pairs(points: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a point within the reach, from a K-d tree over ``points``.

    A query goes on into a box only if the distance to it is within reach. Boxes
    are cut at the middle of their widest letter until they are small, or all
    their points are alike.
    """
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        inside, asking = todo.pop()
        box = points[inside]
        low, high = box.min(axis=0), box.max(axis=0)
        q = queries[asking]
        far = (np.maximum(low - q, 0) + np.maximum(q - high, 0)).sum(axis=1)
        asking = asking[far <= _REACH]
        if not len(asking):
            continue
        if len(inside) > _LEAF and (high > low).any():
            letter = int(box.var(axis=0).argmax())
            cut = min(np.median(box[:, letter]), high[letter] - 1)
            left = box[:, letter] <= cut
            todo += [(inside[left], asking), (inside[~left], asking)]
            continue
        for start in range(0, len(asking), 2048):
            some = asking[start : start + 2048]
            for at in range(0, len(inside), 256):
                part = inside[at : at + 256]
                near = np.abs(queries[some][:, None, :] - points[part][None]).sum(axis=2) <= _REACH
                i, j = np.nonzero(near)
                yield some[i], part[j]


def near_in_cell(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
    """Per asking word the number of members one edit away, and the most frequent of them.

    ``members`` are of one length; of equally frequent ones, the first in code-point order counts.
    """
    members = members.sort_values(["n", "word"], ascending=[False, True])
    words, points = members["word"].tolist(), letter_counts(members["word"].tolist())
    codes, out = _codes(words), []
    for _, same in asking.groupby(asking["word"].str.len()):
        own = same["word"].tolist()
        own_codes = _codes(own)
        count, best = np.zeros(len(own), np.int64), np.full(len(own), len(words))
        for q, p in tree_pairs(points, letter_counts(own)):
            step = max(1, (1 << 22) // codes.shape[1])
            for at in range(0, len(q), step):
                i, j = q[at : at + step], p[at : at + step]
                near = one_edit_apart(own_codes[i], codes[j])
                np.add.at(count, i[near], 1)
                np.minimum.at(best, i[near], j[near])
        hit = count > 0
        found = members.iloc[best[hit]]
        out.append(pd.DataFrame({
            "word": np.array(own, object)[hit], "near": count[hit],
            "form": found["word"].to_numpy(), "form_n": found["n"].to_numpy(),
        }))
    return pd.concat(out)


def _layout(words: DataFrame, cell_words: int) -> list[int]:
    """Letters by which the words of a length are cut into cells; none while they are few."""
    most = words.groupBy(F.length("word")).count().agg(F.max("count")).first()[0] or 0
    depth = max(0, ceil(log2(most / cell_words))) if most else 0
    if not depth:
        return []
    letters = F.explode(F.array_distinct(F.transform(F.split("word", ""), lambda c: F.ascii(c) % _DIMS)))
    total = words.count()
    spread = sorted((abs(2 * r["count"] - total), r["d"]) for r in words.select(letters.alias("d")).groupBy("d").count().collect())
    return [d for _, d in spread[:depth]]


def _reached(counts: np.ndarray) -> Iterator[int]:
    """Cells within reach of a word with these counts of the layout's letters, its own first."""
    own = int(sum(1 << i for i, c in enumerate(counts) if c))
    yield own
    # To lose a letter costs its count, to gain one costs one.
    cost = [max(int(c), 1) for c in counts]
    for i, c in enumerate(cost):
        if c <= _REACH:
            yield own ^ (1 << i)
    for i, j in combinations(range(len(cost)), 2):
        if cost[i] + cost[j] <= _REACH:
            yield own ^ (1 << i) ^ (1 << j)


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, n_near, form, form_n`` for the ``word``s that others are one edit away from."""
    letters = _layout(words, cell_words)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            at = letter_counts(pdf["word"].tolist())[:, letters]
            rows = [
                (len(w) + step, cell, w, n, place == 0 and step == 0)
                for w, n, counts in zip(pdf["word"], pdf["n"], at, strict=True)
                for place, cell in enumerate(_reached(counts))
                for step in (-1, 0, 1)
            ]
            yield pd.DataFrame(rows, columns=["length", "cell", "word", "n", "member"])

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        members = pdf[pdf["member"]]
        if members.empty:
            return pd.DataFrame(columns=["word", "near", "form", "form_n"])
        return near_in_cell(members, pdf)

    sent = words.select("word", "n").mapInPandas(send, "length int, cell int, word string, n long, member boolean")
    found = sent.groupBy("length", "cell").applyInPandas(search, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), F.col("form")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def group_variants(words: DataFrame, ratio: int = 5, cell_words: int = CELL_WORDS) -> DataFrame:
    """Lead every word to its usual spelling.

    ``words`` has distinct ``word``s and their frequency ``n``, as from
    :func:`count_words`. Returns ``word``, ``form`` (the most frequent word one edit
    away, if it is at least ``ratio`` times as frequent), ``root`` (where the forms
    lead in the end, or the word itself), ``n``, ``n_near`` (words one edit away) and
    ``form_n``. Rows with a null word or frequency are left out, other columns
    ignored; of words that repeat, frequencies are added up. An empty table gives an empty one.
    """
    words = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words, "spelling-words")
    near = near_words(words, cell_words)
    led = F.col("form_n") >= F.col("n") * ratio
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(led, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("form_n")).alias("form_n"),
    ), "spelling-forms")

    # Frequencies grow by the ratio at each step, which bounds the steps; each pass doubles them.
    least, most = found.agg(F.min("n"), F.max("n")).first()
    steps = log(max(most, 1) / max(least, 1), ratio) if most else 0
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(steps, 1))) + 1 if steps >= 1 else 0):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
