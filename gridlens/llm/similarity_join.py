"""Documents linked by the Jaccard similarity of their word n-grams.

Exact for every pair, without forming the pairs of a group of copies:

1. Documents with equal n-gram sets become one class.
2. A class can have a partner only if most of its n-grams occur elsewhere. A
   hashed sample of each set (51 to 102 n-grams are judged, all of a small
   set) shows which ones might; the others are done. A set stays when a
   quarter of its sample is shared, where a partner shares four fifths: a link
   is overlooked with probability under 1e-9, as in a clash of hashes.
3. Of the rest, n-grams are ordered from rare to frequent. Linked sets share
   one of their first ``n - ceil(t * n) + 1``, so sets that share none of
   those, directly or through others, never meet.
4. Each such family is joined within tasks by :func:`link_family`; a large
   one is cut into blocks and every pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.storage import stored
from gridlens.llm.words import window_hashes

#: Tasks of the last step hold two blocks of about this many n-grams.
BLOCK_SHINGLES = 250_000
_SAMPLE = 64


def _sample_shift(n: np.ndarray) -> np.ndarray:
    """How many leading zero bits a sampled hash of a set of ``n`` has."""
    return np.floor(np.log2(np.maximum(n, _SAMPLE) / _SAMPLE)).astype(np.uint64)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    s = np.sort(hashes)
    return s[np.concatenate([[True], s[1:] != s[:-1]])] if len(s) else s


def _set_id(s: np.ndarray) -> int:
    """A 63-bit id that equal sets share."""
    mixed = (s ^ (s >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return int((mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64) >> np.uint64(1))


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for _, h in window_hashes(batch.column("text").to_pylist(), width, lower=True, short_whole=True):
        yield _distinct(h)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _describe(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """Per document the size and id of its set, and the sample of its n-grams.

    ``judged`` are sampled at the rate of the largest possible partner, so the
    partner's own sample holds them too; ``others`` complete the sample.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids, judged, others = [], [], [], []
            for s in _sets(batch, width):
                n.append(len(s))
                ids.append(_set_id(s) if len(s) else None)
                own, far = _sample_shift(np.array([len(s), len(s) * 100 / threshold]))
                taken = s[: np.searchsorted(s, np.uint64((1 << (64 - int(own))) - 1), "right")]
                cut = np.searchsorted(taken, np.uint64((1 << (64 - int(far))) - 1), "right")
                judged.append(taken[:cut])
                others.append(taken[cut:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()),
                 _lists(judged), _lists(others)],
                names=["doc_id", "n_shingles", "set_id", "judged", "others"],
            )

    schema = "doc_id long, n_shingles long, set_id long, judged array<long>, others array<long>"
    return docs.mapInArrow(run, schema)


def _may_link(classes: DataFrame, described: DataFrame) -> DataFrame:
    """``doc_id`` of the classes of which at least a quarter of the sample occurs elsewhere."""
    own = described.join(classes.select("doc_id", "set_id"), ["doc_id", "set_id"], "left_semi")
    own = own.dropDuplicates(["doc_id", "set_id"])
    seen = own.select("set_id", F.explode(F.concat("judged", "others")).alias("s"))
    shared = seen.groupBy("s").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
    shared = shared.where("a <> b").select("s")
    judged = own.select("doc_id", "set_id", F.size("judged").alias("n"), F.explode("judged").alias("s"))
    hits = judged.join(shared, "s", "left_semi").groupBy("doc_id", "set_id", "n").count()
    return hits.where("4 * count >= n").select("doc_id").distinct()


def _families(sets: DataFrame, threshold: int) -> DataFrame:
    """``(node, component)``: sets that share an n-gram of their rare prefixes, or reach each other so."""
    grams = sets.select("set_id", "n", F.explode("grams").alias("s"))
    common = grams.groupBy("s").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = grams.join(common, "s").groupBy("set_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "s"))).alias("shared")
    )
    # The n-grams found nowhere else come first in the order and match nothing.
    left = F.col("n") - F.ceil(F.col("n") * threshold / 100) + 1 - (F.col("n") - F.size("shared"))
    prefix = ranked.where(left > 0).select(
        "set_id", F.explode(F.slice("shared", F.lit(1), left.cast("int"))).alias("g")
    ).select("set_id", F.col("g.s").alias("s"))
    prefix = stored(prefix, "shingle-prefixes")
    first = prefix.groupBy("s").agg(F.min("set_id").alias("first"))
    return connected_components(prefix.join(first, "s"), "set_id", "first")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one after the other."""
    n = ends - starts
    keep = n > 0
    starts, n = starts[keep], n[keep]
    if not len(n):
        return np.empty(0, np.int64)
    steps = np.ones(n.sum(), np.int64)
    steps[0] = starts[0]
    steps[np.cumsum(n)[:-1]] = starts[1:] - (starts[:-1] + n[:-1] - 1)
    return np.cumsum(steps)


def link_family(
    sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link the sets of one family: per set a group number and its number of linked documents.

    Sets take positions by size, and the index lists of their elements hold
    positions in that order, so a lookup skips the parts of a list whose sets
    are too small or too large. The overlaps of a set with all others are
    derived from those of a similar set answered before: only the lists of the
    elements in which the two differ are read. With two values in ``side``
    only pairs across them count.
    """
    m = len(sets)
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    sets, size, copies_at, side_at = [sets[i] for i in order], size[order], copies[order], side[order]
    flat, at = np.concatenate(sets), np.repeat(np.arange(m), size)
    by = np.argsort(flat, kind="stable")  # positions stay in order within a list
    names, ids = np.unique(flat, return_inverse=True)
    postings = at[by]
    start = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=len(names)))])
    keys = np.repeat(np.arange(len(names)), np.diff(start)) * m + postings
    own = np.split(ids, np.cumsum(size)[:-1])
    across = len(np.unique(side_at)) > 1

    def counted(elements: np.ndarray, lo: int, hi: int) -> np.ndarray:
        a, b = np.searchsorted(keys, elements * m + lo), np.searchsorted(keys, elements * m + hi)
        return np.bincount(postings[_ranges(a, b)] - lo, minlength=hi - lo)

    group = np.arange(m)

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links = np.zeros(m, np.int64)
    pivot, base, p_lo, p_hi = np.empty(0, np.int64), np.empty(0, np.int64), 0, 0
    for i in np.lexsort((np.arange(m), np.array([s[0] for s in own]))):  # similar sets in a row
        mine, n = own[i], int(size[i])
        lo = int(np.searchsorted(size, -(-n * threshold // 100)))
        hi = int(np.searchsorted(size, n * 100 // threshold, "right"))
        added = removed = None
        if p_lo <= lo and hi <= p_hi:
            added = np.setdiff1d(mine, pivot, assume_unique=True)
            removed = np.setdiff1d(pivot, mine, assume_unique=True)
        if added is not None and len(added) + len(removed) < n:
            overlap = base[lo - p_lo : hi - p_lo] + counted(added, lo, hi) - counted(removed, lo, hi)
        else:  # a new set to derive from, with room for the windows of similar sizes
            pivot = mine
            p_lo = int(np.searchsorted(size, int(n * threshold / 115)))
            p_hi = int(np.searchsorted(size, n * 115 // threshold + 1, "right"))
            base = counted(mine, p_lo, p_hi)
            overlap = base[lo - p_lo : hi - p_lo]
        linked = overlap * (100 + threshold) >= threshold * (n + size[lo:hi])
        linked[i - lo] = False
        if across:
            linked &= side_at[lo:hi] != side_at[i]
        found = np.flatnonzero(linked) + lo
        links[i] = copies_at[found].sum()
        for j in found[group[found] != group[i]]:
            a, b = top(int(j)), top(int(i))
            group[max(a, b)] = min(a, b)
    out = np.empty(m, np.int64), np.empty(m, np.int64)
    for i in range(m):
        out[0][order[i]] = order[top(i)]
        out[1][order[i]] = links[i]
    return out


def _linked(sets: DataFrame, families: DataFrame, threshold: int, block: int) -> DataFrame:
    """``(set_id, head, links)`` rows: links to join by, and numbers of linked documents to add up."""
    narrow = sets.select(F.col("set_id").alias("node"), "n").join(families, "node")
    blocks = narrow.groupBy("component").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    placed = families.join(blocks, "component").select(
        F.col("node").alias("set_id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own"),
    )
    tasks = sets.join(placed, "set_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tasks = tasks.select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "own", "set_id", "copies", "grams",
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        grams = [np.asarray(g) for g in pdf["grams"]]
        ids = pdf["set_id"].to_numpy()
        if pdf["i"].iat[0] != pdf["j"].iat[0] and pdf["own"].nunique() < 2:
            return pd.DataFrame({"set_id": ids, "head": ids, "links": 0})
        head, links = link_family(grams, pdf["copies"].to_numpy(), pdf["own"].to_numpy(), threshold)
        return pd.DataFrame({"set_id": ids, "head": ids[head], "links": links})

    return tasks.groupBy("component", "i", "j").applyInPandas(run, "set_id long, head long, links long")


def ngram_jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: int = 80,
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Two documents link when ``100 * intersection >= threshold * union``; A-Z
    compare as a-z. Returns per input row ``doc_id``, ``n_shingles`` (the size
    of its set), ``component_id`` (the smallest id that links lead to, its own
    included) and ``n_links`` (documents it links with).

    A text of fewer words is one shingle. A null or blank text has an empty
    set and links with nothing. Rows that repeat an id are documents of their
    own. Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(_describe(docs, width, threshold), "shingle-sets")
    classes = described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")
    )
    classes = stored(classes, "shingle-classes")
    near = stored(_may_link(classes, described), "shingle-candidates")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, width))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                names=["set_id", "n", "grams"],
            )

    sets = docs.join(near, "doc_id", "left_semi").mapInArrow(full, "set_id long, n long, grams array<long>")
    sets = sets.dropDuplicates(["set_id"]).join(classes.select("set_id", "copies"), "set_id")
    sets = stored(sets, "shingle-full-sets")
    families = stored(_families(sets, threshold), "shingle-families")
    linked = stored(_linked(sets, families, threshold, block), "shingle-links")
    groups = connected_components(linked, "set_id", "head").withColumnRenamed("node", "set_id")
    links = linked.groupBy("set_id").agg(F.sum("links").alias("links"))
    named = (
        classes.join(groups, "set_id", "left").join(links, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select(
        "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return described.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
