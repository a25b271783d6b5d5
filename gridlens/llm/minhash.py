"""Near duplicates by one-permutation MinHash, confirmed on whole shingle sets.

1. One hash of every shingle fills all bins of a signature: a bin keeps the least
   hash that falls into it. Empty bins copy a filled one, each trying the bins in
   an order of its own (optimal densification), so any two signatures agree in a
   bin with the probability of the sets' Jaccard similarity.
2. Runs of bins are buckets. Each set of a bucket is tied to one hub only, so
   there are never more edges than bucket entries, however large the bucket.
3. A set is compared with the hub that it meets most often. This joins nearly all
   groups of near copies in one pass whose work grows with their size alone.
4. Where the edges tie together sets that this left apart, they are compared with
   one another in blocks: two sets may be similar though neither is to the hub.

A pair at the threshold shares no bucket with a probability of 5e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.storage import stored
from gridlens.llm.words import window_hashes

BANDS, ROWS = 40, 6
#: Sets left apart are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 250_000
#: Members of a hub that one task compares with it.
HUB_MEMBERS = 5_000

_BINS = BANDS * ROWS
#: For each bin, the order in which it tries all bins while it is empty.
_TRIES = np.argsort(np.random.default_rng(11).random((_BINS, _BINS)), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash per bin of a sorted, non-empty set of 64-bit hashes, without empty bins."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)
    filled, first = np.unique(bins, return_index=True)
    least = np.zeros(_BINS, np.uint64)
    least[filled] = shingles[first]
    if len(filled) == _BINS:
        return least
    full = np.zeros(_BINS, bool)
    full[filled] = True
    source = np.arange(_BINS)
    empty = np.flatnonzero(~full)
    for start in range(0, _BINS, 16):  # most find a filled bin within a few tries
        tries = _TRIES[empty, start : start + 16]
        hit = full[tries]
        found = hit.any(axis=1)
        source[empty[found]] = tries[found, hit[found].argmax(axis=1)]
        empty = empty[~found]
        if not len(empty):
            break
    return least[source]


def _bands(least: np.ndarray) -> np.ndarray:
    """One bucket key per band; equal only in the same band."""
    rows = least.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = (key ^ rows[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for _, hashes in window_hashes(batch.column("text").to_pylist(), width, lower=True, short_whole=True):
        yield np.unique(hashes)


def _set_id(s: np.ndarray) -> int | None:
    """A 63-bit id that equal sets share; an empty set has none."""
    return xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 if len(s) else None


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def _describe(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids, keys = [], [], []
            for s in _sets(batch, width):
                n.append(len(s))
                ids.append(_set_id(s))
                keys.append(_bands(signature(s)) if len(s) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()), _lists(keys)],
                names=["doc_id", "n_shingles", "set_id", "keys"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, keys array<long>")


def _whole_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, width))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()), _lists([s.view(np.int64) for s in sets])],
                names=["set_id", "shingles"],
            )

    return docs.mapInArrow(run, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def _stars(described: DataFrame) -> DataFrame:
    """``(set_id, hub, times)``: each set of a bucket with the bucket's smallest set id."""
    entries = described.select("set_id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other"))
    shared = shared.where("hub < other").select("key", "hub")
    edges = entries.join(shared, "key").where("set_id <> hub")
    return edges.groupBy("set_id", "hub").agg(F.count(F.lit(1)).alias("times"))


def _linked_to_hub(stars: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """``(set_id, hub)`` of the sets that are similar to the hub they meet most often."""
    best = stars.groupBy("set_id").agg(F.max(F.struct("times", "hub")).alias("best"))
    best = best.select("set_id", F.col("best.hub").alias("hub"))
    # A hub with many members is copied to several tasks, which share them out.
    parts = best.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / HUB_MEMBERS).cast("int").alias("parts"))
    hubs = parts.join(sets.select(F.col("set_id").alias("hub"), F.col("shingles").alias("other")), "hub")
    hubs = hubs.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    members = best.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
    pairs = members.join(sets, "set_id").join(hubs, ["hub", "part"])
    common = F.size(F.array_intersect("shingles", "other"))
    both = F.size("shingles") + F.size("other")
    return pairs.where(common * (100 + threshold) >= both * threshold).select("set_id", "hub")


def join_groups(sets: list[np.ndarray], groups: np.ndarray, threshold: int) -> np.ndarray:
    """Per set a group number, after joining the groups of all sets that are similar.

    Sets are taken by size, each with those that are as large or larger, up to the
    size at which no similarity is possible. Where all of these are in its own
    group there is nothing to find. Otherwise the lists of its elements give its
    overlap with each of them.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    group = np.unique(groups[order], return_inverse=True)[1]
    _, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    holders = np.repeat(np.arange(len(order)), size)[np.argsort(ids, kind="stable")]
    ends = np.cumsum(np.bincount(ids))
    own = np.split(ids, np.cumsum(size)[:-1])
    for i in range(len(order)):
        last = int(np.searchsorted(size, size[i] * 100 // threshold, "right"))
        if (group[i + 1 : last] == group[i]).all():
            continue
        end = ends[own[i]]
        n = end - np.where(own[i] > 0, ends[own[i] - 1], 0)
        at = np.arange(n.sum()) + np.repeat(end - np.cumsum(n), n)
        common = np.bincount(holders[at], minlength=len(order))[i + 1 : last]
        similar = common * (100 + threshold) >= threshold * (size[i] + size[i + 1 : last])
        joined = np.unique(group[i + 1 : last][similar])
        group[np.isin(group, joined)] = group[i]
    out = np.empty(len(order), np.int64)
    out[order] = group
    return out


def _links_across(apart: DataFrame, sets: DataFrame, threshold: int, block: int) -> DataFrame:
    """``(set_id, hub)`` that join groups of one family; every two of its blocks meet in a task."""
    members = apart.join(sets, "set_id")
    blocks = members.groupBy("family").agg(
        F.ceil(F.sum(F.size("shingles")) / block).cast("int").alias("blocks")
    )
    members = members.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.where("own <> other or blocks = 1").select(
        "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "set_id", "grp", "shingles",
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["set_id"].to_numpy()
        found = join_groups([np.asarray(s) for s in pdf["shingles"]], pdf["grp"].to_numpy(), threshold)
        _, first, back = np.unique(found, return_index=True, return_inverse=True)
        return pd.DataFrame({"set_id": ids, "hub": ids[first][back]})

    return members.groupBy("family", "i", "j").applyInPandas(run, "set_id long, hub long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: int = 80,
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents of which four fifths of the ``width``-word shingles agree.

    Two documents link when ``100 * intersection >= threshold * union``; A-Z
    compare as a-z. Returns per input row ``doc_id``, ``n_shingles`` (the size of
    its set), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether that is its own). ``threshold`` must not be
    below 80, for which the signature is laid out.

    A text of fewer words is one shingle. A null or blank text has an empty set
    and links with nothing. Rows that repeat an id are documents of their own.
    A row without an id keeps none: it is grouped, and kept only if its whole
    group has no id. Other columns are ignored; an empty table gives an empty result.
    """
    if threshold < 80:
        raise ValueError("threshold must be 80 or more")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(_describe(docs, width), "minhash-signatures")
    stars = stored(_stars(described.where("set_id is not null")), "minhash-stars")
    families = stored(connected_components(stars, "set_id", "hub"), "minhash-families")

    wanted = families.select(F.col("node").alias("set_id"))
    holders = described.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    # A row without an id is found by having none.
    texts = docs.join(holders.select("doc_id").distinct(), docs["doc_id"].eqNullSafe(holders["doc_id"]), "left_semi")
    sets = stored(_whole_sets(texts, width).join(wanted, "set_id", "left_semi"), "minhash-sets")

    links = stored(_linked_to_hub(stars, sets, threshold), "minhash-links")
    groups = stored(connected_components(links, "set_id", "hub"), "minhash-groups")
    placed = families.select(F.col("node").alias("set_id"), F.col("component").alias("family")).join(
        groups.select(F.col("node").alias("set_id"), F.col("component").alias("grp")), "set_id", "left"
    ).withColumn("grp", F.coalesce("grp", "set_id"))
    apart = placed.groupBy("family").agg(F.min("grp").alias("a"), F.max("grp").alias("b")).where("a < b")
    across = _links_across(placed.join(apart.select("family"), "family"), sets, threshold, block)

    joined = connected_components(links.union(across), "set_id", "hub")
    named = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    named = named.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "set_id")), "minhash-names")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("set_id", "component_id")
    found = described.drop("keys").join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
