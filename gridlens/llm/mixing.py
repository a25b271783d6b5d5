"""Mix overlapping sources to target sizes.

Documents are summed up by the set of sources they belong to. A min-cost flow
then carries words from these patterns to the sources' targets, where every
further use of the same text costs more than the last. What a pattern gives is
taken from documents in a seeded order, cut at one document.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridlens.llm.storage import stored

#: Each pattern's documents are dealt to so many slots, of which only the one with the cut is sorted.
SLOTS = 1 << 16


def share_targets(
    sizes: Mapping[str | None, int], weights: Sequence[float], total: float, most: float
) -> dict[str | None, float]:
    """Share ``total`` by repeating ``weights`` over the sources by name, null last.

    No source gets more than ``most`` times its size; what is over goes to the
    others by their weights, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        open_ = [s for s in names if s not in full]
        left, sum_ = total - sum(full.values()), sum(weight[s] for s in open_)
        shares = {s: left * weight[s] / sum_ for s in open_}
        over = [s for s in open_ if shares[s] > most * sizes[s]]
        if not over:
            return {s: full.get(s, shares.get(s, 0.0)) for s in names}
        full |= {s: float(most * sizes[s]) for s in over}


def route(
    patterns: Mapping[str, tuple[int, Sequence[str | None]]], targets: Mapping[str | None, int], uses: int
) -> dict[str, int]:
    """Words each pattern gives so that targets are met as far as possible at the least cost.

    ``patterns`` has the size and the sources of each. The ``k``-th use of a
    text costs ``k - 1`` a word, so the cheapest flow is the largest one with
    each text used once, then enlarged use by use; earlier flow may change its
    source but is never taken back.
    """
    given = dict.fromkeys(patterns, 0)
    need = {s: int(t) for s, t in targets.items()}
    flow: dict[str | None, dict[str, int]] = {s: {} for s in need}
    for use in range(1, uses + 1):
        for start, (size, _) in patterns.items():
            while given[start] < use * size:
                # Breadth-first: to a source with need, or on through a pattern that can leave one.
                came: dict[tuple[bool, str | None], tuple[bool, str | None] | None] = {(True, start): None}
                queue, end = deque(came), None
                while queue and end is None:
                    node = queue.popleft()
                    is_pattern, name = node
                    if is_pattern:
                        ahead = [(False, s) for s in patterns[name][1] if s in need]
                    elif need[name] > 0:
                        end = node
                        break
                    else:
                        ahead = [(True, p) for p, words in flow[name].items() if words > 0]
                    for x in ahead:
                        if x not in came:
                            came[x] = node
                            queue.append(x)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()  # pattern, source, pattern, ..., source
                back = [flow[path[i][1]][path[i + 1][1]] for i in range(1, len(path) - 1, 2)]
                words = min([use * size - given[start], need[end[1]], *back])
                for i in range(0, len(path), 2):
                    pattern, source = path[i][1], path[i + 1][1]
                    flow[source][pattern] = flow[source].get(pattern, 0) + words
                    if i + 2 < len(path):
                        flow[source][path[i + 2][1]] -= words
                given[start] += words
                need[end[1]] -= words
    return given


def mix_sources(
    docs: DataFrame, targets: Mapping[str | None, float], uses: int = 2, seed: int = 0
) -> DataFrame:
    """Add ``taken``, the words the mix takes of each document, repeats counted.

    ``docs`` has ``doc_id``, ``size`` and ``sources`` (an array; null is a
    source as any other). No document is taken more than ``uses`` times, and a
    pattern of sources gives its part of the targets to within one document.
    The choice depends on ``seed`` and ``doc_id`` alone. Documents of size 0
    or without sources take no part. Only one row per pattern and source
    reaches the driver.
    """
    docs = docs.withColumn("_pattern", F.to_json(F.sort_array(F.array_distinct("sources")), {"ignoreNullFields": "false"}))
    docs = docs.withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
    docs = docs.withColumn("_slot", F.pmod("_order", F.lit(SLOTS)))
    rows = docs.where("size > 0 and size(sources) > 0").groupBy("_pattern").agg(
        F.sum("size").alias("size"), F.first("sources").alias("sources")
    ).orderBy("_pattern").collect()
    patterns = {r["_pattern"]: (r["size"], sorted(set(r["sources"]), key=str)) for r in rows}
    given = route(patterns, {s: round(t) for s, t in targets.items()}, uses)
    plan = [(p, words // patterns[p][0], words % patterns[p][0]) for p, words in given.items()]
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "_pattern string, _whole long, _part long")
    # The slot in which the part of a pattern's documents that is used once more ends.
    slots = docs.groupBy("_pattern", "_slot").agg(F.sum("size").alias("words")).withColumn(
        "upto", F.sum("words").over(Window.partitionBy("_pattern").orderBy("_slot"))
    )
    cut = slots.join(F.broadcast(plan), "_pattern").where("upto > _part").groupBy("_pattern").agg(
        F.min_by(F.struct(F.col("_slot").alias("at"), (F.col("_part") - F.col("upto") + F.col("words")).alias("left")), "_slot").alias("_cut")
    )
    plan = stored(plan.join(cut, "_pattern", "left"), "mix-plan")  # one row per pattern
    docs = docs.join(F.broadcast(plan), "_pattern", "left")
    at_cut = F.coalesce(F.col("_slot") == F.col("_cut.at"), F.lit(False))
    before = F.sum("size").over(Window.partitionBy("_pattern", "_slot").orderBy("_order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    ))
    sorted_ = docs.where(at_cut).withColumn(
        "_more", F.coalesce(before, F.lit(0)) + F.col("size") / 2 <= F.col("_cut.left")
    )
    others = docs.where(~at_cut).withColumn("_more", F.coalesce(F.col("_slot") < F.col("_cut.at"), F.lit(False)))
    taken = F.col("size") * (F.coalesce("_whole", F.lit(0)) + F.col("_more").cast("long"))
    return others.union(sorted_).withColumn("taken", taken).drop(
        "_pattern", "_order", "_slot", "_whole", "_part", "_cut", "_more"
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, uses: int = 2, seed: int = 0
) -> DataFrame:
    """Mix ``(doc_id, text, source)`` by weights per source; a document's size is its number of words.

    The sources share ``share`` times all words, each at most ``uses`` times
    its own. Returns ``doc_id``, ``size``, ``source_size``, ``target`` (both of
    the document's source) and ``taken``. A null text has size 0, a null
    source is one of its own, and an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "mix-sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_targets(sizes, weights, share * sum(sizes.values()), uses) if sizes else {}
    table = docs.sparkSession.createDataFrame(
        [(s, sizes[s], t) for s, t in targets.items()], "_source string, source_size long, target double"
    )
    mixed = mix_sources(sized.withColumn("sources", F.array("source")), targets, uses, seed)
    return mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
