"""A Merkle manifest of a table of documents, and checks of documents against it.

Every document is a leaf. The leaves of a language, in order of their ids, are
hashed in runs of eight to the nodes of the next level, until one is left; the
languages' roots are hashed likewise to the root of the table.

A level is never one row. Sixty-four neighbouring nodes are a block, which keeps
them as one string of hex digits, and the eight nodes above them as another. A
node is a substring of fixed width, its siblings are what stands before and after
it in its run, and the blocks' own tops are the nodes of the next, far smaller
table. So proofs are not stored: they are cut from the blocks when asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import stored

#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8
_BLOCK = RUN * RUN
_HEX = 64


@dataclass(frozen=True)
class Manifest:
    """``places``: ``doc_id, tree, position, leaf`` of every document. ``blocks``: per tree and
    block of leaves its nodes, the steps ``above`` it up to the root, ``subroot`` and ``root``."""

    places: DataFrame
    blocks: DataFrame


def document_hash() -> Column:
    """Hash of a document's fields: each ``-`` if null, else its length in bytes, ``:`` and itself."""
    parts = []
    for name in FIELDS:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _places(nodes: DataFrame) -> DataFrame:
    """Number the rows ``tree, key, node`` of each tree from 0 by key, then node; ``n`` counts them.

    Rows are sorted across tasks and numbered within each; what the tasks before
    hold is added up from one count per task and tree.
    """
    order = ["tree", "key", "node"]
    rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    tasks = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select(
        "tree", "task", (F.col("first") - F.coalesce(before, F.lit(0))).alias("offset"),
        F.sum("rows").over(tree).alias("n"),
    )
    return rows.join(tasks, ["tree", "task"]).select(
        "tree", "key", "node", "n", (F.col("row") - F.col("offset")).alias("position")
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Rows ``tree, n, position, node`` as blocks with their level, the level above and their top."""
    listed = F.array_sort(F.collect_list(F.struct("position", "node")))
    block = F.floor(F.col("position") / _BLOCK).alias("block")
    out = nodes.groupBy("tree", "n", block).agg(F.array_join(F.transform(listed, lambda x: x["node"]), "").alias("nodes"))
    runs = F.sequence(F.lit(0), F.floor((F.length("nodes") - 1) / (RUN * _HEX)).cast("int"))
    parents = F.transform(runs, lambda i: F.sha2(F.substring("nodes", i * RUN * _HEX + 1, RUN * _HEX), 256))
    out = out.withColumn("parents", F.when(F.col("n") > RUN, F.array_join(parents, "")))
    top = F.when(F.col("n") == 1, F.col("nodes")).otherwise(F.sha2(F.coalesce("parents", "nodes"), 256))
    return out.withColumn("top", top)


def _steps(position: Column) -> Column:
    """What stands before and after a node in its run, in its block's level and the one above."""
    run, place = F.floor(position % _BLOCK / RUN).cast("int"), (position % RUN).cast("int")

    def flanks(level: Column, own: Column) -> Column:
        return F.struct(
            F.substring(level, F.lit(1), own * _HEX).alias("before"),
            F.substring(level, (own + 1) * _HEX + 1, F.lit(RUN * _HEX)).alias("after"),
        )

    siblings = F.substring(F.col("nodes"), run * RUN * _HEX + 1, F.lit(RUN * _HEX))
    return F.array_compact(F.array(
        F.when(F.col("n") > 1, flanks(siblings, place)), F.when(F.col("n") > RUN, flanks(F.col("parents"), run))
    ))


def _grow(places: DataFrame) -> DataFrame:
    """The blocks of each tree's lowest level, with the steps above them and the tree's root."""
    rounds, nodes = [], places.select("tree", "n", "position", "node")
    while True:
        rounds.append(stored(_blocks(nodes), "manifest-blocks"))
        if (rounds[-1].agg(F.max("n")).first()[0] or 0) <= _BLOCK:
            break
        nodes = rounds[-1].select(
            "tree", F.ceil(F.col("n") / _BLOCK).alias("n"), F.col("block").alias("position"), F.col("top").alias("node")
        )
    known = rounds.pop().withColumn("above", F.array().cast("array<struct<before: string, after: string>>"))
    known = known.withColumnRenamed("top", "root")
    while rounds:
        upper = known.select(
            "tree", F.col("block").alias("upper"), F.struct("n", "nodes", "parents", "above").alias("u"), "root"
        )
        lower = rounds.pop().drop("top").withColumn("upper", F.floor(F.col("block") / _BLOCK))
        both = lower.join(upper, ["tree", "upper"])
        # The steps are read from the upper block's strings, under the names that _steps expects.
        steps = both.select("tree", "block", "root", "u.*").withColumn(
            "above", F.concat(_steps(F.col("block")), F.col("above"))
        ).select("tree", "block", "above", "root")
        known = lower.drop("upper").join(steps, ["tree", "block"])
    return known


def build_manifest(docs: DataFrame) -> Manifest:
    """Hash ``docs`` (the columns of ``FIELDS``; others are ignored) to a manifest.

    Any field may be null; documents without a language form a tree of their own,
    the first. Rows that repeat an id are leaves next to each other, by their
    hashes. A tree of one leaf has it as its root. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), document_hash().alias("node"))
    places = stored(_places(stored(leaves, "manifest-leaves")), "manifest-places")
    blocks = stored(_grow(places), "manifest-trees")

    trees = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node"))
    top = _places(trees)
    upper = _grow(top).withColumnRenamed("tree", "whole")
    place = top.select(F.col("key").alias("tree"), "position", F.floor(F.col("position") / _BLOCK).alias("block"))
    roots = place.join(upper, "block").select(
        "tree", F.concat(_steps(F.col("position")), F.col("above")).alias("last"), F.col("root").alias("whole")
    )
    blocks = blocks.join(roots, "tree").select(
        "tree", "block", "n", "nodes", "parents", F.concat("above", "last").alias("above"),
        F.col("root").alias("subroot"), F.col("whole").alias("root"),
    )
    places = places.select(F.col("key").alias("doc_id"), "tree", "position", F.col("node").alias("leaf"))
    return Manifest(places, stored(blocks, "manifest-proofs"))


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check ``docs`` against the manifest of the documents they should be.

    Returns per document ``doc_id``, its ``leaf``, ``subroot``, ``root`` and
    ``proof`` (its siblings from the leaf's run to the root's) as the manifest has
    them, ``folded_root`` (the root that follows from the given document and that
    proof) and ``verified`` (whether it is the manifest's).

    A document that is missing from ``docs`` has a null ``folded_root``, one that the
    manifest does not know has nulls in all but its id; neither is verified. Rows
    that repeat an id are matched with its leaves in the order of their hashes.
    """
    def copies(df: DataFrame, digest: str) -> DataFrame:
        key = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
        return df.withColumn("_key", key).withColumn(
            "_copy", F.row_number().over(Window.partitionBy("_key").orderBy(digest))
        )

    given = copies(docs.select("doc_id", document_hash().alias("found")), "found").withColumnRenamed("doc_id", "_id")
    both = copies(manifest.places, "leaf").join(given, ["_key", "_copy"], "full")
    both = both.withColumn("block", F.floor(F.col("position") / _BLOCK))
    rows = both.join(manifest.blocks, ["tree", "block"], "left").select(
        F.coalesce("doc_id", "_id").alias("doc_id"), "leaf", "subroot", "root", "found",
        F.concat(_steps(F.col("position")), F.col("above")).alias("steps"),
    )
    fold = F.aggregate("steps", F.col("found"), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
    proof = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return rows.select(
        "doc_id", "leaf", "subroot", "root", proof.alias("proof"), fold.alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
