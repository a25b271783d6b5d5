"""Remove lines that repeat an earlier line up to a few edits.

Equal lines meet by their hash. Longer ones may also differ, the more the longer
they are. They are cut into one segment more than the edits allowed, so of two
similar lines one holds a segment of the other in full, moved by no more places
than there are segments before it, or after it where it is counted from the end.
A line is indexed under the least hash of any short substring of each segment, and
of every place to which that may have moved: mostly the same one. Lines that
share a hash are compared by edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.edit_distance import encode, within_edits
from gridlens.llm.storage import stored

#: Edits allowed from a length on: a word may change in a long line.
EDITS_BY_LENGTH = ((40, 2), (80, 4), (120, 6), (200, 10))

#: Segments grow with the lines up to this many characters.
_LONGEST_SEGMENT = 48
#: Lines are indexed this many at a time.
_LINES_AT_ONCE = 2000
_FACTOR = 0x9E3779B97F4A7C15


def _bands(edits: int | None, min_chars: int) -> list[tuple[int, int | None, int]]:
    """First length, length after the last (None for no end) and allowed edits of each band."""
    steps = EDITS_BY_LENGTH if edits is None else ((edits + 1, edits),)
    ends = [*[start for start, _ in steps[1:]], None]
    return [
        (max(min_chars, start), end, allowed)
        for (start, allowed), end in zip(steps, ends, strict=True) if end is None or end > min_chars
    ]


def _narrow_bands(bands: list[tuple[int, int | None, int]]) -> Iterator[tuple[int, int | None, int]]:
    """The bands, cut where lines have become long enough for longer segments."""
    for start, end, allowed in bands:
        while start < _LONGEST_SEGMENT * (allowed + 1) and (end is None or start * 3 // 2 < end) and start > 1:
            yield start, start * 3 // 2, allowed
            start = start * 3 // 2
        yield start, end, allowed


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive rows."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return values if done == width else np.minimum(values[: done - width], values[width - done :])


def _powers(base: int, n: int) -> np.ndarray:
    return np.array([pow(base, i, 2**64) for i in range(n)], np.uint64)[:, None]


def _keys(lines: list[str], bands: list[tuple[int, int | None, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Line numbers, and the keys under which these lines meet similar ones."""
    codes = np.frombuffer(encode("".join(lines)), np.uint32)
    length = np.array([len(line) for line in lines])
    first = np.cumsum(length) - length
    for start, end, edits in bands:
        # A line also looks for those of a band below that it exceeds by no more than their edits.
        rows = np.flatnonzero((length >= start) & (True if end is None else length < end + edits))
        size = start // (edits + 1)
        width = min(size, max(12, min(20, 3 * size // 4)))
        for i in range(edits + 1 if len(rows) else 0):
            # Segments of the second half are counted from the line's end.
            reach = min(i, edits - i)
            at = first[rows] - reach + (i * size if 2 * i <= edits else length[rows] + (i - edits - 1) * size)
            n = size + 2 * reach
            sums = np.zeros((n + 1, len(rows)), np.uint64)
            np.cumsum((codes[at + np.arange(n)[:, None]] + np.uint64(1)) * _powers(_FACTOR, n), axis=0, out=sums[1:])
            hashes = (sums[width:] - sums[:-width]) * _powers(pow(_FACTOR, -1, 2**64), n - width + 1)
            least = _least(hashes ^ (hashes >> np.uint64(32)), size - width + 1)
            new = np.ones(least.shape, bool)
            new[1:] = least[1:] != least[:-1]
            place, row = np.nonzero(new)
            yield rows[row], (least[place, row] + np.uint64(start * (edits + 1) + i)) * np.uint64(_FACTOR)


def _index(bands: list[tuple[int, int | None, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn ``(line_id, line)`` into the line's ``(line_id, key)`` rows."""
    narrow = list(_narrow_bands(bands))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _LINES_AT_ONCE):
                part = batch.slice(at, _LINES_AT_ONCE)
                ids = part.column("line_id").to_numpy()
                rows, keys = (np.concatenate(c) for c in zip(*_keys(part.column("line").to_pylist(), narrow), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(keys.view(np.int64))], ["line_id", "key"])

    return run


def _similar(pairs: DataFrame, bands: list[tuple[int, int | None, int]]) -> DataFrame:
    """``line_id`` of the pairs whose ``line`` is near enough to the ``other`` one."""
    starts, edits = np.array([b[0] for b in bands]), np.array([b[2] for b in bands])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, others = batch.column("line").to_pylist(), batch.column("other").to_pylist()
            shorter = np.array([min(len(a), len(b)) for a, b in zip(lines, others, strict=True)], np.int64)
            near = within_edits(lines, others, edits[np.searchsorted(starts, shorter, side="right") - 1])
            yield pa.RecordBatch.from_arrays([batch.column("line_id").filter(pa.array(near))], ["line_id"])

    return pairs.select("line_id", "line", "other").mapInArrow(run, "line_id long")


def _meetings(lines: DataFrame, bands: list[tuple[int, int | None, int]]) -> DataFrame:
    """``(line_id, groups)``: for each line that shares keys with others, the groups of lines that do."""
    long_enough = lines.where(F.length("line") >= bands[0][0]).select("line_id", "line")
    keyed = long_enough.mapInArrow(_index(bands), "line_id long, key long")
    same_key = Window.partitionBy("key")
    a, b = F.min("line_id").over(same_key), F.max("line_id").over(same_key)
    # Keys shared by the same lines make one group.
    members = F.sum(F.shiftright(F.xxhash64("line_id"), 32)).over(same_key)
    met = keyed.select("line_id", a.alias("a"), b.alias("b"), members.alias("members"))
    met = met.where("a <> b").select("line_id", F.xxhash64("a", "b", "members").alias("group"))
    return met.groupBy("line_id").agg(F.collect_set("group").alias("groups"))


def _later_lines(met: DataFrame, texts: DataFrame, bands: list[tuple[int, int | None, int]]) -> DataFrame:
    """``line_id`` of the lines that are similar to one that occurs earlier.

    Most are similar to the one before them in one of their groups. Only the
    others are compared with all earlier ones, in one group for each pair.
    """
    most = max(b[2] for b in bands)
    near = met.withColumn("group", F.explode("groups"))
    order = Window.partitionBy("group").orderBy("first")
    tried = near.select("line_id", "length", F.lag("line_id").over(order).alias("other_id"), F.lag("length").over(order).alias("other_length"))
    tried = tried.where(F.abs(F.col("length") - F.col("other_length")) <= most).select("line_id", "other_id").distinct()
    others = texts.select(F.col("line_id").alias("other_id"), F.col("line").alias("other"))
    found = stored(_similar(tried.join(texts, "line_id").join(others, "other_id"), bands).distinct(), "line-copies")

    def with_earlier(rows: DataFrame, how: str, *more: Column) -> DataFrame:
        x, y = rows.join(found, "line_id", "left_anti").alias("x"), rows.alias("y")
        meet = (F.col("x.group") == F.col("y.group")) & (F.col("x.first") > F.col("y.first"))
        return x.join(y, reduce(and_, more, meet & (F.abs(F.col("x.length") - F.col("y.length")) <= most)), how)

    left = near.join(with_earlier(near, "left_semi").select("group").distinct(), "group", "left_semi")
    left = stored(left.join(texts, "line_id"), "line-rest")
    once = F.array_min(F.array_intersect("x.groups", "y.groups")) == F.col("x.group")
    pairs = with_earlier(left, "inner", once).select("x.line_id", "x.line", F.col("y.line").alias("other"))
    return found.union(_similar(pairs, bands)).distinct()


def repeated_lines(docs: DataFrame, edits: int | None = None, min_chars: int = 40) -> DataFrame:
    """``(doc_id, version, line_no)`` of every line to remove; see :func:`dedup_lines`."""
    bands = _bands(edits, min_chars)
    lines = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")
    ).where(F.col("line").rlike(r"\S"))
    lines = lines.withColumn("line_id", F.xxhash64("line", F.length("line")))
    places = stored(lines.select("doc_id", "version", "line_no", "line_id", F.length("line").alias("length")), "line-places")
    place = F.struct("doc_id", "version", "line_no")
    firsts = stored(places.groupBy("line_id").agg(F.min(place).alias("first"), F.min("length").alias("length")), "line-firsts")
    met = stored(_meetings(lines, bands).join(firsts, "line_id"), "line-meetings")

    # The text of a line that meets others is read where the line first occurs.
    spots = met.groupBy("first.doc_id", "first.version").agg(
        F.collect_list(F.struct("first.line_no", "line_id")).alias("spots")
    )
    texts = docs.withColumn("version", F.xxhash64("text")).join(spots, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
    texts = texts.select(F.split("text", "\n", -1).alias("lines"), F.explode("spots").alias("s")).select(
        "s.line_id", F.get("lines", F.col("s.line_no")).alias("line")
    )
    texts = stored(texts, "line-texts")
    alone = firsts.join(_later_lines(met, texts, bands), "line_id", "left_anti").select(F.col("first.*"))
    return places.drop("line_id", "length").join(alone, ["doc_id", "version", "line_no"], "left_anti")


def dedup_lines(docs: DataFrame, edits: int | None = None, min_chars: int = 40) -> DataFrame:
    """``docs`` with later copies of lines taken out of ``text``.

    A line goes when an earlier one, by ``doc_id`` and place, equals it or is
    ``edits`` insertions, deletions or replacements away; by default, as many as
    ``EDITS_BY_LENGTH`` has for the shorter of the two. Lines of fewer than
    ``min_chars`` characters go only when equal, and blank ones stay. All other
    columns are kept as they are, and ``removed_lines`` is added (replacing a
    column of that name).

    Null and empty texts stay. Rows equal in ``doc_id`` and ``text`` count as
    one document, so each keeps its lines. An empty table gives an empty one.
    """
    docs = docs.drop("removed_lines")
    gone = repeated_lines(docs.select("doc_id", "text"), edits, min_chars).groupBy("doc_id", "version").agg(
        F.collect_set("line_no").alias("gone")
    )
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("gone").alias("_gone"))
    joined = docs.join(
        gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left"
    )
    kept = F.array_join(
        F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_gone", i)), "\n"
    )
    return joined.select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in docs.columns],
        F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"),
    )
