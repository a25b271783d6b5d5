"""Quality rules whose joint verdict comes from an isolation forest.

Each document is described by rule statistics. Random splits isolate unusual
descriptions after few steps; the mean path length gives an anomaly score. The
score from which a document is rejected is set on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored
from gridlens.llm.words import encode, window_hashes

_SEPARATORS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
#: Statistics of the verdict besides those returned, each a share or a mean.
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "marks", "word_variety")

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!?\"'()[]{}/\\=+_~^@;:"]] = True


def _repeated(windows: np.ndarray, n_words: int, width: int) -> int:
    """Words that lie in a window which the text holds twice or more."""
    order = np.argsort(windows, kind="stable")
    s = windows[order]
    same = s[1:] == s[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(s), bool)
    twice[1:] |= same
    twice[:-1] |= same
    step = np.zeros(n_words + 1, np.int64)
    np.add.at(step, order[twice], 1)
    np.add.at(step, order[twice] + width, -1)
    return int((np.cumsum(step) > 0).sum())


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    n = 0
    for line in text.split("\n"):
        if line in seen:
            n += 1
        elif line.strip(_SEPARATORS):
            seen.add(line)
    return n


def _statistics(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    texts = [t or "" for t in pdf["text"]]
    for text, (n, windows) in zip(texts, window_hashes(texts, 3), strict=True):
        chars = len(text) - sum(map(text.count, _SEPARATORS))
        symbols = sum(map(text.count, _SYMBOLS))
        lines, repeated = _repeated_lines(text), _repeated(windows, n, 3)
        by_byte = np.bincount(np.frombuffer(encode(text), np.uint8), minlength=256)
        some = max(1, chars)
        rows.append((
            n, chars, symbols, lines, repeated,
            chars / max(1, n), symbols / some, lines / (text.count("\n") + 1), repeated / max(1, n),
            by_byte[_UPPER].sum() / some, by_byte[_MARK].sum() / some,
            len(np.unique(windows % np.uint64(1024))) / max(1, min(1024, len(windows))),
        ))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FEATURES]
    out = pd.DataFrame(rows, columns=names)
    out.insert(0, "doc_id", pdf["doc_id"].to_numpy())
    return out


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Counts and shares over the whole text of every row of ``(doc_id, text)``; a null text is empty."""
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        + ", ".join(f"{f} double" for f in FEATURES)
    )
    return docs.select("doc_id", "text").mapInPandas(lambda b: map(_statistics, b), schema)


@dataclass
class IsolationForest:
    """Trees as arrays: the feature and value of each split, and the path length of each leaf."""

    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray
    usual: float

    @staticmethod
    def _expected(n: int) -> float:
        """Mean path length of a search tree over ``n`` rows."""
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 200, sample: int = 256, depth: int = 9) -> IsolationForest:
        """Split ``sample`` random rows of each tree until they stand alone or ``depth`` is reached.

        A split value is drawn from the region of its node, which starts well
        outside the rows, so that a row beyond all of them is soon alone too.
        """
        rng = np.random.default_rng(0)
        nodes = 2 ** (depth + 1) - 1
        feature = np.zeros((trees, nodes), np.int64)
        value, length = np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
        low, high = rows.min(0), rows.max(0)
        span = np.maximum(high - low, 0.02)

        def grow(t: int, node: int, part: np.ndarray, lo: np.ndarray, hi: np.ndarray, level: int) -> None:
            if level == depth or len(part) <= 1:
                for k in range(depth - level + 1):  # the whole subtree below a leaf has its length
                    first = (node + 1) * 2**k - 1
                    length[t, first : first + 2**k] = level + cls._expected(len(part))
                return
            f = int(rng.integers(rows.shape[1]))
            v = float(rng.uniform(lo[f], hi[f]))
            feature[t, node], value[t, node] = f, v
            below = part[:, f] < v
            left_hi, right_lo = hi.copy(), lo.copy()
            left_hi[f] = right_lo[f] = v
            grow(t, 2 * node + 1, part[below], lo, left_hi, level + 1)
            grow(t, 2 * node + 2, part[~below], right_lo, hi, level + 1)

        for t in range(trees):
            part = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
            grow(t, 0, part, low - rng.uniform(0, 1, len(span)) * span, high + rng.uniform(0, 1, len(span)) * span, 0)
        return cls(feature, value, length, cls._expected(min(sample, len(rows))) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1: short paths give high values."""
        total, depth = np.zeros(len(rows)), int(np.log2(self.feature.shape[1] + 1)) - 1
        at = np.arange(len(rows))
        for feature, value, length in zip(self.feature, self.value, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] >= value[node])
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _threshold(scored: DataFrame, most_lost: float, bins: int = 2000) -> float:
    """The lowest score that rejects at most the share ``most_lost`` of the good labelled rows.

    Within that, the one that best parts good from bad, in the middle of the
    gap between them. Only ``bins`` counts
    of each label leave Spark, whatever the number of labelled rows.
    """
    cell = F.floor(F.col("anomaly") * bins).cast("int").alias("cell")
    counts = np.zeros((2, bins + 1))
    for r in scored.groupBy(cell, "quality").count().collect():
        counts[int(r["quality"]), r["cell"]] += r["count"]
    if not counts.sum(1).all():
        return float("inf")
    lost = counts[1][::-1].cumsum()[::-1] / counts[1].sum()
    caught = counts[0][::-1].cumsum()[::-1] / counts[0].sum()
    gain = np.where(lost <= most_lost, caught - lost, -1.0)
    best = np.flatnonzero(gain == gain.max())
    if gain[best[0]] <= 0:
        return float("inf")
    gap = best[: int((np.diff(best, append=best[-1] + 2) != 1).argmax()) + 1]
    return float(gap[len(gap) // 2]) / bins


def judge_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, most_lost: float = 0.005
) -> DataFrame:
    """Rule statistics and verdict for every row of ``(doc_id, text)``.

    ``base_failed`` marks texts of under 50 words, and those with over half of
    their words in repeated passages. The forest is grown on at most
    ``max_rows`` rows labelled good, chosen by a hash of the id; the threshold
    is set on all rows labelled 0 or 1 that pass the base rules. ``kept`` is
    false for a failed base rule or an anomaly beyond it.

    Without labels of both values only the base rules reject. Null texts are
    empty and fail. Rows that repeat an id are judged each by its own text;
    further columns are ignored; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stored(rule_statistics(docs).withColumn("base_failed", failed), "quality-statistics")
    marks = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    labelled = stored(stats.where("not base_failed").join(marks, "doc_id"), "quality-labelled")
    good = labelled.where("quality = 1").orderBy(F.xxhash64("doc_id"), "n_words").limit(max_rows)
    rows = good.select(*FEATURES).toPandas().to_numpy()
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    if not len(rows):
        return stats.select(*columns, F.lit(None).cast("double").alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    model = docs.sparkSession.sparkContext.broadcast(IsolationForest.fit(rows))

    def scored(df: DataFrame, keep: list[str]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                yield pdf[keep].assign(anomaly=model.value.score(pdf[list(FEATURES)].to_numpy()))

        return df.mapInPandas(run, df.select(*keep, F.lit(0.0).alias("anomaly")).schema)

    limit = _threshold(scored(labelled, ["quality"]), most_lost)
    kept = ~F.col("base_failed") & (F.col("anomaly") < F.lit(limit))
    return scored(stats, columns).withColumn("kept", kept)
