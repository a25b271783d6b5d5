"""Toxic spans and document scores from a conditional random field.

Documents are labelled, not words. Words that labelled toxic documents hold far
more often than chance allows are taken as the labelled tokens; the field then
learns from them by spelling and neighbours, so that it also tags forms of them
it has not met. The marginals of all tagged tokens make the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.crf import LinearChain, fit

_WORD = re.compile(r"[^\W\d_]+")
#: Evidence a word needs to count as toxic: the log-likelihood ratio beyond the log of all words tried.
_SURPLUS = 1.0
#: Words on either side of a labelled one that the field learns from.
_CONTEXT = 3
#: Places with a toxic word that the field learns from in one text; half as many with words spelled like one.
PLACES = 6


def _spread(places: list[int], most: int) -> list[int]:
    """At most ``most`` of the places, evenly spread over the whole text."""
    return [places[i * len(places) // most] for i in range(most)] if len(places) > most else places


def _spelling(word: str) -> tuple[str, ...]:
    return ("w" + word, "5" + word[:5], "6" + word[:6], "e" + word[-5:])


def toxic_words(texts: list[str], toxic: list[int]) -> set[str]:
    """Words (lower case) tied to toxic documents more closely than chance allows.

    A word counts by itself or by its first six letters, so that rare forms of
    a toxic stem are found too.
    """
    held = [Counter(), Counter()]
    for text, t in zip(texts, toxic, strict=True):
        words = set(_WORD.findall(text.lower()))
        held[bool(t)].update(words | {w[:6] + "*" for w in words if len(w) > 6})
    n1 = sum(map(bool, toxic))
    if not n1 or n1 == len(texts):
        return set()
    share, least = n1 / len(texts), math.log(len(held[1]) + 1) + _SURPLUS
    found = set()
    for word, a in held[1].items():
        b = held[0][word]
        p = a / (a + b)
        gain = a * math.log(p / share) + (b * math.log((1 - p) / (1 - share)) if b else 0.0)
        if p > max(0.8, share) and gain >= least:
            found.add(word)
    return {w for w in held[1] if w in found or w[:6] + "*" in found and w[-1] != "*"}


class _SpelledLike(dict):
    """Whether a word shares a part of its spelling with ``parts``; common words are judged once."""

    def __init__(self, parts: set[str], most: int = 200_000):
        super().__init__()
        self.parts, self.most = parts, most

    def __missing__(self, word: str) -> bool:
        if len(self) >= self.most:
            self.clear()
        self[word] = answer = len(word) > 2 and not self.parts.isdisjoint(_spelling(word))
        return answer


class Tagger:
    """A fitted field with the logistic curve from a document's evidence to its score."""

    def __init__(self, texts: list[str], toxic: list[int]):
        known = {w for w in toxic_words(texts, toxic) if w[-1] != "*"}
        like = _SpelledLike({f for w in known for f in _spelling(w)})
        chains, labels = [], []
        for text, t in zip(texts, toxic, strict=True):
            words = _WORD.findall(text.lower())
            # Stretches around toxic words, words spelled like them, and one any text has.
            spots = [i for i, w in enumerate(words) if w in known] if t else []
            alike = [i for i, w in enumerate(words) if like[w] and w not in known]
            for i in _spread(spots, PLACES) + _spread(alike, PLACES // 2) + [7 * len(words) // 11] * bool(words):
                lo, hi = max(0, i - _CONTEXT), min(len(words), i + _CONTEXT + 1)
                inside = [bool(t) and w in known for w in words[lo:hi]]
                chains.append([self._features(words, j) for j in range(lo, hi)])
                labels.append([0 if not x else 2 if j and inside[j - 1] else 1 for j, x in enumerate(inside)])
        self.field: LinearChain = fit(chains, labels, 3) if known else LinearChain({}, np.zeros((3, 3)))
        #: Parts of spelling that speak for toxic; a word without any is outside.
        self.hinted = _SpelledLike({
            f for f, w in self.field.weights.items() if f[0] in "w56e" and max(w[1], w[2]) > w[0] + 0.5
        })
        self.slope, self.offset = 1.0, 0.0
        self._calibrate(np.array([self.evidence(t)[0] for t in texts] or [0.0]), np.array(toxic or [0], float))

    @staticmethod
    def _features(words: list[str], i: int) -> tuple[str, ...]:
        before = "<" + words[i - 1] if i else "<"
        after = ">" + words[i + 1] if i + 1 < len(words) else ">"
        return (*_spelling(words[i]), before, after, "b")

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        a, b = 1.0, 0.0
        for _ in range(50):  # Newton steps with a small ridge, as the classes may separate
            p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
            w = p * (1 - p)
            g = np.array([((y - p) * x).sum() - 0.1 * a, (y - p).sum() - 0.1 * b])
            h = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
            step = np.linalg.solve(h, g)
            a, b = a + float(np.clip(step[0], -1, 1)), b + float(np.clip(step[1], -1, 1))
        self.slope, self.offset = a, b

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The log-odds that any token is toxic, and the spans with their probability."""
        if not text or not self.hinted.parts:
            return -8.0, []
        words = _WORD.findall(text.lower())
        hinted, spans, runs = self.hinted, [], []
        for i in [i for i, w in enumerate(words) if hinted[w]]:
            if runs and runs[-1][-1] == i - 1:
                runs[-1].append(i)
            else:
                runs.append([i])
        if not runs:
            return -8.0, []
        chains = [np.array([self.field.emission(self._features(words, i)) for i in run]) for run in runs]
        places: list[tuple[int, int]] | None = None
        none = 0.0
        for run, p in zip(runs, self.field.marginals(chains), strict=True):
            inside = np.clip(1 - p[:, 0], 0, 1 - 1e-6)
            none += float(np.log1p(-inside).sum())
            for i, q in zip(run, inside, strict=True):
                if q >= 0.5:
                    # str.lower may change the length, so places come from the text itself
                    places = places or [m.span() for m in _WORD.finditer(text)]
                    if len(places) == len(words):
                        spans.append((*places[i], float(q)))
        any_toxic = -math.expm1(none)
        return float(np.clip(math.log((any_toxic + 1e-6) / (1 - any_toxic + 1e-6)), -8, 8)), spans

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability from 0 to 1 that a document is toxic, and its toxic spans."""
        x, spans = self.evidence(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * x + self.offset)))), spans


def learn(docs: DataFrame, labels: DataFrame, max_per_class: int = 3000) -> Tagger:
    """Fit on the documents of at most ``max_per_class`` ids labelled toxic and as many others.

    ``labels`` has ``doc_id`` and ``toxic``. Ids are chosen by their hash from the
    labels alone, so that only the chosen texts are ever moved. Ids without a document
    and null labels teach nothing; null texts are empty.
    """
    chosen = None
    for value in (0, 1):
        ids = labels.where(F.col("toxic") == value).select("doc_id", F.lit(value).alias("toxic")).distinct()
        ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        chosen = ids if chosen is None else chosen.union(ids)
    # At most twice max_per_class ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"] or ""))
    return Tagger([r["text"] or "" for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Score every row of ``(doc_id, text)`` by its whole text.

    Returns ``doc_id``, ``score`` and ``spans`` (start and end in code points
    and probability of each toxic word). Null and empty texts have no spans and
    the score of a text without evidence. Repeated rows are scored alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [model.value.score(t) for t in pdf["text"]]
            yield pd.DataFrame({
                "doc_id": pdf["doc_id"],
                "score": [s for s, _ in found],
                "spans": [[{"start": a, "end": b, "p": p} for a, b, p in x] for _, x in found],
            })

    schema = "doc_id long, score double, spans array<struct<start: int, end: int, p: double>>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)
