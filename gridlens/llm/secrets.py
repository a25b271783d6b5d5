"""Credentials in texts: fixed patterns, and a conditional random field beyond them.

The field tags each token as the beginning of a secret, inside one or outside,
from its shape, the words beside it and what kind of file it stands in. It
learns from the patterns' own matches, with the telling word at times left out,
and so finds credentials of the same looks that no pattern names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.crf import LinearChain, fit

#: Kinds of the fixed patterns in the order in which spans are listed; "tagged" are the field's own.
KINDS = ("assign", "access", "hex", "tagged")

_ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that can be part of a secret: long, unbroken, with letters and digits.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_WORD = re.compile(r"[A-Za-z_]+")
_TELLING = re.compile(r"pass|pwd|secret|token|key|auth|bearer|credential|private", re.IGNORECASE)


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, from the left and without overlaps within a kind."""
    found = [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [Span("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [Span("hex", *m.span()) for m in _HEX.finditer(text)]


def _tokens(text: str) -> list[tuple[int, int]]:
    """Places of tokens that may be part of a secret; all others are outside."""
    return [
        m.span() for m in _TOKEN.finditer(text)
        if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
    ]


def _chains(text: str, places: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Tokens that follow each other with nothing but a few signs between them form a chain."""
    chains: list[list[tuple[int, int]]] = []
    for place in places:
        if chains and not text[chains[-1][-1][1] : place[0]].strip(" \t\"'.:,") and place[0] - chains[-1][-1][1] < 5:
            chains[-1].append(place)
        else:
            chains.append([place])
    return chains


def _file_features(text: str) -> tuple[str, ...]:
    """Looks of the whole file: assignments and brackets tell settings and code from prose."""
    signs = sum(map(text.count, "={};")) * 100 > len(text)
    return ("file:code" if signs else "file:prose",)


def _features(text: str, start: int, end: int, of_file: tuple[str, ...], told: bool = True) -> tuple[str, ...]:
    token = text[start:end]
    counts = Counter(token)
    entropy = -sum(n / len(token) * math.log2(n / len(token)) for n in counts.values())
    digits = sum(c.isdigit() for c in token) / len(token)
    # Digits and letters change place often where chance made them, and seldom in names.
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:], strict=False)) / len(token)
    before = text[max(0, start - 24) : start]
    words = _WORD.findall(before)
    telling = "told" if told and _TELLING.search(before) else "untold"
    return (
        "bias", *of_file, telling,
        f"entropy:{min(5, int(2 * entropy) / 2)}",
        f"digits:{min(4, int(5 * digits))}",
        f"changes:{min(4, int(10 * changes))}",
        f"length:{min(5, int(math.log2(len(token))))}",
        "hex" if set(token) <= set("0123456789abcdef") else "mixed" if token != token.lower() else "lower",
        "sign:" + (before.rstrip(" ")[-1:] or "none"),
        "quoted" if before[-1:] in "\"'" else "bare",
        "before:" + (words[-1].lower() if words and told else ""),
    )


def fit_tagger(texts: list[str]) -> LinearChain:
    """Learn from the tokens that the patterns cover, against all other tokens of the texts."""
    chains, labels = [], []
    for text in texts:
        spans, of_file = pattern_spans(text), _file_features(text)
        for chain in _chains(text, _tokens(text)):
            inside = [any(s.start < b and a < s.end for s in spans) for a, b in chain]
            tags = [0 if not x else 2 if i and inside[i - 1] else 1 for i, x in enumerate(inside)]
            for told in (True, False) if any(inside) else (True,):
                chains.append([_features(text, a, b, of_file, told) for a, b in chain])
                labels.append(tags)
    # What any corpus has, so that the field is defined where few secrets were seen:
    # plain words and numbered names are outside.
    for name in ("chapter-0012-section", "released_version_2", "http-equiv-2-content"):
        chains.append([_features(f"see {name}", 4, 4 + len(name), ("file:prose",))])
        labels.append([0])
    return fit(chains, labels, 3)


def find_secrets(text: str | None, tagger: LinearChain | None = None) -> list[Span]:
    """Secrets of a text by place. Null and empty texts have none.

    The patterns' spans are always kept. The field adds the runs of tokens it
    tags that no pattern touches.
    """
    if not text:
        return []
    found = pattern_spans(text)
    places = _tokens(text) if tagger else []
    if places:
        of_file = _file_features(text)
        for chain in _chains(text, places):
            scores = np.array([tagger.emission(_features(text, a, b, of_file)) for a, b in chain])
            for (a, b), tag in zip(chain, tagger.decode([scores])[0], strict=True):
                free = not any(s.start < b and a < s.end for s in found if s.kind != "tagged")
                if tag and free:
                    if tag == 2 and found and found[-1].kind == "tagged" and a - found[-1].end < 5:
                        found[-1] = found[-1]._replace(end=b)
                    else:
                        found.append(Span("tagged", a, b))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def learn(docs: DataFrame, max_docs: int = 2000) -> LinearChain:
    """Fit the field on at most ``max_docs`` texts that hold a pattern's match, chosen by a hash of the text."""
    held = docs.where(F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA|[0-9a-f]{24}"))
    rows = held.select("text", F.xxhash64("text").alias("h")).orderBy("h").limit(max_docs).collect()
    return fit_tagger([r["text"] for r in rows])


def scan_secrets(docs: DataFrame, tagger: LinearChain | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row of ``(doc_id, text)``.

    Rows are independent: repeated ones give repeated results, an empty table
    an empty one, and further columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            spans = [[s._asdict() for s in find_secrets(t, tagger)] for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    )
