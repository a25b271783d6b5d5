"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders,
all else into lower-case words without punctuation. Windows of template words
are joined by hash. Where enough of an item lies in a document in its own
order, the placeholders decide: a value of the item must always stand for the
same value of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored
from gridlens.llm.words import encode, window_hashes

#: Units of measure and money that become a placeholder after a number.
UNITS = (
    "%", "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "days", "hours", "minutes",
    "years", "miles", "feet", "inches", "pounds", "dollars", "euros", "cents", "degrees", "metres", "meters",
)
_SLOT = re.compile(
    rb"(?P<number>[0-9]+(?:[.,][0-9]+)*)(?:[ ]?(?P<unit>" + "|".join(map(re.escape, UNITS)).encode() + rb")(?![A-Za-z0-9\x80-\xff]))?"
    rb"|(?<=[a-z,;] )(?P<name>[A-Z][a-z]+)"
)
#: Placeholders are words of one control byte, which no canonical text holds otherwise.
_NUMBER, _UNIT, _NAME = b"\x01", b"\x02", b"\x03"
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b in b"\x01\x02\x03" or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_STRAY = bytes.maketrans(_NUMBER + _UNIT + _NAME, b"   ")
#: Bits of the filter by which tasks pass over windows that no item holds.
FILTER_BITS = 1 << 22
#: Windows count together whose distance from their place in the item differs by up to half of this many words.
DRIFT = 8
#: Items of fewer template words are searched as a whole and with their own values.
SHORT = 8


def template(text: str | None) -> tuple[bytes, list[str]]:
    """The canonical words of a text, and the values of its placeholders in order."""
    values: list[str] = []

    def put(m: re.Match) -> bytes:
        if m["name"]:
            values.append(m["name"].decode())
            return b" " + _NAME + b" "
        values.append(m["number"].decode())
        if m["unit"]:
            values.append(m["unit"].decode())
            return b" " + _NUMBER + b" " + _UNIT + b" "
        return b" " + _NUMBER + b" "

    data = _SLOT.sub(put, encode(text).translate(_STRAY))
    if not data.isascii():  # the table below folds A-Z only
        data = encode(data.decode("utf-8", "surrogatepass").lower())
    return data.translate(_PLAIN), values


def _windows(texts: list[str | None], width: int) -> Iterator[tuple[list[str], list[bytes], np.ndarray]]:
    """Values, words and window hashes per text."""
    made = [template(t) for t in texts]
    for (data, values), (_, hashes) in zip(made, window_hashes([d for d, _ in made], width), strict=True):
        yield values, data, hashes


def _slots(data: bytes, values: list[str], at: np.ndarray, width: int) -> list[list[str]]:
    """The placeholder values inside the windows that start at ``at``."""
    held = np.array([w in (_NUMBER, _UNIT, _NAME) for w in data.split()])
    upto = np.concatenate([[0], np.cumsum(held)])
    return [values[upto[i] : upto[i + width]] for i in at]


def _found(table: DataFrame, key: str, width: int, bits: np.ndarray | None, whole: bool = False) -> DataFrame:
    """``(key, at, window, slots)``: the windows of each text, only those in the filter if there is one.

    With ``whole``, windows stand for texts of just ``width`` words. Where a
    window is that or has placeholders in most places, its words say little, so
    its hash covers the values too.
    """
    shared = table.sparkSession.sparkContext.broadcast(bits) if bits is not None else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys, places, windows, slots = [], [], [], []
            for k, (values, data, hashes) in zip(pdf[key], _windows(list(pdf["text"]), width), strict=True):
                at = np.arange(len(hashes)) if shared is None else np.flatnonzero(shared.value[hashes % np.uint64(FILTER_BITS)])
                if whole and bits is None and len(hashes) != 1:
                    continue
                if len(at):
                    keys += [k] * len(at)
                    places.append(at)
                    windows.append(hashes[at].view(np.int64))
                    slots += _slots(data, values, at, width)
            if keys:
                yield pd.DataFrame({key: keys, "at": np.concatenate(places), "window": np.concatenate(windows), "slots": slots})

    found = table.select(key, "text").mapInPandas(run, f"{key} long, at long, window long, slots array<string>")
    strict = F.lit(whole) | (2 * F.size("slots") > width)
    return found.withColumn("strict", strict).withColumn(
        "window", F.when(strict, F.xxhash64("window", F.lit(width), "slots")).otherwise(F.col("window"))
    )


def _filter(items: DataFrame, width: int) -> np.ndarray:
    """Marks the hashes of all windows of the items' texts."""
    bits = np.zeros(FILTER_BITS, bool)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            spots = [h % np.uint64(FILTER_BITS) for _, _, h in _windows(list(pdf["text"]), width)]
            yield pd.DataFrame({"spot": np.concatenate(spots).astype(np.int64)})

    bits[[r[0] for r in items.select("text").mapInPandas(run, "spot long").distinct().collect()]] = True  # never more than the filter has bits
    return bits


def _lengths(items: DataFrame) -> DataFrame:
    """``items`` with ``n_words``, the words of their templates."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(n_words=[len(template(t)[0].split()) for t in pdf["text"]])

    return items.mapInPandas(run, "item_id long, text string, n_words long")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.5) -> DataFrame:
    """Documents of ``(doc_id, text)`` that hold items of ``(item_id, text)``.

    An item counts as held when at least ``least`` of its ``width``-word
    template windows stand in the document about where the item has them, give
    or take a few inserted or dropped words, and its placeholders are consistent
    there.
    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's
    windows) and ``reworded``, true when a number, name or unit differs.

    Items of fewer than ``SHORT`` words cannot be told from ordinary phrases once
    their values change: they are found word for word only. Null texts hold nothing; repeated rows change nothing.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    # Names are plain words in a lower-cased or upper-cased copy, so items are searched in these forms too.
    forms = items.withColumn("text", F.explode(F.array_distinct(F.array("text", F.lower("text"), F.upper("text")))))
    forms = stored(forms.withColumn("form", F.xxhash64("item_id", "text")), "benchmark-forms")
    items = stored(_lengths(forms.select(F.col("form").alias("item_id"), "text")), "benchmark-items")
    short = [r[0] for r in items.where(F.col("n_words").between(1, SHORT - 1)).select("n_words").distinct().collect()]
    searches = [(items.where(F.col("n_words") >= max(SHORT, width)), width, False)]
    searches += [(items.where(F.col("n_words") == n), n, True) for n in sorted(short)]
    windows, hits = None, None
    for some, size, whole in searches:
        own = stored(_found(some, "item_id", size, None, whole), "benchmark-windows")
        met = _found(docs, "doc_id", size, _filter(some, size), whole).drop("strict").alias("d").join(own.alias("i"), "window")
        met = met.select("doc_id", "item_id", "strict", F.col("d.at").alias("d_at"), F.col("i.at").alias("i_at"), F.col("d.slots").alias("d_slots"), F.col("i.slots").alias("i_slots"))
        windows, hits = (own, met) if windows is None else (windows.union(own), hits.union(met))
    # A copy with other values cannot hold the strict windows, so the others also count by themselves.
    loose = lambda at: F.count_distinct(F.when(~F.col("strict"), F.col(at)))
    sizes = windows.groupBy("item_id").agg(F.count_distinct("at").alias("n"), loose("at").alias("n_loose"))
    # Inserted and dropped words move what follows: offsets count alone and with their neighbours.
    offset = F.col("d_at") - F.col("i_at")
    near = [F.struct(F.lit(kind).alias("kind"), F.floor((offset + more) / size).alias("at")) for kind, more, size in ((0, 0, 1), (1, 0, DRIFT), (2, DRIFT // 2, DRIFT))]
    aligned = hits.withColumn("near", F.explode(F.array(*near))).groupBy("doc_id", "item_id", "near").agg(
        F.count_distinct("i_at").alias("held"), loose("i_at").alias("held_loose"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("i_slots").alias("a"), F.col("d_slots").alias("b"))))).alias("pairs"),
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["a"])))
    share = F.greatest(F.col("held") / F.col("n"), F.when(F.col("n_loose") > 0, F.col("held_loose") / F.col("n_loose")))
    named = forms.select("form", F.col("item_id").alias("named"))
    aligned = aligned.where(consistent).join(sizes, "item_id").join(named, F.col("item_id") == F.col("form"))
    best = aligned.drop("item_id").withColumnRenamed("named", "item_id").groupBy("doc_id", "item_id").agg(
        F.max(F.struct(share.alias("coverage"), (~F.forall("pairs", lambda p: p["a"] == p["b"])).alias("reworded"))).alias("best")
    )
    return best.select("doc_id", "item_id", "best.*").where(F.col("coverage") >= least)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    held = find_contamination(docs, benchmark, width, least).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)
