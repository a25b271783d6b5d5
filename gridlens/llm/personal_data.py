"""Personal data in texts: patterns propose, checksums confirm, context scores.

Every kind has a pattern whose matches are the candidates. Card numbers must
pass the Luhn test and IBANs the mod-97 test. Words near a span raise or lower
its score, which decides over kinds whose pattern alone proves little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

#: Kinds in the order in which spans are listed; the first four stay whatever their score.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=[\x20A-Z0-9])")
#: Countries by the length of their bank account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC",
}
#: For each country what follows the check digits: groups of four, then the rest.
_IBAN_REST = {
    country: re.compile(
        r"(?:\x20?[A-Z0-9]{4}){%d}" % (length // 4 - 1)
        + (r"\x20?[A-Z0-9]{%d}" % (length % 4) if length % 4 else "") + "(?![A-Za-z0-9])"
    )
    for length, countries in IBAN_LENGTHS.items() for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGITS = re.compile(r"[0-9]")

#: What a span is worth before its context is read, from 0 to 1.
_PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.9, "ssn": 0.4}
#: Nearby words that speak for a kind, in lower case.
_FOR = {
    "email": re.compile(r"mail|contact|write to|reply"),
    "ip": re.compile(r"\bip\b|address|host|server|login|client"),
    "card": re.compile(r"card|visa|master|amex|credit|debit|payment|karte|tarjeta|carte"),
    "phone": re.compile(r"phone|tel|call|mobile|fax|cell|ruf"),
    "iban": re.compile(r"iban|bank|account|konto|compte|cuenta|transfer"),
    "ssn": re.compile(r"\bssn\b|social|security|insurance"),
}
#: Nearby words that speak against any kind.
_AGAINST = re.compile(r"version|example|order|isbn|serial|invoice")
_NEAR = 40


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text, with a score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The check digits of an IBAN without spaces, with letters read as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ to both sides; a pattern for the whole would try every letter of the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGITS.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        rest = _IBAN_REST[m[1]].match(text, m.end()) if m[1] in _IBAN_REST else None
        if rest and passes_mod97((m[0] + rest[0]).replace(" ", "")):
            yield "iban", m.start(), rest.end()
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()


def find_personal_data(text: str | None, least: float = 0.6) -> list[Span]:
    """All personal data of a text by kind and place. Null and empty texts have none.

    Matches of one kind never overlap and are taken from the left. Kinds beyond
    the first four are kept from a score of ``least`` on.
    """
    found = []
    for kind, start, end in _candidates(text or ""):
        near = text[max(0, start - _NEAR) : start].lower() + " " + text[end : end + _NEAR].lower()
        score = _PRIOR[kind] + 0.3 * bool(_FOR[kind].search(near)) - 0.3 * bool(_AGAINST.search(near))
        score = min(1.0, max(0.0, score))
        if kind in BASE_KINDS or score >= least:
            found.append(Span(kind, start, end, score))
    return found


def scan_personal_data(docs: DataFrame, least: float = 0.6) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every row of ``(doc_id, text)``.

    Rows are independent: repeated ones give repeated results, an empty table
    an empty one, and further columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            spans = [[s._asdict() for s in find_personal_data(t, least)] for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "spans": spans})

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)
