"""Which of many pairs of strings are a few edits apart, computed for all pairs at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Pairs are compared together as long as their characters fit in this many cells.
_CELLS = 1 << 21


def encode(text: str) -> bytes:
    """Four bytes for each code point of ``text``; lone surrogates are kept apart."""
    return text.encode("utf-32-le", "surrogatepass")


def _grid(texts: Sequence[str], height: int, above: int, filler: bytes) -> np.ndarray:
    """One column of code points per text, below ``above`` fillers and filled up to ``height``."""
    rows = [(filler * 4 * above + encode(t)).ljust(4 * height, filler) for t in texts]
    return np.ascontiguousarray(np.frombuffer(b"".join(rows), np.uint32).reshape(len(texts), height).T)


def _compare(a: Sequence[str], b: Sequence[str], most: int) -> np.ndarray:
    """Edits between each of ``a``, longest first, and its ``b``, no shorter; any larger number above ``most``.

    The usual table, a row for each character of ``a``, of which only the ``2 * most + 1``
    diagonals next to the main one are kept. A cell is stored less its diagonal, so
    that an insertion costs nothing and a deletion two.
    """
    n, longer = np.array([len(t) for t in a]), np.array([len(t) for t in b])
    x = _grid(a, int(n[0]), 0, b"\xfe")
    y = _grid(b, int(n[0]) + 2 * most + 1, most, b"\xff")
    small = most <= 60
    top = 3 * most + 1
    cells = np.full((2 * most + 1, len(a)), top, np.uint8 if small else np.int64)
    cells[most:] = most
    edits = np.empty(len(a), np.int64)
    open_pairs = len(a)
    for i in range(int(n[0]) + 1):
        still = int(np.searchsorted(-n, -i, side="left"))  # those with more than i characters
        if still < open_pairs:
            ended = np.arange(still, open_pairs)
            diagonal = (longer - n)[ended]
            edits[ended] = cells[most + diagonal, ended].astype(np.int64) + diagonal - most
            cells, open_pairs = cells[:, :still], still
        if not still:
            break
        kept = cells + (y[i : i + 2 * most + 1, :still] != x[i, :still]).view(np.uint8)
        np.minimum(kept[:-1], cells[1:] + cells.dtype.type(2), out=kept[:-1])
        cells, reach = kept, 1
        while reach <= 2 * most:  # the least of each cell and those before it
            np.minimum(cells[reach:], cells[:-reach], out=cells[reach:])
            reach *= 2
        if i % 32 == 0:
            np.minimum(cells, top, out=cells)
    return edits


def _batches(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of pairs, longest first, that are compared together."""
    at = 0
    while at < len(sizes):
        end = at + max(1, _CELLS // max(1, int(sizes[at])))
        yield slice(at, end)
        at = end


def within_edits(a: Sequence[str], b: Sequence[str], allowed: np.ndarray) -> np.ndarray:
    """Whether each of ``a`` becomes its ``b`` by at most ``allowed`` insertions, deletions or replacements."""
    sizes = np.array([(len(s), len(t)) for s, t in zip(a, b, strict=True)], np.int64).reshape(-1, 2)
    found = np.zeros(len(sizes), bool)
    for most in np.unique(allowed):
        rows = np.flatnonzero((allowed == most) & (abs(sizes[:, 0] - sizes[:, 1]) <= most))
        rows = rows[np.argsort(-sizes[rows].min(axis=1), kind="stable")]
        for part in _batches(sizes[rows].min(axis=1)):
            pairs = [sorted((a[i], b[i]), key=len) for i in rows[part]]
            found[rows[part]] = _compare(*zip(*pairs, strict=True), int(most)) <= most
    return found
