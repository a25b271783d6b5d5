"""Words and hashed word windows of whole texts, computed for many texts at once.

A word is a run of characters other than space and the control characters tab
to carriage return. A window's hash is a polynomial over its UTF-8 bytes, taken
from one running sum per buffer, so its cost does not grow with the window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed in buffers of about this many bytes.
BUFFER_BYTES = 1 << 20
_SPACE = 32
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def encode(text: str | bytes | None) -> bytes:
    """UTF-8 bytes of a text; null is empty, lone surrogates are kept apart, bytes stay."""
    if isinstance(text, bytes):
        return text
    return text.encode("utf-8", "surrogatepass") if text else b""


def words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8 bytes (``bytes.split`` knows just these separators)."""
    return encode(text).split()


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. n - 1`` modulo 2**64, kept for the next buffer."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * BUFFER_BYTES), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the polynomial's weak low bits over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_buffer(tokens: list[bytes], width: int) -> np.ndarray:
    """Hash of the window starting at each word that has ``width - 1`` words after it."""
    data = np.frombuffer(b" ".join(tokens) + b" ", dtype=np.uint8)
    ends = np.flatnonzero(data == _SPACE) + 1
    starts = np.concatenate([[0], ends[:-1]])[: len(ends) - width + 1]
    total = np.empty(len(data) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(np.take(_BYTES, data) * _power(_BASE, len(data)), out=total[1:])
    inverse = _power(pow(_BASE, -1, 2**64), len(data))
    return _mix((total[ends[width - 1 :]] - total[starts]) * inverse[starts])


def window_hashes(
    texts: Iterable[str | bytes | None], width: int, lower: bool = False, short_whole: bool = False
) -> Iterator[tuple[int, np.ndarray]]:
    """Per text, its number of words and the hash of every ``width``-word window in order.

    ``lower`` folds A-Z only. A text with fewer words has no window, or with
    ``short_whole`` one window of all its words. Texts without words have none.
    """
    pending: list[tuple[int, int]] = []  # (number of words, first word in the buffer)
    buffer: list[bytes] = []
    size = 0

    def flush() -> Iterator[tuple[int, np.ndarray]]:
        hashes = _hash_buffer(buffer, width) if len(buffer) >= width else np.empty(0, np.uint64)
        for n, at in pending:
            if 0 < n < width and short_whole:
                yield n, _hash_buffer(buffer[at : at + n], n)
            else:
                yield n, hashes[at : at + max(0, n - width + 1)]

    for text in texts:
        data = encode(text)
        own = (data.lower() if lower else data).split()
        if len(data) > 8 * BUFFER_BYTES:  # a very long text, in overlapping pieces
            yield from flush()
            pending, buffer, size = [], [], 0
            step = BUFFER_BYTES // 8
            last = max(1, len(own) - width + 1)
            parts = [_hash_buffer(own[i : min(i + step, last) + width - 1], min(width, len(own)))
                     for i in range(0, last, step) if own]
            whole = len(own) >= width or short_whole
            yield len(own), np.concatenate(parts) if parts and whole else np.empty(0, np.uint64)
            continue
        pending.append((len(own), len(buffer)))
        buffer += own
        size += len(data)
        if size >= BUFFER_BYTES:
            yield from flush()
            pending, buffer, size = [], [], 0
    yield from flush()
