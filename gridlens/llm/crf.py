"""A linear-chain conditional random field over sparse token features.

Label 0 is "outside". Chains are padded and handled together, so a pass costs
a few array operations a position, whatever the number of chains.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    parts = [x.take(k, axis) for k in range(x.shape[axis])]  # few labels: whole arrays are added faster than short rows
    top = reduce(np.maximum, parts)
    return top + np.log(sum(np.exp(p - top) for p in parts))


def _padded(chains: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    n = np.array([len(c) for c in chains])
    out = np.zeros((len(chains), n.max(), *chains[0].shape[1:]), dtype=chains[0].dtype)
    for i, c in enumerate(chains):
        out[i, : len(c)] = c
    return out, n


@dataclass
class LinearChain:
    """``weights`` maps a feature to its score per label; ``steps[a, b]`` scores b after a."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def emission(self, features: Iterable[str]) -> np.ndarray:
        """Score per label of a token with these features; unknown ones count nothing."""
        total = np.zeros(len(self.steps))
        for f in features:
            if (w := self.weights.get(f)) is not None:
                total = total + w
        return total

    def marginals(self, chains: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Forward-backward: the probability of each label at each token of each chain.

        Chains stand between outside tokens: label 0 comes before and after.
        """
        if not chains:
            return []
        scores, n = _padded(chains)
        p = np.exp(np.minimum(_forward_backward(scores, n, self.steps)[0], 0))
        return [p[i, :k] for i, k in enumerate(n)]

    def decode(self, chains: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Viterbi: the best labels of each chain that stands between outside tokens."""
        out = []
        for scores in chains:
            best, back = self.steps[0] + scores[0], []
            for row in scores[1:]:
                reach = best[:, None] + self.steps
                back.append(reach.argmax(0))
                best = reach.max(0) + row
            path = [int((best + self.steps[:, 0]).argmax())]
            for b in reversed(back):
                path.append(int(b[path[-1]]))
            out.append(np.array(path[::-1]))
        return out


def _forward_backward(
    scores: np.ndarray, n: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log marginals, forward and backward scores, and the log of each chain's total."""
    size, length, _ = scores.shape
    fwd, bwd = np.empty_like(scores), np.empty_like(scores)
    fwd[:, 0] = steps[0] + scores[:, 0]
    for t in range(1, length):
        fwd[:, t] = _lse(fwd[:, t - 1, :, None] + steps, 1) + scores[:, t]
    bwd[:, -1] = steps[:, 0]
    for t in range(length - 2, -1, -1):
        inner = _lse(steps + (scores[:, t + 1] + bwd[:, t + 1])[:, None, :], 2)
        bwd[:, t] = np.where((t + 1 < n)[:, None], inner, steps[:, 0])
    total = _lse(fwd[np.arange(size), n - 1] + steps[:, 0], 1)
    return fwd + bwd - total[:, None, None], fwd, bwd, total


def fit(
    chains: Sequence[Sequence[Sequence[str]]],
    labels: Sequence[Sequence[int]],
    n_labels: int,
    passes: int = 60,
    rate: float = 0.15,
    ridge: float = 0.002,
) -> LinearChain:
    """Maximise the likelihood of ``labels`` given each token's features (Adam, all rows a pass)."""
    names: dict[str, int] = {}
    tokens = [[names.setdefault(f, len(names) + 1) for f in tok] for c in chains for tok in c]
    width = max(map(len, tokens), default=1)
    ids = np.zeros((len(tokens), width), np.int64)
    for i, tok in enumerate(tokens):
        ids[i, : len(tok)] = tok
    weights, steps = np.zeros((len(names) + 1, n_labels)), np.zeros((n_labels, n_labels))
    if not tokens:
        return LinearChain({}, steps)
    n = np.array([len(c) for c in chains])
    held = np.arange(n.max()) < n[:, None]  # the places of real tokens, in the order of ``ids``
    gold, _ = _padded([np.asarray(y, np.int64) for y in labels])
    seen = np.zeros_like(steps)
    path = np.concatenate([[0], *[np.append(np.asarray(y, np.int64), 0) for y in labels]])
    np.add.at(seen, (path[:-1], path[1:]), 1)
    scores = np.zeros((*held.shape, n_labels))
    target = np.eye(n_labels)[gold[held]]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, steps)]
    for step in range(1, passes + 1):
        scores[held] = sum(weights[ids[:, k]] for k in range(width))
        log_p, fwd, bwd, total = _forward_backward(scores, n, steps)
        miss = target - np.exp(log_p[held])
        grad_w = np.zeros_like(weights)
        for k in range(n_labels):
            grad_w[:, k] = np.bincount(ids.ravel(), np.repeat(miss[:, k], width), len(weights))
        pairs = fwd[:, :-1, :, None] + steps + (scores + bwd)[:, 1:, None, :] - total[:, None, None, None]
        expected = np.exp(pairs[held[:, 1:]]).sum(0)
        first, last = np.exp(log_p[:, 0]).sum(0), np.exp(log_p[np.arange(len(n)), n - 1]).sum(0)
        expected[0] += first
        expected[:, 0] += last
        grads = (grad_w - ridge * len(n) * weights, seen - expected - ridge * len(n) * steps)
        for p, g, (m, v) in zip((weights, steps), grads, state, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        weights[0] = 0
    return LinearChain({f: weights[i] for f, i in names.items()}, steps)
