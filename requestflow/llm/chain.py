"""Linear-chain conditional random field with two states, in NumPy.

State 1 has a score for each position; pairs of neighbouring states have
scores of their own. Many sequences stand end to end in one array. Forward and
backward sums are running products of 2 by 2 matrices, so they are computed in
blocks side by side instead of position by position, whatever the lengths.
"""

from __future__ import annotations

import numpy as np


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 2 by 2 matrices held as (4, n), scaled to sum 1."""
    out = np.empty(np.broadcast_shapes(a.shape, b.shape))
    out[0] = a[0] * b[0] + a[1] * b[2]
    out[1] = a[0] * b[1] + a[1] * b[3]
    out[2] = a[2] * b[0] + a[3] * b[2]
    out[3] = a[2] * b[1] + a[3] * b[3]
    out /= out.sum(0)
    return out


def running_products(m: np.ndarray) -> np.ndarray:
    """Products ``m[0] ... m[i]`` for every i, each scaled to sum 1; matrices are held as (4, n)."""
    n = m.shape[1]
    if n == 1:
        return m / m.sum(0)
    width = min(n, int(np.sqrt(n) / 2) + 2)
    rows = -(-n // width)
    blocks = np.empty((4, rows * width))
    blocks[:, :n], blocks[:, n:] = m, np.array([[1.0], [0.0], [0.0], [1.0]])
    out = np.ascontiguousarray(blocks.reshape(4, rows, width).transpose(2, 0, 1))
    for i in range(1, width):
        out[i] = _product(out[i - 1], out[i])
    if rows > 1:
        before = running_products(out[-1])[:, :-1]
        for i in range(width):
            out[i, :, 1:] = _product(before, out[i, :, 1:])
    return out.transpose(1, 2, 0).reshape(4, -1)[:, :n]


def _sums(score: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step matrices as (4, n), and forward and backward sums of either state as (2, n)."""
    m = np.repeat(np.exp(pairs).reshape(4, 1), len(score), 1)
    m[:, first] = 1.0  # nothing before a sequence counts
    m[1::2] *= np.exp(np.clip(score, -30, 30))
    ahead = running_products(m)[:2]
    back = running_products(m[[0, 2, 1, 3], ::-1])[:, ::-1]
    behind = np.ones((2, len(score)))
    behind[:, :-1] = back[:2, 1:] + back[2:, 1:]
    return m, ahead, behind


def marginals(score: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of state 1 at each position.

    ``score`` favours state 1; ``first`` marks the positions where a sequence
    begins; ``pairs[a, b]`` favours state b after a.
    """
    if not len(score):
        return np.zeros(0)
    _, ahead, behind = _sums(score, first, pairs)
    both = ahead * behind
    return both[1] / both.sum(0)


def pair_marginals(score: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``marginals``, and the expected number of each pair of neighbouring states."""
    m, ahead, behind = _sums(score, first, pairs)
    both = ahead * behind
    before = np.ones((2, len(score)))
    before[:, 1:] = ahead[:, :-1]
    pair = before[[0, 0, 1, 1]] * m * behind[[0, 1, 0, 1]]
    pair /= pair.sum(0)
    return both[1] / both.sum(0), pair[:, ~first].sum(1)


def fit(features: np.ndarray, n_features: int, state: np.ndarray, first: np.ndarray, steps: int = 60, ridge: float = 1e-4):
    """Feature weights and pair scores that make the given states likely, by gradient steps with momentum.

    ``features`` holds the feature numbers of each position, padded with 0, whose weight stays 0.
    """
    w = np.zeros(n_features + 5)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    follow = np.flatnonzero(~first)
    seen = np.bincount(features.ravel(), np.repeat(state, features.shape[1]), n_features)
    seen_pairs = np.bincount(2 * state[follow - 1] + state[follow], minlength=4)
    for i in range(1, steps + 1):
        p, pair = pair_marginals(w[features].sum(1) + w[-1], first, w[-5:-1].reshape(2, 2))
        expected = np.bincount(features.ravel(), np.repeat(p, features.shape[1]), n_features)
        slope = np.r_[seen - expected, seen_pairs - pair, state.sum() - p.sum()] / len(state) - ridge * w
        slope[0] = 0
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w += 0.3 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return w[:n_features], w[-5:-1].reshape(2, 2), w[-1]
