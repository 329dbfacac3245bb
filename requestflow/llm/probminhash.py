"""ProbMinHash signatures of weighted word shingles, and their exact similarity.

Every shingle sends arrivals of a Poisson process, with its weight as the
rate, to the slots of its document's signature, each slot once and in a random
order that depends on the shingle alone. A slot keeps the shingle that arrives
first. Two documents agree in a slot with the probability Jaccard similarity
of their weights. A shingle whose next arrival comes later than the latest
first arrival of all slots can't win any more and stops, so most shingles send
a few arrivals only.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
#: A prime, so that any step runs through all slots.
SLOTS = 149
REMEMBERED = 250_000


class WordHashes(dict):
    """64-bit hashes of words, emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, one to one."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` words; a shorter text is one shingle, an empty one none."""
    if len(words) == 0:
        return words
    runs = max(1, len(words) - SHINGLE + 1)
    out = np.zeros(runs, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        out = mixed(out ^ words[k : k + runs])
    return out


def weighted(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, shingle and its count, for the distinct shingles of each document."""
    doc = np.repeat(np.arange(len(hashes)), list(map(len, hashes)))
    flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    order = np.lexsort((flat, doc))
    doc, flat = doc[order], flat[order]
    starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (flat[1:] != flat[:-1])]) if len(flat) else np.zeros(0, int)
    return doc[starts], flat[starts], np.diff(np.r_[starts, len(flat)])


def weights(counts: np.ndarray) -> np.ndarray:
    """Weights of shingles that occur so often: 1 and the logarithm, so that one repeated phrase doesn't outweigh a text."""
    return 1 + np.log(counts)


def signatures(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, docs: int) -> np.ndarray:
    """The winning shingle of every slot, one row for each document; documents without shingles have zeros."""
    weight = weights(count)
    earliest = np.full(docs * SLOTS, np.inf)
    winner = np.zeros(docs * SLOTS, np.uint64)
    slot = (shingle % np.uint64(SLOTS)).astype(np.int64)
    step = (mixed(shingle) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    time = np.zeros(len(shingle))
    for i in range(SLOTS):
        draw = (mixed(shingle ^ np.uint64(0xA5A5 + (i << 20))) >> np.uint64(11)).astype(np.float64)
        time = time - np.log((draw + 0.5) / 2.0**53) * SLOTS / ((SLOTS - i) * weight)
        at = doc * SLOTS + slot
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        winner[at[won]] = shingle[won]
        on = time < earliest.reshape(docs, SLOTS).max(1)[doc]
        doc, shingle, weight, time, step = doc[on], shingle[on], weight[on], time[on], step[on]
        slot = (slot[on] + step) % SLOTS
        if not len(doc):
            break
    return winner.reshape(docs, SLOTS)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two documents, each its sorted distinct shingles and their counts."""
    at = np.searchsorted(b[0], a[0])
    at[at == len(b[0])] = 0
    shared = b[0][at] == a[0] if len(b[0]) else np.zeros(len(a[0]), bool)
    if not shared.any():
        return 0.0
    all_x, all_y = weights(a[1]), weights(b[1])
    x, y = all_x[shared], all_y[at[shared]]
    only_a, only_b = all_x.sum() - x.sum(), all_y.sum() - y.sum()
    ratios, which = np.unique(x / y, return_inverse=True)
    whole = np.array([only_a + r * only_b + np.maximum(x, r * y).sum() for r in ratios])
    return float((x / whole[which]).sum())


def near_rows(one: tuple[np.ndarray, np.ndarray], many: list[tuple[np.ndarray, np.ndarray]], least: float) -> np.ndarray:
    """Which of ``many`` documents have a similarity of ``least`` or more to ``one``, in one sweep over their shingles.

    Where shared shingles have equal weights, the similarity is the shared over
    the joint weight; the few other documents are compared one by one.
    """
    ends = np.cumsum([len(m[0]) for m in many])
    starts = np.r_[0, ends[:-1]]
    shingle, weight = np.concatenate([m[0] for m in many]), weights(np.concatenate([m[1] for m in many]))
    own = weights(one[1])
    at = np.minimum(np.searchsorted(one[0], shingle), len(one[0]) - 1)
    shared = one[0][at] == shingle
    common = np.add.reduceat(np.where(shared, weight, 0.0), starts)
    near = common >= least * (own.sum() + np.add.reduceat(weight, starts) - common) - 1e-9
    uneven = np.logical_or.reduceat(shared & (own[at] != weight), starts)
    for i in np.flatnonzero(uneven):
        near[i] = probability_jaccard(one, many[i]) >= least
    return near
