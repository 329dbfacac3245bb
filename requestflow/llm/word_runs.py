"""Periodic runs of words: stretches in which the same few words, or whole passages, repeat back to back.

Online dyadic square catching. A text is read word by word. Whenever a block
of 2, 4, 8, ... words is complete, a catcher takes the place of the one before
it of this size. It waits for the block's last word to come back after half a
block's length or more. When it does, the words since then are compared with
as many before them; if they are equal, they are a square, a passage followed
by itself. The square grows word by word into a run until a word breaks the
period.

In a run of four periods, some block of the size that serves its period ends
late enough to have a whole period before it, and early enough to have one
after it, so the run is caught. Passages are compared by fingerprints in
constant time, and word by word when a run opens. Few runs can grow at a time,
so the work grows nearly in step with the text, also when one word repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from requestflow.llm.batches import map_batches, slices

MODULUS, BASE = (1 << 61) - 1, 1_000_003 * 998_244_353
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def periodic_runs(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of ``repeats`` periods and ``shortest`` words at least.

    ``repeats`` is 4 or more. A run is as long as its period lasts. They come by start, then period.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than 4 periods may be missed")
    same = _SamePassages(words)
    catchers: dict = {}  # last word of a block -> size and end of the newest blocks that end with it
    growing: dict[int, int] = {}  # period -> start of a run that reaches the last word
    runs = []

    def close(period: int, end: int) -> None:
        start = growing.pop(period)
        if end - start >= max(shortest, repeats * period):
            runs.append((start, end - start, period))

    for n, word in enumerate(words, 1):
        if growing:
            for period in [q for q in growing if words[n - 1 - q] != word]:
                close(period, n - 1)
        if word in catchers:
            for size, end in catchers[word].items():
                q = n - end
                if 2 * q < size or 2 * q > n or words[n - q] != words[n - 2 * q]:
                    continue
                if any(q % p == 0 and start <= n - 2 * q for p, start in growing.items()):
                    continue  # part of a run with this or a shorter period
                if same(n - 2 * q, n - q, q):
                    start = n - q
                    while start and words[start - 1] == words[start - 1 + q]:
                        start -= 1
                    if n - start >= 2 * q:
                        growing[q] = start
        size = 2
        while not n % size:
            if n > size:
                del catchers[words[n - size - 1]][size]
            catchers.setdefault(word, {})[size] = n
            size *= 2
    for period in list(growing):
        close(period, len(words))
    return sorted(runs, key=lambda r: (r[0], r[2]))


class _SamePassages:
    """Tells whether two passages of a text have the same fingerprint; equal ones always do."""

    def __init__(self, words: list):
        self.words, self.codes, self.sums, self.powers = words, {}, [0], [1]

    def __call__(self, a: int, b: int, length: int) -> bool:
        sums, powers = self.sums, self.powers
        for word in self.words[len(sums) - 1 : max(a, b) + length]:
            code = self.codes.setdefault(word, len(self.codes) + 1)
            sums.append((sums[-1] * BASE + code) % MODULUS)
            powers.append(powers[-1] * BASE % MODULUS)
        return not (sums[a + length] - sums[b + length] - (sums[a] - sums[b]) * powers[length]) % MODULUS


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words, each run cut down to its first period."""
    if not runs:
        return words
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return [word for word, keep in zip(words, kept) if keep]


def find_word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Rows of ``key``, ``runs`` and ``collapsed`` for every whole text.

    Words are parted by spaces and the control characters 9 to 13, and compared
    exactly. ``runs`` lists start (word number from 0), length and period;
    ``collapsed`` is the text with each run cut down to its first period, words
    joined by one space. A null text counts as empty: no runs and an empty
    text. Every row gives one row, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            found, collapsed = [], []
            for value in rows.column(text).cast(pa.binary()).to_pylist():
                words = (value or b"").split()
                runs = periodic_runs(words, repeats, shortest)
                found.append([dict(zip(RUN.names, r)) for r in runs])
                collapsed.append(b" ".join(without_repeats(words, runs)))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
            columns = [rows.column(key), pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "runs", "collapsed"])

    out = StructType([docs.schema[key], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return map_batches(docs.select(key, text), run, out)
