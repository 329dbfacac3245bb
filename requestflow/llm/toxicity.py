"""Toxic spans and document scores from a linear-chain conditional random field.

Training labels are given per document, so tokens are labelled first: a word,
or the beginning of a word, counts as offending if it occurs in many different
contexts of toxic documents and hardly ever in clean ones. Contexts and not
documents are counted, because copies of one toxic document would otherwise
make all its rare words look toxic. The field learns from these tokens. For
every word of every text, its forward-backward marginal is the probability of
being offensive. A document's score weighs the highest of them, their sum and
the number of words, with weights learned on the whole texts of documents the
field has not seen, and corrected for the share of toxic documents among all labels.

The model is fitted on a bounded sample: ``DOCUMENTS`` labelled documents of
either label. The field learns from ``WINDOWS`` runs of ``WINDOW`` words from each.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from requestflow.llm.batches import list_column, map_batches, slices, texts
from requestflow.llm.chain import fit, marginals
from requestflow.llm.logistic import Logistic, fit_logistic, sigmoid

DOCUMENTS, WINDOWS, WINDOW = 1500, 40, 25
STARTS = (3, 4, 5, 6, 7, 8)
ROUNDS = 3
REMEMBERED = 250_000
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word and its proper beginnings, in lower case."""
    word = word.lower()
    return [f"={word}", *(word[:n] for n in STARTS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of word features, of neighbouring states and of the offending state itself."""

    weights: dict[str, float]
    pairs: np.ndarray
    bias: float
    whole: Logistic

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))


def document_measures(p: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What a document's score rests on, from the marginals of texts that end at ``ends``; each has a word."""
    starts = np.r_[0, ends[:-1]]
    high = np.clip(np.maximum.reduceat(p, starts), 1e-6, 1 - 1e-6)
    total = np.add.reduceat(p, starts)
    return np.column_stack([np.log(high / (1 - high)), np.log(total + 1e-3), np.log(ends - starts)])


class _Scores(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.model.word_score(word)
        return value


class _Reader:
    """Gives the marginal of every word of some texts, and where each text's words end."""

    def __init__(self, model: ToxicityModel):
        self.known, self.pairs = _Scores(model), model.pairs

    def __call__(self, whole: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        words = [WORD.findall(t) for t in whole]
        ends = np.cumsum([0, *map(len, words)])
        scores = np.fromiter((self.known[w] for ws in words for w in ws), float, ends[-1])
        first = np.zeros(ends[-1] + 1, bool)
        first[ends[:-1]] = True
        return whole, ends, marginals(scores, first[:-1], self.pairs)


def sample_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Up to ``DOCUMENTS`` documents of either label as ``doc``, ``toxic`` and ``text``, and how many have each label."""
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id", F.lit(3))
    chosen = [known.filter(F.col("toxic") == t).orderBy(order, "doc_id").limit(DOCUMENTS) for t in (0, 1)]
    # of bounded size: DOCUMENTS rows of either label
    chosen = F.broadcast(chosen[0].union(chosen[1]).select(F.col("doc_id").alias("_id"), "toxic"))
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
    return rows.select(F.xxhash64("doc_id").alias("doc"), "toxic", "text"), (counts.get(0, 0), counts.get(1, 0))


def sample_windows(rows: DataFrame) -> pa.Table:
    """Rows of ``doc``, ``toxic`` and ``words`` from the sampled documents, up to the bounds above."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            out = []
            for doc, toxic, text in zip(*(rows.column(c).to_pylist() for c in ("doc", "toxic", "text"))):
                words = WORD.findall(text or "")
                starts = list(range(0, len(words), WINDOW))
                starts.sort(key=lambda i: zlib.crc32(f"{i} {words[i]}".encode()))
                out += [(doc, toxic, " ".join(words[i : i + WINDOW])) for i in starts[:WINDOWS]]
            kinds = {"doc": pa.int64(), "toxic": pa.int32(), "words": pa.string()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds.values())], list(kinds))

    sample = map_batches(rows, run, "doc bigint, toxic int, words string").toArrow()
    return sample.sort_by([("doc", "ascending"), ("words", "ascending")])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the field on ``labels`` (``doc_id``, ``toxic``); without toxic rows, nothing counts as offending.

    A third of the documents is kept back for the weights of the document's
    score, unless there are too few for both labels on either side.
    """
    documents, label_counts = sample_documents(docs, labels)
    sample = sample_windows(documents)
    toxic_row = np.array(sample["toxic"].to_pylist(), np.int64)
    rows = [w.split(" ") for w in sample["words"].to_pylist()]
    words = [w for row in rows for w in row]
    if not toxic_row.any():
        return ToxicityModel({}, np.zeros((2, 2)), -10.0, Logistic(np.zeros(3), -10.0))
    doc = sample["doc"].to_numpy()
    lengths = np.array([len(r) for r in rows])
    kept_back = doc % 3 == 0
    divided = all(len(np.unique(toxic_row[side])) == 2 for side in (kept_back, ~kept_back))
    kept_back &= divided
    toxic = np.repeat(toxic_row, lengths)
    first = np.zeros(len(words), bool)
    first[np.r_[0, np.cumsum(lengths)[:-1]]] = True

    number: dict[str, int] = {"": 0}
    by_word: dict[str, list[int]] = {}
    for w in words:
        if w not in by_word:
            ids = [number.setdefault(f, len(number)) for f in word_features(w)]
            by_word[w] = ids + [0] * (1 + len(STARTS) - len(ids))
    features = np.array([by_word[w] for w in words])
    word_id = features[:, 0]
    context = np.r_[0, word_id[:-1]] * len(number) + np.r_[word_id[1:], 0]

    counts = []
    for t in (0, 1):
        at = (toxic == t) & ~np.repeat(kept_back, lengths)
        pairs = np.column_stack([features[at].ravel(), np.repeat(context[at], features.shape[1])])
        pairs = pairs[np.lexsort(pairs.T)]
        fresh = np.r_[True, (pairs[1:] != pairs[:-1]).any(1)] if len(pairs) else np.zeros(0, bool)
        counts.append(np.bincount(pairs[fresh, 0], minlength=len(number)))
    clean_n, toxic_n = counts
    scale = max(1, (toxic == 1).sum()) / max(1, (toxic == 0).sum())
    enough = max(3, 0.01 * min(DOCUMENTS, len(np.unique(doc[toxic_row == 1]))))
    offending = (toxic_n >= enough) & (clean_n * scale <= 0.05 * toxic_n)
    offending[0] = False
    state = (offending[features].any(1) & (toxic == 1)).astype(np.int64)

    row_of = np.repeat(np.arange(len(rows)), lengths)
    marked = np.bincount(row_of, state, len(rows)) > 0
    others = np.flatnonzero(~marked & ~kept_back)
    chosen = marked & ~kept_back
    chosen[others[:: max(1, len(others) // max(2000, marked.sum()))]] = True
    for _ in range(ROUNDS):  # rows that the last round took for offending wrongly join the next
        taken = chosen[row_of]
        weights, pair_scores, bias = fit(features[taken], len(number), state[taken], first[taken])
        p = marginals(weights[features].sum(1) + bias, first, pair_scores)
        chosen[row_of[(p > 0.2) & (state == 0) & (toxic == 0)]] = True
        chosen &= ~kept_back
    kept = {f: float(weights[i]) for f, i in number.items() if i and abs(weights[i]) > 1e-2}

    model = ToxicityModel(kept, pair_scores, float(bias), Logistic(np.zeros(3), 0.0))
    return replace(model, whole=_document_weights(documents.filter("doc % 3 = 0") if divided else documents, model, label_counts))


def _document_weights(documents: DataFrame, model: ToxicityModel, label_counts: tuple[int, int]) -> Logistic:
    """Weights of a document's score, learned from whole texts; only their three measures are collected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _Reader(model)
        for rows in slices(batches, "text"):
            _, ends, p = read(texts(rows, "text"))
            some = np.flatnonzero(np.diff(ends))
            measures = document_measures(p, ends[some + 1]) if len(some) else np.zeros((0, 3))
            columns = [rows.column("doc").take(pa.array(some)), rows.column("toxic").take(pa.array(some)), *map(pa.array, measures.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "toxic", "a", "b", "c"])

    found = map_batches(documents, run, "doc bigint, toxic int, a double, b double, c double").toArrow()
    found = found.sort_by([(c, "ascending") for c in found.column_names])
    toxic = found["toxic"].to_numpy()
    whole = fit_logistic(np.column_stack([found[c].to_numpy() for c in "abc"]), toxic.astype(float))
    clean_n, toxic_n = np.bincount(toxic, minlength=2)
    if not (clean_n and toxic_n):
        return whole
    sampled, real = toxic_n / clean_n, label_counts[1] / label_counts[0]
    return replace(whole, bias=whole.bias + float(np.log(real / sampled)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``key``, ``score`` (0 to 1) and ``spans``, the offending stretches of every whole text.

    ``spans`` holds start and end in characters. Null, empty and wordless
    texts score 0 and have no spans. Every row gives one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _Reader(model)
        for rows in slices(batches, text):
            whole, ends, p = read(texts(rows, text))
            total = np.zeros(len(whole))
            some = np.flatnonzero(np.diff(ends))
            if len(some):
                total[some] = sigmoid(model.whole.logit(document_measures(p, ends[some + 1])))
            found = []
            for t, a, b in zip(whole, ends, ends[1:]):
                bad = np.flatnonzero(p[a:b] >= 0.5)
                spans = [m.span() for m in WORD.finditer(t)] if len(bad) else []
                found.append(np.array([x for i in bad for x in spans[i]], np.int64))
            flat = list_column(found, pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(key), pa.array(total, pa.float64()), flat], [key, "score", "spans"])

    out = StructType([docs.schema[key]]).add("score", "double").add("spans", ArrayType(LongType()))
    return map_batches(docs.select(key, text), run, out)
