"""BPE encoding and decoding with forced-boundary splitting.

A pair of adjacent bytes that occurs inside no vocabulary token can never be
merged, so a token boundary certainly lies between them. Words are cut at all
such pairs, the fragments are encoded on their own, and the ids are joined.
Pieces and words repeat often, so most are encoded once per worker.

Works with tokenizer files whose model is a byte-level BPE over split words;
ids and decoded text are those of the ``tokenizers`` library without added
special tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from requestflow.llm.batches import list_column, map_batches, slices, texts

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Remembered pieces are dropped beyond this number, to bound a worker's memory.
REMEMBERED = 500_000
#: Fragments of up to this many characters are merged by scanning.
SHORT = 50
#: Token ids are below 2 ** ID_BITS, so a pair of them, or a rank and an id, fits one number.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
#: Stands for a pair that is never merged; higher than every rank.
NEVER = 1 << 62


class _Memory(dict):
    """Results of ``compute`` by key. When full, those not asked for lately are dropped."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class FragmentEncoder:
    """Encodes texts with the tokenizer that a JSON text describes."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] is not None or model["continuing_subword_prefix"]:
            raise ValueError("a BPE tokenizer without decoder and subword prefix is needed")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must match the text as it is")
        library = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.plain_words = _plain_splitter(spec)
        end = model["end_of_word_suffix"] or ""
        vocab = dict(model["vocab"])
        self.inner = {t: i for t, i in vocab.items() if len(t) == 1}
        self.last = {t.removesuffix(end): i for t, i in vocab.items() if t.endswith(end) and len(t) == 1 + len(end)}
        self.merges = {}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        for rank, (a, b) in enumerate(pairs):
            self.merges[vocab[a] << ID_BITS | vocab[b]] = rank << ID_BITS | vocab[a + b]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = (t.removesuffix(end) for t in vocab)
        self.joined = {t[i : i + 2] for t in plain for i in range(len(t) - 1)}
        self.pieces = re.compile(f"[^{WHITE_SPACE}]+")
        marks = "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        self.marks = re.compile(f"({marks})") if marks else None
        self.by_piece = _Memory(self._encode_piece)
        self.by_word = _Memory(self._encode_word)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts = self.marks.split(text) if self.marks else [text]
        ids = []
        for part in parts:
            if part in self.added:
                ids.append(_packed([self.added[part]]))
            else:
                ids.extend(map(self.by_piece.__getitem__, self.pieces.findall(part)))
        return np.frombuffer(b"".join(ids), np.int32)

    def _encode_piece(self, piece: str) -> bytes:
        """Normalising and word splitting never look across white space, so a piece stands on its own."""
        if self.plain_words and piece.isascii() and piece.isprintable():
            words = self.plain_words(piece)
        else:
            text = self.normalizer.normalize_str(piece) if self.normalizer else piece
            words = [word for word, _ in self.splitter.pre_tokenize_str(text)]
        return b"".join(map(self.by_word.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        """Cuts a word where no token can cross and joins the ids of its fragments."""
        symbols = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]
        ids, start = [], 0
        for i in range(1, len(word)):
            if word[i - 1 : i + 1] not in self.joined:
                ids += self._merge(symbols[start:i])
                start = i
        return _packed(ids + self._merge(symbols[start:]))

    def _merge(self, parts: list[int]) -> list[int]:
        """Joins the best-ranked pair of ids, leftmost first, until no pair has a rank."""
        if len(parts) <= SHORT:
            return self._merge_short(parts)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        find = self.merges.get
        heap = [(m, i, p) for i, p in enumerate(zip(parts, parts[1:])) if (m := find(p[0] << ID_BITS | p[1])) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(parts) or parts[i] != pair[0] or parts[j] != pair[1]:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = merged & ID_MASK, -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts):
                    near = (parts[a], parts[b])
                    if (m := find(near[0] << ID_BITS | near[1])) is not None:
                        heapq.heappush(heap, (m, a, near))
        return [p for p in parts if p >= 0]

    def _merge_short(self, parts: list[int]) -> list[int]:
        """The same by scanning all pairs for each merge, which is quicker than a heap while they are few."""
        find = self.merges.get
        found = [find(a << ID_BITS | b, NEVER) for a, b in zip(parts, parts[1:])]
        while found and (best := min(found)) != NEVER:
            i = found.index(best)
            parts[i] = best & ID_MASK
            del parts[i + 1], found[i]
            if i:
                found[i - 1] = find(parts[i - 1] << ID_BITS | parts[i], NEVER)
            if i < len(found):
                found[i] = find(parts[i] << ID_BITS | parts[i + 1], NEVER)
        return parts


def _packed(ids: list[int]) -> bytes:
    """Ids as four bytes each, which are joined quickly and take little memory."""
    return array("i", ids).tobytes()


def _plain_splitter(spec: dict) -> Callable[[str], list[str]] | None:
    """Normalises and splits printable ASCII text as the tokenizer does; None if it has other steps than known here."""
    steps = [s for part in ("normalizer", "pre_tokenizer") for s in _steps(spec[part])]
    kinds = [s["type"] for s in steps]
    if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
        return None
    replace, split, to_bytes = steps[1], steps[3], steps[4]
    if replace["pattern"] != {"Regex": r"\s+"} or (split["behavior"], split["invert"]) != ("Removed", True):
        return None
    if "Regex" not in split["pattern"] or to_bytes["add_prefix_space"] or to_bytes["use_regex"]:
        return None
    find = regex.compile(split["pattern"]["Regex"]).findall
    return lambda text: find(text.lower())


def _steps(part: dict | None) -> list[dict]:
    """The single steps of a tokenizer's normaliser or splitter."""
    if part is None:
        return []
    return part.get("normalizers") or part.get("pretokenizers") or [part]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> FragmentEncoder:
    """One encoder per worker process, with what it remembers."""
    return FragmentEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def _tokens(tokenizer_json: str) -> np.ndarray:
    """The tokens by id, None for ids that the tokenizer lacks."""
    spec = json.loads(tokenizer_json)
    if spec["decoder"] is not None:
        raise ValueError("a tokenizer without decoder is needed")
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return np.array([by_id.get(i) for i in range(max(by_id) + 1)], object)


def decode_ids(tokens: np.ndarray, ids: np.ndarray) -> str:
    """The tokens of the ids, joined by a space; ids outside the vocabulary are left out."""
    known = ids[(ids >= 0) & (ids < len(tokens))]
    return " ".join([t for t in tokens[known] if t is not None])


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``key`` and ``token_ids`` for every whole text; null and empty texts have no tokens.

    Every row gives one row, repeated ones too. The tokenizer file is read
    here and sent along with the tasks.
    """
    spec = _read(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for rows in slices(batches, text):
            ids = list_column([encoder.encode(t) for t in texts(rows, text)], pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column(key), ids], [key, "token_ids"])

    out = StructType([docs.schema[key], StructField("token_ids", ArrayType(IntegerType()))])
    return map_batches(docs.select(key, text), run, out)


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Puts ``decoded`` in place of ``token_ids``: the text that the library's ``decode`` makes of them.

    Null gives an empty text. Other columns are carried along.
    """
    spec = _read(tokenizer_file)
    others = [c for c in encoded.columns if c not in ("token_ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(spec)
        for rows in slices(batches, "token_ids"):
            ids = rows.column("token_ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            decoded = pa.array([decode_ids(tokens, values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*map(rows.column, others), decoded], [*others, "decoded"])

    out = StructType([*(encoded.schema[c] for c in others), StructField("decoded", StringType())])
    return map_batches(encoded.select(*others, "token_ids"), run, out)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
