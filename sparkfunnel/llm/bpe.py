"""Byte-pair encoding and decoding with batched merge rounds.

The vocabulary file is a public tokenizer in JSON form whose words end in ``</w>``.  Texts are
normalised and split into pieces as the file prescribes; the pieces that a task has not met before
are then encoded together.  Their symbols lie in one flat array.  Each round looks up the rank of
every adjacent pair by binary search over the sorted pair keys, takes the lowest rank of each piece,
and merges all its occurrences at once, until no piece has a mergeable pair left.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sparkfunnel.llm.arrays import blocks, frees_memory, words

WORD_END = "</w>"
#: White space beyond ASCII, as Unicode defines it.
_WIDE_SPACE = re.compile("[\x85\xA0  -     　]")
#: The pieces of words; the blanks that separate the words are found as well.
_PIECE = regex.compile(r" |'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|[\x1C-\x1F]+")
_NOT_NEWLINE = np.arange(256) != 0x0A
#: Bytes of text encoded together.
_TOGETHER = 1 << 20
#: Words remembered by a task; beyond it, it starts anew.
_REMEMBERED = 300_000


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every run, one after the other."""
    shift = starts - np.cumsum(lengths) + lengths
    return np.repeat(shift, lengths) + np.arange(lengths.sum())


class _Ragged:
    """A growing array of runs of numbers."""

    def __init__(self, dtype):
        self.values = np.zeros(1 << 16, dtype)
        self.edges = np.zeros(1, np.int64)

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        used = int(self.edges[-1])
        while used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.values[used:used + len(values)] = values
        self.edges = np.concatenate([self.edges, used + np.cumsum(lengths)])

    def take(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen runs, one after the other, and their lengths."""
        lengths = self.edges[runs + 1] - self.edges[runs]
        return self.values[_runs(self.edges[runs], lengths)], lengths


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: printable Latin-1 bytes
    stand for themselves, the others for the characters from U+0100 on, in order."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[str]:
    offsets = pa.array(np.append(0, np.cumsum(lengths)))
    flat = pa.py_buffer(data[_runs(starts, lengths)])
    return pa.LargeStringArray.from_buffers(len(starts), offsets.buffers()[1], flat).to_pylist()


class BpeCodec:
    """Encodes and decodes with one vocabulary file; built once in each Python worker."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**ids, **self.special}.items()}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        letters = byte_characters()
        self._inner = np.array([ids[c] for c in letters], np.int64)
        self._last = np.array([ids[c + WORD_END] for c in letters], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self._size = 1 + max(self.tokens)
        keys = np.array([ids[a] * self._size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        names = [f"{self.tokens.get(i, '')} ".encode() for i in range(self._size)]
        self._names = _Ragged(np.uint8)
        self._names.append(np.frombuffer(b"".join(names), np.uint8), np.fromiter(map(len, names), np.int64, self._size))
        self._forget()

    def _forget(self) -> None:
        """Start with the special tokens only; each stands as an upper-case word, which no text has."""
        self._ids = _Ragged(np.int64)
        self._ids.append(np.array([*self.special.values()], np.int64), np.ones(len(self.special), np.int64))
        self._known = {self._hash(t.upper()): k for k, t in enumerate(self.special)}

    @staticmethod
    def _hash(word: str) -> int:
        data = np.frombuffer(word.encode(), np.uint8)
        return int(words(data, np.array([0, len(data)])).hashes[0])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, by binary search; the number of merges if a pair has none."""
        key = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], len(self._ranks))

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array and the number of ids of each piece.  ``data`` has
        the pieces' bytes one after the other; no piece is empty."""
        none = len(self._ranks)
        ends = np.cumsum(lengths) - 1
        symbols = self._inner[data]
        symbols[ends] = self._last[data[ends]]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), none)
        rank[ends] = none
        done_ids, done_owner = [], []
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            keep = lowest < none
            done_ids.append(symbols[~keep])
            done_owner.append(owner[~keep])
            places = np.flatnonzero(keep & (rank == lowest))
            # in a run of overlapping pairs (a a a) every other one merges, from the left
            fresh = np.append(True, np.diff(places) > 1)[:len(places)]
            begun = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - begun) % 2 == 0]
            symbols[places] = self._merged[rank[places]]
            last = np.append(owner[1:] != owner[:-1], True)  # of its piece
            last[places] = last[places + 1]
            changed = np.zeros(len(symbols), bool)
            changed[places] = True
            changed[np.maximum(places - 1, 0)] = True
            changed[np.maximum(places - 2, 0)] = True  # the left neighbour, where the one between has merged away
            keep[places + 1] = False
            symbols, owner, rank, last, changed = (x[keep] for x in (symbols, owner, rank, last, changed))
            rank[last] = none
            again = np.flatnonzero(changed & ~last)
            rank[again] = self._rank(symbols[again], symbols[again + 1])
        ids, owner = np.concatenate([*done_ids, symbols]), np.concatenate([*done_owner, owner])
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))

    def _learn(self, new: list[str]) -> None:
        """Encode distinct words that were not met before; a word is one or more pieces."""
        found = "\n".join(_PIECE.findall(" ".join(new))).encode("utf-8", "surrogatepass")
        data = np.frombuffer(found, np.uint8)
        pieces = words(data, np.array([0, len(data)]), _NOT_NEWLINE)
        blank = data[pieces.starts] == 0x20
        owner = np.cumsum(blank)[~blank]
        _, one, same = np.unique(pieces.hashes[~blank], return_index=True, return_inverse=True)
        starts = pieces.starts[~blank][one]
        lengths = pieces.ends[~blank][one] - starts
        distinct = _Ragged(np.int64)
        distinct.append(*self.merge(data[_runs(starts, lengths)], lengths))
        ids, sizes = distinct.take(same)
        self._ids.append(ids, np.bincount(owner, sizes, len(new)).astype(np.int64))

    def normalized(self, text: str) -> str:
        """Composed and lower-cased text with ASCII white space only; special tokens in upper case."""
        if any(t in text for t in self.special):
            marks = self._special.findall(text)
            rest = [*map(self.normalized, self._special.split(text))]
            return "".join(f"{part} {mark.upper()} " for part, mark in zip(rest, marks)) + rest[-1]
        # letter by letter: a sigma that ends a word is lowered like any other
        return _WIDE_SPACE.sub(" ", unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bytes]]:
        """The ids of each text, and the decoded text in UTF-8: its tokens joined by single spaces."""
        column = pa.array([*map(self.normalized, texts)], pa.large_string())
        for _, _, data, at in blocks(column, _TOGETHER):
            if len(self._known) > _REMEMBERED:
                self._forget()
            found = words(data, at)
            hashes, one, same = np.unique(found.hashes, return_index=True, return_inverse=True)
            slots = np.fromiter(map(self._known.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
            new = np.flatnonzero(slots < 0)
            if len(new):
                slots[new] = len(self._known) + np.arange(len(new))
                self._known.update(zip(hashes[new].tolist(), slots[new].tolist()))
                lengths = found.ends[one[new]] - found.starts[one[new]]
                self._learn(_strings(data, found.starts[one[new]], lengths))
            ids, sizes = self._ids.take(slots[same])
            text, widths = self._names.take(ids)
            tokens = np.append(0, np.cumsum(sizes))[found.first].tolist()
            chars = np.append(0, np.cumsum(widths))[tokens].tolist()
            ids, text = ids.astype("<u4"), text.tobytes()
            for k in range(len(at) - 1):
                yield ids[tokens[k]:tokens[k + 1]], text[chars[k]:max(chars[k], chars[k + 1] - 1)]

    def decode(self, ids) -> str:
        """Tokens joined by single spaces, special ones included."""
        return " ".join(self.tokens[i] for i in ids)


def vocabulary_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _apply(docs: DataFrame, path: str, text_col: str, added: list[T.StructField], row) -> DataFrame:
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop(*(f.name for f in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(shared.value)
        for batch in batches:
            step = max(1, int(len(batch) * _TOGETHER / max(1, batch.column(text_col).nbytes)))
            for k in range(0, len(batch), step):
                part = batch.slice(k, step)
                texts = [t or "" for t in part.column(text_col).to_pylist()]
                new = [*zip(*(row(ids, decoded) for ids, decoded in codec.encode(texts)))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(v, to_arrow_type(f.dataType)) for v, f in zip(new, added))],
                    [*part.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(frees_memory(run), T.StructType([*docs.schema.fields, *added]))


def encode_texts(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the ids turned back into text) to ``docs``;
    columns of these names are replaced.  A null text counts as empty: no ids, empty text."""
    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return _apply(docs, path, text_col, added, lambda ids, decoded: (ids.astype(np.int32), decoded.decode()))


def encoding_digests(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the SHA-256 of the ids (little-endian, 32 bits each) and of the decoded
    text, to compare encodings without storing them; columns of these names are replaced."""
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
             T.StructField("decoded_sha256", T.StringType())]
    return _apply(docs, path, text_col, added, lambda ids, decoded: (
        len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return encoding_digests(docs, vocabulary_file()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
