"""How the tokens of two tokenizers line up, and which pairs belong together across a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the two are linked, and
the tokens since the previous such place form a group.  How often a pair of ids is linked needs counts over
all documents, which are gathered outside of memory:

1. Every task writes its pair-document records as runs: one per radix partition (a share of the second
   tokenizer's ids) and block of documents, sorted by second id, first id and document, compressed with zstd.
2. Runs of a partition are merged through a heap, in slices of bounded size and then over all slices, which
   sums the links of each pair.  As pairs come ordered by their second id, the highest count of each id is
   known as soon as its pairs have passed.
3. The runs are read once more, now with the counts at hand, and give every document its share.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfunnel.llm.bpe import byte_characters, vocabulary_file
from sparkfunnel.sources.writers import stored

#: Radix partitions of the second tokenizer's ids.
PARTITIONS = 16
#: Bytes of text whose records form one run per partition.
BLOCK = 4 << 20
#: Bytes of compressed runs that one task merges.
SLICE = 64 << 20
#: Pairs unpacked at a time from each run that is merged.
_CHUNK = 1 << 13
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space so long that the fast encoder runs out of stack.
_LONG_BLANK = re.compile(r"\s{4096}")


class ByteTokens:
    """A byte-level BPE vocabulary in JSON form.  Special tokens in a text are ordinary text."""

    def __init__(self, spec: str):
        vocabulary = json.loads(spec)
        special = {t["content"] for t in vocabulary["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_characters())}
        self.bytes = {i: bytes(map(byte.__getitem__, t)) for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        # ids of such vocabularies follow the order of merges, so they serve as ranks
        self._fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks={t: i for i, t in self.bytes.items()}, special_tokens={})
        self._spec, self._slow = spec, None

    def encode(self, text: str) -> list[int]:
        if len(text) < 4096 or not _LONG_BLANK.search(text):
            return self._fast.encode_ordinary(text)
        if self._slow is None:
            self._slow = Tokenizer.from_str(self._spec)
            self._slow.encode_special_tokens = True
        return self._slow.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A SentencePiece model with byte fallback; it puts a space before the text."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte = lambda i: bytes([int(self._model.id_to_piece(i)[3:-1], 16)])
        text = lambda i: self._model.id_to_piece(i).replace("▁", " ").encode()
        self.bytes = {i: byte(i) if self._model.is_byte(i) else text(i) for i in range(self._model.vocab_size())}

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


class _Side:
    """Ids of one tokenizer over a block of documents, and the byte at which each ends."""

    def __init__(self, ids: list[list[int]], widths: np.ndarray):
        self.count = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter((i for own in ids for i in own), np.int64, int(self.count.sum()))
        self.ends = np.cumsum(widths[self.ids])

    def cut(self, ends: np.ndarray) -> None:
        """Cut into groups that end at the bytes ``ends``."""
        self.last = np.searchsorted(self.ends, ends)
        self.edges = np.append(0, self.last + 1)
        self.group = np.repeat(np.arange(len(ends)), np.diff(self.edges))


def _digits(size: int) -> np.ndarray:
    """The decimal digits of every number below ``size``, filled up with zero bytes, and a byte more."""
    width = len(str(size))
    return np.array([str(i).encode() for i in range(size)], f"S{width + 1}").view(np.uint8).reshape(size, width + 1)


def _written(first: _Side, second: _Side, group_ends: np.ndarray, digits: np.ndarray) -> list[str]:
    """The groups of every document as text, such as ``1,2|7;3|8,9``."""
    text = np.zeros((len(first.ids) + len(second.ids), digits.shape[1]), np.uint8)
    for side, before, close in ((first, second.edges[first.group], "|"), (second, first.edges[second.group + 1], ";")):
        place = np.arange(len(side.ids)) + before
        text[place] = digits[side.ids]
        text[place, -1] = ord(",")
        text[place[side.last], -1] = ord(close)
    tokens = first.edges[group_ends] + second.edges[group_ends]
    used = text != 0
    at = np.append(0, np.cumsum(used.sum(1)))[tokens].tolist()
    flat = text[used].tobytes().decode("ascii")
    return [flat[a:b - 1] for a, b in zip([0, *at], at)]


class Aligner:
    """Aligns blocks of texts with two tokenizers; built once in each Python worker."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self.tokenizers = first, second
        self.size = 1 + max(*first.bytes, *second.bytes)
        self._widths = [np.array([len(t.bytes.get(i, b"")) for i in range(self.size)]) for t in self.tokenizers]
        self._digits = _digits(self.size)

    def _tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers, none if either changes the text's bytes."""
        if text:
            data = f" {text}".encode()
            first, second = self.tokenizers
            ids = first.encode(f" {text}"), second.encode(text)
            if all(b"".join(map(t.bytes.__getitem__, own)) == data for t, own in zip(self.tokenizers, ids)):
                return ids
        return [], []

    def align(self, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Per text the counts of tokens and links and its written groups; and per link the document's
        place and the pair, as ``second id * size + first id``."""
        first, second = (_Side(ids, w) for ids, w in zip(zip(*map(self._tokens, texts)), self._widths))
        shared = np.intersect1d(first.ends, second.ends, assume_unique=True)
        for side in (first, second):
            side.cut(shared)
        pairs = second.ids[second.last] * self.size + first.ids[first.last]
        groups = np.searchsorted(first.last, np.cumsum(first.count))  # up to the end of each text
        links = np.diff(groups, prepend=0)
        some = np.flatnonzero(links)
        written = np.full(len(texts), "", object)
        if len(some):
            written[some] = _written(first, second, groups[some], self._digits)
        rows = {"n_a": first.count, "n_b": second.count, "n_groups": links, "n_links": links, "groups": written}
        return rows, np.repeat(np.arange(len(texts)), links), pairs


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(np.concatenate([a.astype(np.int64).view(np.uint8).reshape(-1, 8).T.ravel() for a in arrays]).tobytes(), 1)


def _unpack(data: bytes, count: int) -> np.ndarray:
    """The ``count`` arrays of equal length packed by ``_pack``; bytes of one weight lie together."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(count, 8, -1)
    return planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]


def _chunks(keys: np.ndarray, *values: np.ndarray) -> list[bytes]:
    """Sorted keys in steps, with their values, in packed chunks."""
    return [_pack(np.diff(keys[k:k + _CHUNK], prepend=0), *(v[k:k + _CHUNK] for v in values)) for k in range(0, len(keys), _CHUNK)]


def _read_chunks(chunks: Iterable[bytes], values: int) -> Iterator[np.ndarray]:
    for chunk in chunks:
        found = _unpack(chunk, values + 1)
        found[0] = np.cumsum(found[0])
        yield found


def _whole(chunks: Iterable[bytes], values: int) -> np.ndarray:
    return np.concatenate([np.zeros((values + 1, 0), np.int64), *_read_chunks(chunks, values)], axis=1)


def runs_of(pairs: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple[int, list[bytes], bytes]]:
    """The records of one block as ``partition, pairs, records``: links per pair in key order, and for
    every document of each pair its place and links."""
    documents = int(places.max(initial=0)) + 1
    record, links = np.unique(pairs * documents + places, return_counts=True)
    pair, place = np.divmod(record, documents)
    part = pair // size % PARTITIONS
    for k in np.unique(part).tolist():
        own = np.flatnonzero(part == k)
        keys, first, holders = np.unique(pair[own], return_index=True, return_counts=True)
        yield k, _chunks(keys, np.add.reduceat(links[own], first), holders), _pack(place[own], links[own])


def merged(runs: list[Iterable[bytes]], values: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs through a heap: every pair once, in order, with its links over all runs.  Of each run one
    chunk is unpacked at a time."""
    def entries(run: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        for chunk in _read_chunks(run, values):
            yield from zip(chunk[0].tolist(), chunk[1].tolist())

    def sums() -> Iterator[tuple[int, int]]:
        for key, same in groupby(heapq.merge(*map(entries, runs)), itemgetter(0)):
            yield key, sum(n for _, n in same)

    found = np.fromiter(sums(), np.dtype((np.int64, 2)))
    return found[:, 0], found[:, 1]


_ROW = ("doc_id {id}, block long, place int, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "part int, pairs array<binary>, records binary")


def _align(docs: DataFrame, first_path: str, second_path: str, digest: bool) -> DataFrame:
    """Documents with their counts and groups, and in rows of their own the runs of every block."""
    spark = docs.sparkSession
    with open(first_path, encoding="utf-8") as f, open(second_path, "rb") as g:
        shared = spark.sparkContext.broadcast((f.read(), g.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = shared.value
        aligner = Aligner(ByteTokens(first), PieceTokens(second))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            edges = np.flatnonzero(np.diff(sizes // BLOCK, prepend=-1))
            for a, b in zip(edges, np.append(edges[1:], len(batch))):
                part = batch.slice(a, b - a)
                rows, places, pairs = aligner.align(part.column("text").to_pylist())
                if digest:
                    rows["groups"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in rows["groups"]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(part), block)), pa.array(np.arange(len(part), dtype=np.int32)),
                     *map(pa.array, rows.values()), *(pa.nulls(len(part), f.type) for f in runs_schema)],
                    ["doc_id", "block", "place", *rows, *runs_schema.names])
                runs = [*runs_of(pairs, places, aligner.size)]
                if runs:
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*runs), runs_schema)]
                    empty = [pa.nulls(len(runs), c) for c in (part.schema.field("doc_id").type, pa.int32(), *[pa.int64()] * 4, pa.string())]
                    yield pa.RecordBatch.from_arrays([empty[0], pa.array(np.full(len(runs), block)), *empty[1:], *columns],
                                                     ["doc_id", "block", "place", *rows, *runs_schema.names])
                block += 1

    runs_schema = pa.schema([("part", pa.int32()), ("pairs", pa.list_(pa.binary())), ("records", pa.binary())])
    return docs.select("doc_id", "text").mapInArrow(align, _ROW.format(id=docs.schema["doc_id"].dataType.simpleString()))


def _merge_slice(table: pa.Table) -> pa.Table:
    keys, links = merged(table.column("pairs").to_pylist(), 2)
    return pa.table({"part": table.column("part")[:1], "pairs": pa.array([_chunks(keys, links)], pa.list_(pa.binary()))})


def _merge_slices(size: int):
    """All pairs of a partition with their links, and whether no pair of the same second id has more."""
    def merge(table: pa.Table) -> pa.Table:
        keys, links = merged(table.column("pairs").to_pylist(), 1)
        first = np.flatnonzero(np.diff(keys // size, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(links, first), np.diff(np.append(first, len(keys))))
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([_chunks(keys, links, links == highest)], pa.list_(pa.binary()))})

    return merge


def _shares(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the pairs of every run add to each document of its block."""
    known, total, best = _whole(counts.column("counts")[0].as_py(), 2)
    blocks, shares = [], []
    for batch in runs.to_batches(max_chunksize=1):
        keys, _, holders = _whole(batch.column("pairs")[0].as_py(), 2)
        place, links = _unpack(batch.column("records")[0].as_py(), 2)
        at = np.repeat(np.searchsorted(known, keys), holders)
        documents, same = np.unique(place, return_inverse=True)
        n_best, count_sum = np.zeros((2, len(documents)), np.int64)
        np.add.at(n_best, same, links * best[at])
        np.add.at(count_sum, same, links * total[at])
        blocks.append(batch.column("block")[0].as_py())
        shares.append(_pack(documents, n_best, count_sum))
    return pa.table({"block": pa.array(blocks, pa.int64()), "share": pa.array(shares, pa.binary())})


def _sum_shares(table: pa.Table) -> pa.Table:
    place, n_best, count_sum = np.concatenate([_unpack(s, 3) for s in table.column("share").to_pylist()], axis=1)
    documents, same = np.unique(place, return_inverse=True)
    sums = np.zeros((2, len(documents)), np.int64)
    np.add.at(sums[0], same, n_best)
    np.add.at(sums[1], same, count_sum)
    return pa.table({"block": pa.array(np.full(len(documents), table.column("block")[0].as_py())), "place": documents.astype(np.int32),
                     "n_best": sums[0], "count_sum": sums[1]})


def align_tokens(docs: DataFrame, first_path: str, second_path: str, digest: bool = False) -> DataFrame:
    """Align the tokens of ``doc_id, text``: ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best``
    (links of the pair that its second id is most often linked in, ties included), ``count_sum`` (of every
    link's pair, how often it is linked in the whole table) and ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of
    both tokenizers in order), or with ``digest`` the SHA-256 of that text.

    ``first_path`` is a byte-level BPE vocabulary in JSON form, ``second_path`` a SentencePiece model.
    Texts that are null or empty, or that a tokenizer doesn't give back byte for byte behind a space, have
    no tokens: zeros and empty groups.  Repeated rows count each; other columns are left out.
    """
    aligned = stored(_align(docs, first_path, second_path, digest), "token-alignment")
    runs = aligned.where("part IS NOT NULL")
    weight = F.aggregate("pairs", F.length("records"), lambda n, p: n + F.length(p))
    slices = {r["part"]: 1 + r["bytes"] // SLICE for r in runs.groupBy("part").agg(F.sum(weight).alias("bytes")).collect()}
    rows = aligned.where("part IS NULL").drop("part", "pairs", "records")
    if not slices:
        return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), "groups")
    number = F.create_map(*(F.lit(x) for pair in slices.items() for x in pair))[F.col("part")]
    runs = runs.withColumn("slice", F.pmod(F.xxhash64("block"), number))
    with open(first_path, encoding="utf-8") as f, open(second_path, "rb") as g:
        size = Aligner(ByteTokens(f.read()), PieceTokens(g.read())).size
    partial = runs.select("part", "slice", "pairs").groupBy("part", "slice").applyInArrow(_merge_slice, "part int, pairs array<binary>")
    counts = stored(partial.groupBy("part").applyInArrow(_merge_slices(size), "part int, counts array<binary>"), "token-pair-counts")
    counts = counts.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), number - 1)))
    shares = runs.select("part", "slice", "block", "pairs", "records").groupBy("part", "slice").cogroup(counts.groupBy("part", "slice")).applyInArrow(
        _shares, "block long, share binary")
    shares = shares.groupBy("block").applyInArrow(_sum_shares, "block long, place int, n_best long, count_sum long")
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return rows.join(shares, ["block", "place"], "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups")


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Alignment of every document's tokens, the groups as SHA-256 (empty without tokens)."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    found = align_tokens(docs, vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
