"""Exact phrase and proximity search over a positional inverted index, to find test items in training text.

The index holds, for every shard of documents, the sorted terms with the sorted positions at which
they occur.  It is written once to the shared folder and searched where it lies: every shard gets
the phrases, starts from the positions of each phrase's rarest term in the shard, and keeps the
starts that the other terms' positions, less their offset in the phrase, contain as well.  Nothing
is shuffled, so a passage that sits in a third of all documents is only more matches in each shard.

Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.llm.arrays import ALPHANUMERIC, UNCASED, blocks, frees_memory, words
from sparkfunnel.sources.writers import stored

SHARD_BYTES = 1 << 20
#: Bytes of test items searched in one pass; a larger test set takes several passes.
PASS_BYTES = 32 << 20
_INDEX = "ids binary, firsts binary, terms binary, counts binary, positions binary"


class Phrases(NamedTuple):
    """Distinct phrases: term hashes (one row each, padded), lengths, and the items that hold them:
    ``items[edges[k]:edges[k + 1]]``."""

    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    edges: np.ndarray


def build_index(docs: DataFrame, job: str, terms: np.ndarray | None = None) -> DataFrame:
    """Store the postings of ``docs`` (``doc_id, text``; a null text has no words) and return the index.

    ``terms`` (sorted hashes) limits the postings to the terms that will be searched; all documents
    stay in the index.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = wanted.value
        for batch in batches:
            ids = np.asarray(batch.column("doc_id").to_numpy(zero_copy_only=False), np.int64)
            for start, end, data, at in blocks(batch.column("text"), SHARD_BYTES):
                found = words(data, at, ALPHANUMERIC, UNCASED)
                # an unused position between documents, so that no phrase runs from one into the next
                place = (np.arange(len(found.hashes)) + found.rows).astype(np.int32)
                firsts = found.first + np.arange(len(found.first))
                hashes = found.hashes
                if kept is not None:
                    near = np.searchsorted(kept, hashes)
                    hit = np.flatnonzero(np.append(kept, 0)[near] == hashes)
                    hashes, place = hashes[hit], place[hit]
                order = np.argsort(hashes, kind="stable")
                names, counts = np.unique(hashes[order], return_counts=True)
                parts = (ids[start:end], firsts, names, counts.astype(np.int32), place[order])
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                                 ["ids", "firsts", "terms", "counts", "positions"])

    return stored(docs.select("doc_id", "text").mapInArrow(frees_memory(index), _INDEX), job)


class _Shard:
    """One row of the index, with every posting as one number: term number * span + position."""

    def __init__(self, row: dict):
        read = {k: np.frombuffer(row[k], d) for k, d in
                (("ids", np.int64), ("firsts", np.int64), ("terms", np.uint64), ("counts", np.int32), ("positions", np.int32))}
        self.ids, self.firsts, self.terms, self.counts, self.positions = read.values()
        self.span = int(self.firsts[-1]) + (1 << 20)
        self.edges = np.append(0, np.cumsum(self.counts, dtype=np.int64))
        self.keys = np.repeat(np.arange(len(self.terms)) * self.span, self.counts) + self.positions

    def locate(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases whose terms all occur in the shard, their term numbers from the rarest on, and
        these terms' offsets in the phrase (-1 beyond its length)."""
        if not len(self.terms) or not len(phrases.lengths):
            return np.zeros(0, np.int64), np.zeros((0, 1), np.int64), np.zeros((0, 1), np.int64)
        at = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        used = np.arange(phrases.terms.shape[1]) < phrases.lengths[:, None]
        some = np.flatnonzero(((self.terms[at] == phrases.terms) | ~used).all(1))
        at, used = at[some], used[some]
        order = np.argsort(np.where(used, self.counts[at], np.iinfo(np.int32).max), axis=1, kind="stable")
        return some, np.take_along_axis(at, order, 1), np.where(np.take_along_axis(used, order, 1), order, -1)

    def anchors(self, rarest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the phrase and the position of each occurrence of its rarest term."""
        n = self.counts[rarest].astype(np.int64)
        which = np.repeat(np.arange(len(rarest)), n)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return which, self.positions[self.edges[rarest][which] + inside].astype(np.int64)

    def exact(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, start and end position of every exact occurrence."""
        some, terms, offsets = self.locate(phrases)
        which, start = self.anchors(terms[:, 0])
        start = start - offsets[which, 0]
        for k in range(1, terms.shape[1]):
            key = terms[which, k] * self.span + start + offsets[which, k]
            at = np.minimum(np.searchsorted(self.keys, key), max(0, len(self.keys) - 1))
            keep = (offsets[which, k] < 0) | (self.keys[at] == key) if len(self.keys) else np.zeros(0, bool)
            which, start = which[keep], start[keep]
        return some[which], start, start + phrases.lengths[some[which]]

    def near(self, phrases: Phrases, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, start and end of the shortest spans, at most ``within`` words long, that hold every
        term of a phrase in any order; one for each last word that such a span can have."""
        some, terms, offsets = self.locate(phrases)
        which, anchor = self.anchors(terms[:, 0])
        which, end = np.repeat(which, within), (anchor[:, None] + np.arange(within)).ravel()
        which, end = np.unique(np.stack([which, end]), axis=1) if len(which) else (which, end)
        start, newest = end.copy(), np.full(len(end), -1)
        keep = np.ones(len(end), bool)
        for k in range(terms.shape[1]):
            used = offsets[which, k] >= 0
            base = terms[which, k] * self.span
            last = self.keys[np.maximum(np.searchsorted(self.keys, base + end, "right") - 1, 0)] - base if len(end) else end
            keep &= ~used | ((last >= 0) & (last > end - within))
            start = np.where(used, np.minimum(start, last), start)
            newest = np.where(used, np.maximum(newest, last), newest)
        document = np.searchsorted(self.firsts, end, "right")
        keep &= (newest == end) & (document == np.searchsorted(self.firsts, start, "right"))
        return some[which[keep]], start[keep], end[keep] + 1


def search(index: DataFrame, phrases: Phrases, within: int | None = None) -> DataFrame:
    """Every document of the index with its matches: ``doc_id, n_words, matches``.

    A match is ``start, length`` (in words) and ``item_id``.  By default phrases must occur word for
    word; with ``within`` all their terms must lie in a span of that many words, in any order.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    kind = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item_id", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                shard = _Shard(row)
                phrase, start, end = shard.exact(wanted) if within is None else shard.near(wanted, within)
                n = wanted.edges[phrase + 1] - wanted.edges[phrase]  # items with this phrase
                each = np.repeat(np.arange(len(phrase)), n)
                item = wanted.items[wanted.edges[phrase][each] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
                document = np.searchsorted(shard.firsts, start, "right") - 1
                order = np.argsort(document[each], kind="stable")
                each, item = each[order], item[order]
                edges = np.searchsorted(document[each], np.arange(len(shard.ids) + 1)).astype(np.int32)
                matches = pa.StructArray.from_arrays(
                    [pa.array((start - shard.firsts[document])[each].astype(np.int32)),
                     pa.array((end - start)[each].astype(np.int32)), pa.array(item)], fields=list(kind))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.ids), pa.array(np.diff(shard.firsts) - 1), pa.ListArray.from_arrays(pa.array(edges), matches)],
                    ["doc_id", "n_words", "matches"])

    return index.mapInArrow(frees_memory(run), "doc_id long, n_words long, matches array<struct<start:int,length:int,item_id:long>>")


def item_phrases(items: pa.Table, length: int = 10) -> Phrases:
    """All runs of ``length`` words of the items (``item_id, text``); an item with fewer words is one
    phrase, an item without words none."""
    columns: dict[bytes, list[int]] = {}
    ids = items.column("item_id").to_pylist()
    for start, _, data, at in blocks(items.column("text").combine_chunks()):
        found = words(data, at, ALPHANUMERIC, UNCASED)
        for row, (a, b) in enumerate(zip(found.first, found.first[1:])):
            for k in range(a, max(a + 1, b - length + 1) if b > a else a):
                held = columns.setdefault(found.hashes[k:min(b, k + length)].tobytes(), [])
                if ids[start + row] not in held:
                    held.append(ids[start + row])
    lengths = np.array([len(k) // 8 for k in columns], np.int64)
    terms = np.zeros((len(columns), length), np.uint64)
    for k, raw in enumerate(columns):
        terms[k, :lengths[k]] = np.frombuffer(raw, np.uint64)
    edges = np.append(0, np.cumsum([len(v) for v in columns.values()], dtype=np.int64)).astype(np.int64)
    return Phrases(terms, lengths, np.array([i for v in columns.values() for i in v], np.int64), edges)


def covered_words(matches: Column) -> Column:
    """How many words of a document lie in at least one match."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    stop = lambda m: m["start"] + m["length"]
    return F.aggregate(F.array_sort(matches), none, lambda acc, m: F.struct(
        F.greatest(acc["end"], stop(m)).alias("end"),
        (acc["n"] + F.greatest(F.lit(0), stop(m) - F.greatest(acc["end"], m["start"]))).alias("n")))["n"]


def most_covered_by_one(matches: Column) -> Column:
    """How many words of a document the item that covers most of them does."""
    start = F.struct(F.lit(None).cast("long").alias("item"), F.lit(0).alias("end"), F.lit(0).alias("n"), F.lit(0).alias("most"))
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["item_id"], m["start"], (m["start"] + m["length"]).alias("stop"))))

    def add(acc: Column, m: Column) -> Column:
        same = acc["item"].eqNullSafe(m["item_id"])
        n = F.when(same, acc["n"] + F.greatest(F.lit(0), m["stop"] - F.greatest(acc["end"], m["start"]))).otherwise(m["stop"] - m["start"])
        return F.struct(m["item_id"].alias("item"), m["stop"].alias("end"), n.alias("n"), F.greatest(acc["most"], n).alias("most"))

    return F.aggregate(ordered, start, add)["most"]


def find_test_items(docs: DataFrame, items: DataFrame, length: int = 10, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Match every document against all runs of ``length`` words of the test items.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored.
    Returns ``doc_id, n_words, matches`` for every document, as ``search`` does.  Rows of ``docs``
    are matched one by one; items without id or text take no part, and repeated items count once.
    A test set beyond ``pass_bytes`` is searched in several passes over the index, and rows with
    the same id are then merged.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // pass_bytes
    part = lambda k: item_phrases(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow(), length)
    if passes == 1:
        phrases = part(0)
        return search(build_index(docs, "phrase-index", np.unique(phrases.terms)), phrases)
    index = build_index(docs, "phrase-index")
    found = search(index, part(0))
    for k in range(1, passes):
        found = found.unionByName(search(index, part(k)))
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats test items: ``doc_id, n_words, n_hit, n_items,
    items_sha256`` (of the sorted item ids, comma-joined) and ``contaminated``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = find_test_items(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return (found.select("doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"), ids.alias("ids"))
            .select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
