"""Removal of long passages that repeat anywhere in a corpus, over a compacted de Bruijn graph.

The edges of the graph are all runs of ``window`` consecutive words.  Neighbouring edges of a text
whose smallest inner k-mer (by hash) is the same one form a path.  Equal edges share that k-mer, so
all places where a path could repeat are found under its k-mer:

* where every text runs through the same path, the path stays compact: one row stands for all its edges;
* where texts branch, only the paths under that k-mer are opened into single edges, and these are matched.

Counts are aggregated before they are joined back to the source coordinates (document and word), so
a passage found in a third of all documents costs one row per task.  Hashes of the k-mer and of the
words, 64 bits each, must both agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.llm.arrays import Words, blocks, mix, ngrams, run_hashes, words
from sparkfunnel.sources.writers import stored

#: Numbers in per-document lists that may be sent to every task; more are joined through a shuffle.
_BROADCAST_NUMBERS = 4_000_000
_PLACE = np.uint64((1 << 24) - 1)


def _paths(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and number of edges of every path of a block, and the hash of its k-mer."""
    size = window // 3 + 1
    count = len(found.hashes)
    if count < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    grams = ngrams(found, size)[0][:count - size + 1]
    least = (grams & ~_PLACE) | (np.arange(len(grams)).astype(np.uint64) & _PLACE)  # the leftmost of equal ones
    width, all_width = 1, window - size + 1
    while 2 * width <= all_width:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < all_width:
        least = np.minimum(least[:width - all_width], least[all_width - width:])
    ends = np.repeat(found.first[1:], np.diff(found.first))
    edge = np.flatnonzero(np.arange(len(least)) + window <= ends[:len(least)])
    place = edge + (((least[edge] & _PLACE).astype(np.int64) - edge) & int(_PLACE))
    fresh = np.append(True, (np.diff(place) != 0) | (np.diff(edge) != 1))[:len(edge)]
    first = np.flatnonzero(fresh)
    return edge[first], np.diff(np.append(first, len(edge))), grams[place[first]]


def _all_paths(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for start, _, data, at in blocks(batch.column("text")):
                found = words(data, at)
                first, edges, kmer = _paths(found, window)
                path = mix(run_hashes(found.hashes, first, first + edges + window - 1) + edges.astype(np.uint64))
                row = found.rows[first]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row + start)), pa.array((first - found.first[row]).astype(np.int32)), pa.array(edges.astype(np.int32)),
                     pa.array(kmer.view(np.int64)), pa.array(path.view(np.int64))], ["doc_id", "start", "edges", "kmer", "path"])

    return docs.mapInArrow(run, "doc_id long, start int, edges int, kmer long, path long")


def _single_edges(docs: DataFrame, window: int) -> DataFrame:
    """The edges of the paths that start at the words ``opened`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, at in blocks(batch.column("text")):
                found = words(data, at)
                first, edges, kmer = _paths(found, window)
                lists = batch.column("opened").slice(start, end - start)
                wanted = np.repeat(found.first[:-1], lists.value_lengths().to_numpy(zero_copy_only=False)) + lists.flatten().to_numpy()
                chosen = np.flatnonzero(np.isin(first, wanted))
                edge = np.concatenate([np.zeros(0, np.int64), *(np.arange(first[c], first[c] + edges[c]) for c in chosen)])
                row = found.rows[edge]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + start)), pa.array((edge - found.first[row]).astype(np.int32)),
                     pa.array(np.repeat(kmer[chosen], edges[chosen]).view(np.int64)),
                     pa.array(run_hashes(found.hashes, edge, edge + window).view(np.int64))], ["doc_id", "start", "kmer", "edge"])

    return docs.mapInArrow(run, "doc_id long, start int, kmer long, edge long")


def _small(lists: DataFrame, column: str) -> DataFrame:
    """Let a table of per-document lists be broadcast if its numbers are few enough."""
    total = lists.agg(F.sum(F.size(column) + 2)).first()[0] or 0
    return F.broadcast(lists) if total <= _BROADCAST_NUMBERS else lists


def _merged(spans: Column) -> Column:
    """Join sorted spans that touch or overlap."""
    state = lambda done, last: F.struct(done.alias("done"), last.alias("last"))
    push = lambda acc: F.concat(acc["done"], F.array(acc["last"]))
    longer = lambda last, m: F.struct(last["start"].alias("start"), F.greatest(last["stop"], m["stop"]).alias("stop"))
    return F.aggregate(spans, state(F.slice(spans, 1, 0), F.get(spans, F.lit(0))),
                       lambda acc, m: F.when(m["start"] <= acc["last"]["stop"], state(acc["done"], longer(acc["last"], m))).otherwise(state(push(acc), m)), push)


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Per document with repeats: ``doc_id, spans``, an array of separate ``start, stop`` word numbers that runs
    of ``window`` words cover whose like starts anywhere else, same text included.

    ``docs`` has unique ids ``doc_id`` and ``text``; words are separated by ASCII white space.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    paths = stored(_all_paths(docs, window), "repeat-paths")
    distinct = paths.groupBy("kmer", "path").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"))
    kmers = distinct.groupBy("kmer").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).where(F.col("all") > 1)
    shared = distinct.join(kmers, "kmer").select("kmer", "path", (F.col("n") > 1).alias("repeated"), (F.col("kinds") > 1).alias("branches"), "keeper")
    places = stored(paths.join(shared, ["kmer", "path"]).select("doc_id", "start", "edges", "repeated", "branches", "keeper"), "repeat-places")
    # a repeated path is opened in one document only, for the others to match
    opened = (places.where(F.col("branches") & (~F.col("repeated") | (F.col("doc_id") == F.col("keeper"))))
              .groupBy("doc_id").agg(F.collect_list("start").alias("opened")))
    opened = stored(opened, "repeat-opened")
    edges = stored(_single_edges(docs.join(_small(opened, "opened"), "doc_id"), window), "repeat-edges")
    again = edges.groupBy("kmer", "edge").agg(F.count("*").alias("n")).where("n > 1")
    single = edges.join(again, ["kmer", "edge"], "left_semi").select("doc_id", "start", F.lit(1).alias("edges"))
    spans = places.where("repeated").select("doc_id", "start", "edges").union(single)
    spans = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(
        F.struct("start", (F.col("start") + F.col("edges") + (window - 1)).alias("stop")))).alias("spans"))
    return spans.select("doc_id", _merged(F.col("spans")).alias("spans"))


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages: ``doc_id, n_words, n_removed, kept``, the kept words joined by spaces.
    Every copy of a passage goes.  A null text has no words."""
    spans = stored(repeated_spans(docs, window), "repeat-spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, cut in zip(batch.column("text"), batch.column("spans")):
                found = (text.as_py() or "").encode().split()
                total.append(len(found))
                if cut.is_valid:
                    stay = np.ones(len(found), bool)
                    for a, b in zip(cut.values.field("start").to_pylist(), cut.values.field("stop").to_pylist()):
                        stay[a:b] = False
                    found = [found[k] for k in np.flatnonzero(stay)]
                removed.append(total[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(_small(spans, "spans"), "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document without repeated passages: ``doc_id, n_words, n_removed, kept_sha256``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
