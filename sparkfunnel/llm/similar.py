"""Documents whose sets of word n-grams are nearly equal, by a prefix-filtered Jaccard join.

Every document's distinct n-grams are put in one global order, rare ones first.  Two sets that are
similar enough then share an n-gram within their first few, so only these prefixes are joined.
Pairs must also pass a length filter, a positional filter (what can still follow the shared n-gram)
and a suffix filter (sizes of hash parts of both sets) before their whole sets are compared, once.

The order knows the frequent n-grams from summaries of every task.  Those that summaries miss, such as lines
that a thousand documents share, would count as rare and crowd the prefixes.  So a first round of prefixes
is only counted, and its crowded n-grams go behind the rare ones before the prefixes are stored and joined.

Equal sets are one node from the start.  The result needs linked groups, not every pair, so large
groups are not expanded: while the groups that share an n-gram hold more pairs than the work budget
allows, each only compares its members with one of them and leaves out those already linked.  This
ends once it no longer halves those pairs, as what is left then mostly differs.  The rest is joined
pair by pair, so no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.llm.arrays import UNCASED, blocks, frees_memory, mix, ngrams, run_hashes, utf8, words
from sparkfunnel.llm.joins import few_ids
from sparkfunnel.operators.components import connected_components
from sparkfunnel.sources.writers import stored

#: Bytes of text whose n-grams are held at once.
_BLOCK = 1 << 18
#: Parts of a set whose sizes are compared before the sets are; sizes are cut off at 127, which keeps the bound.
_PARTS = 256
#: N-grams counted by each task, reported by each task, and known to the order as frequent or crowded (8 bytes each).
_COUNTED, _REPORTED, _FREQUENT = 1 << 18, 1 << 14, 1 << 18
#: Prefixes that may share an n-gram before it counts as crowded.
_CROWDED = 16
#: In the order, rare n-grams have their hash without its last bits as number, and known ones follow from 2^62 on.
_RARE, _KNOWN = np.uint64(2), np.uint64(1 << 62)
#: Pairs compared at once, per posting, before large groups are thinned out again; and how often.
_PAIRS_PER_POSTING, _ROUNDS = 20, 4


def gram_sets(data: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes of a block and the row of each, repeats included.  A row with fewer than ``n``
    words has all of them as its only n-gram, a row without words none."""
    found = words(data, at, codes=UNCASED)
    grams, inside = ngrams(found, n)
    count = np.diff(found.first)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = run_hashes(found.hashes, found.first[short], found.first[short + 1]) + count[short].astype(np.uint64)
    return np.concatenate([grams[inside], whole]), np.concatenate([found.rows[inside], short])


def _by_row(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys within rows."""
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(rows[order], kind="stable")]
    return keys[order], rows[order]


def _most_frequent(counts: DataFrame) -> np.ndarray:
    """The n-grams of ``gram, n`` with the highest counts, by rising count."""
    top = counts.where(F.col("n") > _CROWDED).orderBy(F.desc("n"), "gram").limit(_FREQUENT).select("gram").toArrow()
    return top.column("gram").to_numpy()[::-1].view(np.uint64)


def frequent_grams(docs: DataFrame, n: int) -> np.ndarray:
    """The order's numbers of the most frequent n-grams by rising count.  Each task keeps a bounded summary of the
    counts over all its documents, so counts may be a little low; that only affects speed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, at in blocks(batch.column("text"), _BLOCK):
                new, often = np.unique(gram_sets(data, at, n)[0] >> _RARE, return_counts=True)
                keys, same = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(same, np.concatenate([counts, often])).astype(np.int64)
                if len(keys) > _COUNTED:
                    counts -= np.partition(counts, -_COUNTED - 1)[-_COUNTED - 1]
                    keys, counts = keys[counts > 0], counts[counts > 0]
        top = np.argsort(-counts, kind="stable")[:_REPORTED]
        yield pa.RecordBatch.from_arrays([pa.array(keys[top].view(np.int64)), pa.array(counts[top])], ["gram", "n"])

    return _most_frequent(docs.select("text").mapInArrow(frees_memory(count), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))


def _crowded_grams(sets: DataFrame) -> np.ndarray:
    """Rare n-grams, by the order of ``sets``, that stand in the prefixes of many different sets."""
    prefixes = sets.where("node IS NOT NULL").select("node", "prefix").dropDuplicates(["node"])
    grams = prefixes.select(F.explode("prefix").alias("gram")).where(F.col("gram") < int(_KNOWN))
    return _most_frequent(grams.groupBy("gram").agg(F.count("*").alias("n")))


def _prefixes(docs: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document the size of its set, a hash of the set, its first n-grams in the global order, and
    how many n-grams fall into each of a few hash parts.  ``frequent`` ends the order."""
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = shared.value
        for batch in batches:
            for start, end, data, at in blocks(batch.column("text"), _BLOCK):
                keys, rows = gram_sets(data, at, n)
                keys = keys >> _RARE
                near = np.searchsorted(known, keys)
                often = np.append(known, 0)[near] == keys if len(known) else np.zeros(len(keys), bool)
                keys[often] = _KNOWN + place[near[often]].astype(np.uint64)
                keys, rows = _by_row(keys, rows)
                fresh = np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))[:len(keys)]
                keys, rows = keys[fresh], rows[fresh]
                size = np.bincount(rows, minlength=end - start)
                edges = np.append(0, np.cumsum(size))
                mixed = mix(keys)
                sums = np.append(np.uint64(0), np.cumsum(mixed * (mixed | np.uint64(1)), dtype=np.uint64))
                node = mix(sums[edges[1:]] - sums[edges[:-1]] + size.astype(np.uint64))
                parts = np.bincount(rows * _PARTS + (mixed % np.uint64(_PARTS)).astype(np.int64), minlength=(end - start) * _PARTS)
                first = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                kept = np.arange(len(keys)) - edges[rows] < first[rows]
                lists = lambda values, counts: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(size), pa.array(node.view(np.int64), mask=size == 0),
                     lists(keys[kept].view(np.int64), first), lists(np.minimum(parts, 127).astype(np.int8), np.full(end - start, _PARTS))],
                    ["doc_id", "n_shingles", "node", "prefix", "parts"])

    return docs.mapInArrow(frees_memory(prefix), "doc_id long, n_shingles long, node long, prefix array<long>, parts array<tinyint>")


def _compare(pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose texts ``text_a, text_b`` have similar enough n-gram sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(len(batch) * (2 << 20) / max(1, batch.nbytes)))
            for k in range(0, len(batch), step):
                part = batch.slice(k, step)
                sides = []
                for name in ("text_a", "text_b"):
                    keys, rows = _by_row(*gram_sets(*utf8(part.column(name)), n))
                    fresh = np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))[:len(keys)]
                    sides.append((keys[fresh], rows[fresh]))
                keys, rows = _by_row(*(np.concatenate(x) for x in zip(*sides)))
                both = rows[1:][(keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1])]
                shared = np.bincount(both, minlength=len(part))
                union = np.bincount(rows, minlength=len(part)) - shared
                hit = pa.array(100 * shared >= percent * union)
                yield pa.RecordBatch.from_arrays([part.column("a").filter(hit), part.column("b").filter(hit)], ["a", "b"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(frees_memory(compare), "a long, b long")


def _similar_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Apply the suffix filter to candidate pairs ``a, b``, fetch the texts and compare them."""
    side = lambda x: nodes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parts").alias(f"parts_{x}"))
    apart = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.abs(x - y).cast("int")), F.lit(0), lambda s, x: s + x)
    total = F.col("n_a") + F.col("n_b")
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                    .where(apart <= total - 2 * F.ceil(percent * total / (100 + percent))).select("a", "b"), "similar-pairs")
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ids = few_ids(stored(ids, "similar-ids"))
    texts = stored(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "similar-texts")
    text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return _compare(likely.join(text("a"), "a").join(text("b"), "b"), n, percent)


def similar_groups(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Group the documents ``doc_id, text`` by n-gram similarity: ``doc_id, n_shingles, component_id``.

    Words are separated by ASCII white space and A-Z count as a-z.  Two documents are linked when their
    sets have at least ``percent`` in common (shared n-grams of all n-grams); ``component_id`` is the
    smallest ``doc_id`` that links reach.  Documents without words (or with a null text) stay alone.
    Repeated rows give repeated results; ids are expected to name one text each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequent = frequent_grams(docs, n)
    crowded = _crowded_grams(_prefixes(docs, n, percent, frequent))
    sets = stored(_prefixes(docs, n, percent, np.concatenate([crowded, frequent])), "similar-sets")
    nodes = sets.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"), F.first("parts").alias("parts"))
    postings = nodes.select("id", "n", F.posexplode("prefix").alias("place", "gram"))
    several = postings.groupBy("gram").agg(F.min("id").alias("one"), F.max("id").alias("other")).where("one < other")
    members = stored(postings.join(several.select("gram"), "gram").withColumn("component", F.col("id")), "similar-postings")
    postings_count = members.count()
    budget = _PAIRS_PER_POSTING * postings_count
    links, checked, before = [], None, float("inf")
    for k in range(_ROUNDS + 1):
        by = members.groupBy("gram", "component").agg(F.count("*").alias("c")).groupBy("gram").agg(F.sum("c").alias("c"), F.sum(F.col("c") * F.col("c")).alias("own"))
        split = by.where(F.col("c") * F.col("c") > F.col("own"))
        members = stored(members.join(split.select("gram"), "gram"), "similar-postings")
        open_pairs = split.agg(F.sum((F.col("c").cast("double") * F.col("c") - F.col("own")) / 2)).first()[0] or 0
        if not open_pairs:
            break
        every = open_pairs <= (budget if k else postings_count) or 2 * open_pairs > before or k == _ROUNDS
        before = open_pairs
        row = F.struct("id", "n", "place", "component")
        if every:
            others = members.select("gram", row.alias("y"))
        else:
            # the text that others were copied from has no n-grams of its own, so it shares the most
            centre = members.groupBy("id").agg(F.count("*").alias("shared"))
            rank = F.struct(F.col("shared") if k == 0 else F.lit(0), F.xxhash64("id", F.lit(k)))
            others = members.join(centre, "id").groupBy("gram").agg(F.max_by(row, rank).alias("y"))
        x = lambda name: F.col(name)
        y = lambda name: F.col("y")[name]
        total = x("n") + y("n")
        rest = F.least(x("n") - x("place"), y("n") - y("place"))
        pairs = (members.join(others, "gram")
                 .where((x("component") != y("component")) & ((x("id") < y("id")) if every else (x("id") != y("id"))))
                 .where(100 * F.least(x("n"), y("n")) >= percent * F.greatest(x("n"), y("n")))
                 .where(rest >= F.ceil(percent * total / (100 + percent)))
                 .select(F.least("id", y("id")).alias("a"), F.greatest("id", y("id")).alias("b")).distinct())
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = stored(pairs, "similar-candidates")
        links.append(stored(_similar_pairs(pairs, nodes.select("id", "n", "parts"), docs, n, percent), "similar-links"))
        if every:
            break
        checked = pairs if checked is None else checked.union(pairs)
        grouped = connected_components(_union(links))
        members = members.drop("component").join(grouped.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    owner = nodes.select("node", "id")
    if links:
        owner = owner.join(connected_components(_union(links)).withColumnRenamed("node", "id"), "id", "left").select("node", F.coalesce("component", "id").alias("id"))
    return sets.select("doc_id", "n_shingles", "node").join(owner, "node", "left").select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("component_id"))


def _union(tables: list[DataFrame]) -> DataFrame:
    result = tables[0]
    for t in tables[1:]:
        result = result.union(t)
    return result


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's set size and group of near copies: ``doc_id, n_shingles, component_id``."""
    return similar_groups(spark.read.parquet(f"{base}/documents.parquet"))
