"""Documents packed into training sequences of a fixed number of tokens.

Each document becomes its token ids and an end mark.  Only documents longer than a sequence are cut.
The pieces are dealt at random into shards of bounded size, and every shard packs its own, the longest
first, by the sum-of-squares rule: a piece goes where the squared counts of open sequences per gap, summed
over all gaps, become smallest.  That keeps gaps of many sizes open, so that later pieces fit exactly.
A shard ends with a few sequences more than its tokens would fill, whatever the size of the table.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.llm.bpe import BpeCodec, vocabulary_file
from sparkfunnel.sources.writers import stored

CAPACITY = 4096
#: Id that ends every document.
END = 1
#: Pieces packed together.
SHARD = 1 << 14
#: Bytes of text encoded together.
_TOGETHER = 1 << 20


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece by the sum-of-squares rule, ties to the smallest gap.
    Lengths lie between 1 and ``capacity``."""
    sequence, offset = np.zeros((2, len(lengths)), np.int64)
    open_by_gap = defaultdict(list)
    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap; full ones don't count
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        gaps = length + np.flatnonzero(count[length:])
        left = gaps - length
        # what the sum of squares changes by, if a sequence with this gap takes the piece
        change = np.where(left > 0, 2 * (count[left] - count[gaps] + 1), 1 - 2 * count[gaps])
        fresh = 2 * count[capacity - length] + 1 if length < capacity else 0
        best = int(np.argmin(change)) if len(gaps) else -1
        if best >= 0 and change[best] <= fresh:
            gap = int(gaps[best])
            target = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, target = capacity, used
            used += 1
        sequence[item], offset[item] = target, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(target)
            count[gap - length] += 1
    return sequence, offset


def _pieces(docs: DataFrame, path: str, capacity: int, end: int, digest: bool) -> DataFrame:
    """One row per piece: ``row`` (a number of its own), ``doc_id, piece, start, length`` and the token
    ``ids``, or their CRC-32 if only a ``digest`` is asked for."""
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    content = ("ids_crc32", "long", pa.int64()) if digest else ("ids", "array<int>", pa.list_(pa.int32()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(shared.value)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            step = max(1, int(len(batch) * _TOGETHER / max(1, batch.column("text").nbytes)))
            for k in range(0, len(batch), step):
                part = batch.slice(k, step)
                found = []
                for n, (ids, _) in enumerate(codec.encode([t or "" for t in part.column("text").to_pylist()])):
                    ids = np.append(ids, end).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        found.append((n, piece, start, len(own), zlib.crc32(own.tobytes()) if digest else own.astype(np.int32)))
                owner, piece, start, length, own = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(found))), part.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(own, content[2])],
                    ["row", "doc_id", "piece", "start", "length", content[0]])
                row += len(found)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"row long, doc_id {id_type}, piece int, start long, length long, {content[0]} {content[1]}")


def packed_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, end: int = END, digest: bool = False) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``capacity`` tokens: one row per piece with
    ``doc_id, piece, start`` (tokens of its document before it), ``length, ids, sequence_id`` and ``offset``
    (its place in the sequence).  Pieces lie in a sequence without gaps between them.

    ``path`` is a vocabulary file as in ``bpe``; ``end`` is the id that ends every document.  A null text
    counts as empty, so it gives a piece with the end mark only.  Repeated rows are packed one by one;
    other columns are left out.  With ``digest``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers) stands in place of the ids.
    """
    pieces = stored(_pieces(docs, path, capacity, end, digest), "packing-pieces")
    partial = pieces.where(F.col("length") < capacity)
    shards = -(-max(1, partial.count()) // SHARD)

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        sequence, offset = pack(table.column("length").to_numpy(), capacity)
        number = (table.column("shard")[0].as_py() << 32) + sequence
        return pa.table({"row": table.column("row"), "sequence_id": number, "offset": offset})

    shard = F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")
    placed = partial.select("row", "length", shard).groupBy("shard").applyInArrow(place, "row long, sequence_id long, offset long")
    # a whole sequence by itself: its number is negative, so it meets none of the shards' numbers
    whole = pieces.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.col("row")).withColumn("offset", F.lit(0).cast("long"))
    return partial.join(placed, "row").unionByName(whole).drop("row")


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return packed_documents(docs, vocabulary_file(), digest=True)
