"""Language identification with bitmask Bloom filters, one for every 64 languages.

A filter is an array of slots, each a bitmask with one bit per language.  A letter n-gram is
stored by setting its languages' bits in a few slots picked by hashing; AND-ing those slots again
returns every language that contains the n-gram in one lookup.  A text's n-grams vote with these
bits, the votes are corrected for the share that each language's bit collects by chance, and the
language with most corrected votes wins.

Learning counts n-grams per language over a bounded sample of labelled documents (whole texts,
picked by a keyed hash); prediction reads every text once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfunnel.functions import keyed_uniform
from sparkfunnel.llm.arrays import blocks, frees_memory

UNKNOWN = "und"
#: Letters are a-z and every byte of a character beyond ASCII; all else separates words.
_FOLDED = np.array([b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)], np.uint8)
_ORDERS = (3, 4)
_BITS = 64


class LanguageFilter(NamedTuple):
    """``languages`` by falling number of sampled documents, the bitmask ``slots`` of
    every 64 of them (their count is a power of two), the number of ``probes`` per n-gram, and each language's share of ``chance`` hits."""

    languages: list[str]
    slots: list[np.ndarray]
    probes: int
    chance: np.ndarray


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """``(first row, end row, offsets, grams)`` for blocks of lower-cased texts.  ``grams`` has, for
    each n-gram length, a code for the bytes around every position and whether it counts: an n-gram
    lies within one word or touches its edges.  Offsets tell where each row's positions begin."""
    spaced = pc.binary_join_element_wise(pc.utf8_lower(column.fill_null("")), "  ", "")
    for start, end, data, at in blocks(spaced, 1 << 18):
        flat = np.full(len(data) + max(_ORDERS), 0x20, np.uint8)  # the first n-gram begins before the text
        flat[1:len(data) + 1] = _FOLDED[data]
        letter = flat != 0x20
        code = np.full(len(data), 1, np.uint32)
        keep = np.ones(len(data), bool)
        grams = []
        for k in range(max(_ORDERS)):
            code = (code << np.uint32(8)) | flat[k:k + len(data)]
            if k + 1 in _ORDERS:
                grams.append((code, keep))
            if k:
                keep = keep & letter[k:k + len(data)]
        yield start, end, at[:-1], grams


def _slots(codes: np.ndarray, probes: int, size: int) -> list[np.ndarray]:
    h = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    return [((h >> np.uint64(44 - 17 * k)) & np.uint64(size - 1)).view(np.int64) for k in range(probes)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, language = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
        for start, end, at, grams in _grams(batch.column("text")):
            spoken = np.repeat(language[start:end], np.diff(np.append(at, len(grams[0][0])))).astype(np.uint64)
            key, n = np.unique(np.concatenate([(c | (spoken << np.uint64(32)))[keep] for c, keep in grams]), return_counts=True)
            lang = pa.array(names, pa.string()).take(pa.array((key >> np.uint64(32)).astype(np.int64)))
            gram = (key & np.uint64((1 << 32) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([lang, pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


def learn_filter(docs: DataFrame, docs_per_language: int = 1500, grams_per_language: int = 20_000,
                 shared: float = 0.4, slots: int = 1 << 20, probes: int = 3) -> LanguageFilter:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``; rows without a language are left out.

    About ``docs_per_language`` documents of each language are read, picked by a hash of their id.
    The filter stores a language's ``grams_per_language`` most frequent n-grams, except those that
    are less than ``shared`` times as frequent there as in the language that uses them most.
    """
    docs = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    sizes = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageFilter([], [], probes, np.zeros(0))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, docs_per_language / r["count"]))))
    sample = docs.where(keyed_uniform("doc_id", "language sample") < share[F.col("lang")])
    counts = (sample.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    each = Window.partitionBy("lang")
    ranked = (counts.withColumn("p", F.col("n") / F.sum("n").over(each))
              .withColumn("place", F.row_number().over(each.orderBy(F.desc("n"), "gram")))
              .where(F.col("place") <= grams_per_language))
    kept = ranked.withColumn("best", F.max("p").over(Window.partitionBy("gram"))).where(F.col("p") >= shared * F.col("best"))
    table = kept.select("lang", "gram").toArrow()
    spoken = pc.index_in(table.column("lang"), value_set=pa.array(languages, pa.string())).to_numpy()
    grams = table.column("gram").to_numpy().astype(np.uint32)
    filters, filled = [], []
    for first in range(0, len(languages), _BITS):
        n = min(_BITS, len(languages) - first)
        masks = np.zeros(slots, np.min_scalar_type((1 << n) - 1))
        for bit in range(n):
            for slot in _slots(grams[spoken == first + bit], probes, slots):
                np.bitwise_or.at(masks, slot, masks.dtype.type(1 << bit))
            filled.append(np.mean(masks & masks.dtype.type(1 << bit) > 0))
        filters.append(masks)
    return LanguageFilter(languages, filters, probes, np.array(filled)**probes)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _identify(column: pa.Array, known: LanguageFilter) -> tuple[list[str], np.ndarray]:
    names, scores = [], np.zeros(len(column))
    for start, end, at, grams in _grams(column):
        total = sum(np.add.reduceat(keep, at, dtype=np.int64) for _, keep in grams)
        votes = np.zeros((end - start, max(1, len(known.languages))))
        for codes, keep in grams:
            for first, masks in zip(range(0, len(known.languages), _BITS), known.slots):
                found = np.bitwise_and.reduce([masks[s] for s in _slots(codes, known.probes, len(masks))])
                found[~keep] = 0
                for bit in range(min(_BITS, len(known.languages) - first)):
                    votes[:, first + bit] += np.add.reduceat(found & found.dtype.type(1 << bit) > 0, at, dtype=np.int64)
        for bit, chance in enumerate(known.chance):
            votes[:, bit] = np.maximum(votes[:, bit] - chance * total, 0) / (1 - chance)
        best = votes.argmax(1)
        scores[start:end] = votes[np.arange(end - start), best] / np.maximum(total, 1)
        for k, bit in enumerate(best):
            letters = total[k] > 0 and known.languages and _has_letter(column[start + k].as_py())
            names.append(known.languages[bit] if letters else UNKNOWN)
            if not letters:
                scores[start + k] = 0.0
    return names, np.clip(scores, 0.0, 1.0)


def identify_languages(docs: DataFrame, known: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (columns of these names are replaced).

    ``score`` is the share of the text's n-grams that the predicted language contains beyond chance.
    A null text or one without any letter gets ``und`` and 0; on equal votes the language with more
    documents in training wins.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(known)
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _identify(batch.column(text_col), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(frees_memory(predict), schema)


def in_training(key: str = "doc_id") -> Column:
    """Four fifths of the documents, by a checksum of their id; the others are held out."""
    return F.crc32(F.col(key).cast("string")) % 5 != 0


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    known = learn_filter(docs.where(in_training()))
    texts = docs.select("doc_id", (~in_training()).alias("held_out"), "text")
    # the text is only needed until the prediction is made
    return identify_languages(texts, known).drop("text")
