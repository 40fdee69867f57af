"""Packed sequences, clusters and token alignment against plain Python over small rows built here.
All texts in this file are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfunnel.llm import alignment, bpe, centroids, packing

SCHEMA = "doc_id long, text string, length string, place string"  # with names that the jobs add themselves
TEXTS = [None, "", " ", "one", "One two, three!", "One two, three!", "  two  blanks ", "café ▁ \U0001f600", "<|endoftext|> <s> 0x41",
         " " * 5000 + "x", "\n\n\tend\r\n", " ".join(f"word{k % 97} the of" for k in range(6000))] + ["the same line again."] * 40


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k // 2, t, "x", None) for k, t in enumerate(TEXTS)], SCHEMA)  # ids repeat


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def check_sequences(rows, capacity):
    place = 0
    rows = sorted(rows, key=lambda r: (r["sequence_id"], r["offset"]))
    for k, r in enumerate(rows):
        place = place if k and rows[k - 1]["sequence_id"] == r["sequence_id"] else 0
        assert r["offset"] == place
        place += r["length"]
        assert place <= capacity
    return len({r["sequence_id"] for r in rows})


@pytest.mark.parametrize("shard", [1 << 14, 10])
def test_documents_fill_sequences(docs, none, monkeypatch, shard):
    monkeypatch.setattr(packing, "SHARD", shard)
    path = bpe.vocabulary_file()
    assert packing.packed_documents(none, path).count() == 0
    library = Tokenizer.from_file(path)
    expected = Counter()
    for k, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids + [7]
        expected.update((k // 2, n, s, *ids[s:s + 64]) for n, s in enumerate(range(0, len(ids), 64)))
    rows = packing.packed_documents(docs, path, capacity=64, end=7).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], *r["ids"]) for r in rows) == expected
    assert all(r["length"] == len(r["ids"]) for r in rows)
    used = check_sequences(rows, 64)
    assert used <= -(-sum(r["length"] for r in rows) // 64) + (1 if shard > 100 else 8)
    digests = packing.packed_documents(docs, path, capacity=64, end=7, digest=True).collect()
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert Counter((r["doc_id"], r["piece"], r["ids_crc32"]) for r in digests) == Counter((r["doc_id"], r["piece"], crc(r["ids"])) for r in rows)


def test_packing_follows_the_sum_of_squares_rule():
    rng = random.Random(5)
    lengths = np.array([rng.choice([1, 3, 5, 7, 11, 30]) for _ in range(400)])
    sequence, offset = packing.pack(lengths, 30)
    left, at = {}, {}
    for k in np.argsort(-lengths, kind="stable"):
        def squares(target):
            gaps = Counter(({**left, target: left.get(target, 30) - lengths[k]}).values())
            return sum(n * n for gap, n in gaps.items() if gap)
        fits = [s for s in left if left[s] >= lengths[k]]
        assert squares(sequence[k]) == min(map(squares, [*fits, len(left)]))
        assert offset[k] == 30 - left.get(sequence[k], 30)
        left[sequence[k]] = left.get(sequence[k], 30) - lengths[k]
    assert packing.pack(np.zeros(0, int))[0].size == 0


def clusters_by_hand(rows, clusters, rounds, scale):
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows if v is not None and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)]
    points = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]
    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), k) for k, p in enumerate(points))
    for _ in range(rounds):
        owner = [near(v)[1] for _, v in kept]
        for k in range(len(points)):
            own = [v for (_, v), o in zip(kept, owner) if o == k]
            points[k] = [sum(x) // len(own) for x in zip(*own)] if own else points[k]
    return sorted((i, near(v)[1], near(v)[0], points[near(v)[1]]) for i, v in kept)


@pytest.mark.parametrize("clusters, spread", [(1, 1.0), (2, 1.0), (9, 1.0), (9, 0.02), (500, 1.0)])
def test_clusters_are_those_of_plain_k_means(spark, clusters, spread):
    rng = random.Random(clusters)
    rows = [(k, [rng.gauss(k % 5, spread) for _ in range(3)]) for k in range(300)]
    rows += [(k, [1.0, 1.0, 1.0]) for k in range(300, 400)] + [(1, rows[1][1])] * 3  # copies and ties
    rows += [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 2.0]), (905, [float("inf")] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    for rounds in (0, 4):
        found = centroids.cluster_vectors(table, clusters, rounds, size=3, scale=8).collect()
        assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in found) == clusters_by_hand(rows, clusters, rounds, 8)


def test_clusters_of_no_or_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroids.cluster_vectors(spark.createDataFrame([(1, None)], schema), size=3).count() == 0
    huge = spark.createDataFrame([(1, [1e300, 0.0, -1e300]), (2, [0.0, 0.0, 0.0])], schema)
    assert {r["vec_id"]: r["distance"] for r in centroids.cluster_vectors(huge, size=3).collect()} == {1: 0, 2: 0}


def alignment_by_hand(texts):
    a = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))
    byte = {c: k for k, c in enumerate(bpe.byte_characters())}
    found, counts, best = [], Counter(), Counter()
    for text in texts:
        first, second = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        cut_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in first]
        cut_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in second]
        if text and not b"".join(cut_a) == b"".join(cut_b) == f" {text}".encode():
            first, second, cut_a, cut_b = [], [], [], []
        ends_a, ends_b = ([*np.cumsum([len(x) for x in cut])] for cut in (cut_a, cut_b))
        links, groups, at = [], [], (0, 0)
        for end in sorted({*ends_a} & {*ends_b}):
            to = ends_a.index(end) + 1, ends_b.index(end) + 1
            links.append((first[to[0] - 1], second[to[1] - 1]))
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((first, second), at, to)))
            at = to
        counts.update(links)
        found.append((len(first), len(second), links, ";".join(groups)))
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return [(k // 2, a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for k, (a, b, links, groups) in enumerate(found)]


@pytest.mark.parametrize("slice_bytes", [64 << 20, 200])
def test_tokens_of_two_tokenizers_line_up(docs, none, monkeypatch, slice_bytes):
    monkeypatch.setattr(alignment, "SLICE", slice_bytes)  # the second splits the records of a partition over many tasks
    paths = folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model")
    assert alignment.align_tokens(none, *paths).count() == 0
    found = alignment.align_tokens(docs, *paths).collect()
    assert Counter(map(tuple, found)) == Counter(alignment_by_hand(TEXTS))
    sha = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    digests = alignment.align_tokens(docs, *paths, digest=True).collect()
    assert Counter(r["groups"] for r in digests) == Counter(sha(r["groups"]) for r in found)
    assert alignment.align_tokens(docs.where("text IS NULL"), *paths).first()["count_sum"] == 0
