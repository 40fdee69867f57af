"""Clean a table of documents and turn it into token ids for language-model training.

Each stage reads what the one before has kept and written.  ``run`` applies all of them:

1. language identification: documents in none of the corpus's languages go,
2. near copies: one document of each group stays,
3. decontamination: documents that repeat a benchmark item word for word go,
4. secrets: keys and passwords are masked,
5. byte-pair encoding: the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.llm.bpe import encode_texts, vocabulary_file
from sparkfunnel.llm.joins import few_ids
from sparkfunnel.llm.language import UNKNOWN, identify_languages, learn_filter
from sparkfunnel.llm.phrases import find_test_items, most_covered_by_one
from sparkfunnel.llm.secrets import mask_secrets
from sparkfunnel.llm.similar import similar_groups
from sparkfunnel.sources.writers import stored

#: Smallest share of a text's letter n-grams that its language must explain; ordinary text has over 0.5.
LEAST_LANGUAGE_SCORE = 0.3
#: Words in a row that show that a benchmark item was copied.
COPIED_WORDS = 10
#: Share of a document's words that a shorter item must cover; answers such as "yes" occur in any text.
LEAST_SHORT_ITEM_SHARE = 0.5


def _without(docs: DataFrame, ids: DataFrame, job: str) -> DataFrame:
    """``docs`` without those whose id is in ``ids``."""
    gone = few_ids(stored(ids.select(F.col("doc_id").alias("_gone")), job))
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def _distinct_rows(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and text.  Only rows whose id occurs again are shuffled."""
    again = stored(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_again")), "pipeline-repeated-ids")
    if again.isEmpty():
        return docs
    again, same = few_ids(again), F.col("doc_id").eqNullSafe(F.col("_again"))
    return docs.join(again, same, "left_anti").union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that are written in one of the languages that ``lang`` names across the table.
    Texts that are null or have no letter go."""
    others = [c for c in docs.columns if c != "text"]
    found = identify_languages(docs.select(F.struct(*others).alias("others"), "text"), learn_filter(docs))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five words, similarity 0.8),
    and one row of those that repeat id and text."""
    docs = _distinct_rows(docs)
    groups = similar_groups(docs, n=5, percent=80)
    return _without(docs, groups.where("doc_id <> component_id"), "pipeline-copies")


def not_in_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of an item of ``benchmark``, and those of whose
    words a shorter item covers at least half."""
    found = find_test_items(docs, spark.read.parquet(f"{base}/benchmark.parquet"), COPIED_WORDS)
    copied = F.exists("matches", lambda m: m["length"] >= COPIED_WORDS)
    mostly = most_covered_by_one(F.col("matches")) >= LEAST_SHORT_ITEM_SHARE * F.col("n_words")
    return _without(docs, found.where((F.size("matches") > 0) & (copied | mostly)), "pipeline-contaminated")


def secrets_masked(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask secrets in the texts; no document goes."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id``, the token ``ids`` and the text ``decoded`` from them."""
    return encode_texts(docs.select("doc_id", "text"), vocabulary_file()).drop("text")


STAGES = [
    ("language identification", known_languages),
    ("near copies", one_of_each_group),
    ("benchmark decontamination", not_in_benchmark),
    ("secrets", secrets_masked),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``base``; each result is stored and read again."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name.replace(' ', '-')}")
    return docs
