"""Model rows and their numeric coding.

Categories become 0-based codes in alphabetical order of the values seen in the model rows,
with NULL taken as the text ``nan``; Spark's ``StringIndexer`` with ``alphabetAsc`` order
does exactly that and is kept inside the saved model, so raw rows can be scored later.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfunnel.operators.ranking import keyed_rank

FEATURES = ["device", "load_time_s", "hour", "is_weekend", "is_new_user", "price_range",
            "n_pages_viewed", "has_coupon", "cart_value", "utm_source"]
CATEGORICAL = ["device", "price_range", "utm_source"]
INTEGER_FEATURES = ["hour", "is_weekend", "is_new_user", "n_pages_viewed", "has_coupon"]
LABEL = "converted"
KEY = "session_id"
MISSING = "nan"


def code_name(feature: str) -> str:
    return f"{feature}_code" if feature in CATEGORICAL else feature


CODED = [code_name(f) for f in FEATURES]


def model_rows(current_sessions: DataFrame) -> DataFrame:
    """Current sessions (device already normalised) with a known load time: key, the ten
    features and the label."""
    return current_sessions.where(F.col("load_time_s").isNotNull()).select(KEY, *FEATURES, LABEL)


def fill_missing(df: DataFrame) -> DataFrame:
    return df.fillna(MISSING, subset=CATEGORICAL)


def fit_indexers(rows: DataFrame) -> list:
    """The fitted category encoder (alphabetical codes), all three columns in one pass."""
    filled = fill_missing(rows).select(*[F.col(c).alias(f"{c}_key") for c in CATEGORICAL])
    model = StringIndexer(
        inputCols=[f"{c}_key" for c in CATEGORICAL], outputCols=[f"{c}_idx" for c in CATEGORICAL],
        stringOrderType="alphabetAsc", handleInvalid="keep",
    ).fit(filled)
    return [model]


def apply_codes(rows: DataFrame, indexers: list, *more: str) -> DataFrame:
    """Coded features as plain numbers (no nominal metadata, so trees split on order), with the columns of ``more``."""
    out = fill_missing(rows)
    out = out.select("*", *[F.col(c).alias(f"{c}_key") for c in CATEGORICAL])
    for m in indexers:
        out = m.transform(out)
    return out.select(
        KEY,
        *[
            (F.col(f"{f}_idx").cast("int").alias(code_name(f)) if f in CATEGORICAL else F.col(f))
            for f in FEATURES
        ],
        LABEL,
        *more,
    )


def indexer_labels(indexers: list) -> dict:
    out = {}
    for m in indexers:
        for col, labels in zip(m.getInputCols(), m.labelsArray):
            out[col.removesuffix("_key")] = list(labels)
    return out


def standardize(rows: DataFrame, cols, suffix: str = "_z") -> DataFrame:
    """Centre each column and divide by its population standard deviation over ``rows``;
    a constant column gives 0.  The statistics are one aggregate row, broadcast back."""
    stats = rows.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)],
    )
    joined = rows.crossJoin(F.broadcast(stats))
    return joined.select(
        KEY,
        *[
            F.when(F.col(f"_s{i}") > F.lit(0.0), (F.col(c).cast("double") - F.col(f"_m{i}")) / F.col(f"_s{i}"))
            .otherwise(F.lit(0.0))
            .alias(f"{c.removesuffix('_code')}{suffix}")
            for i, c in enumerate(cols)
        ],
    )


def stratified_split(rows: DataFrame, test_fraction: float = 0.2, salt: str = "split") -> DataFrame:
    """Adds ``split`` (train or test): ``ceil(test_fraction * n)`` test rows shared among the
    classes by largest remainder (ties to the smaller label), the rows with the smallest
    ``(u(key, salt), key)`` of each class taken as test."""
    counts = {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    t = math.ceil(Fraction(str(test_fraction)) * n)
    quotas = {c: (t * k) // n for c, k in counts.items()} if n else {}
    rest = t - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n) / n if n else 0, c))
    for c in order[:rest]:
        quotas[c] += 1
    pairs = []
    for c, q in quotas.items():
        pairs += [F.lit(c), F.lit(q)]
    quota = F.try_element_at(F.create_map(*pairs), F.col(LABEL)) if pairs else F.lit(0)
    ranked = keyed_rank(rows, KEY, salt, [LABEL], rank_col="_r")
    return ranked.withColumn("split", F.when(F.col("_r") <= quota, F.lit("test")).otherwise(F.lit("train"))).drop("_r")


def stratified_folds(rows: DataFrame, k: int = 5, salt: str = "fold") -> DataFrame:
    """Adds ``fold``: ``(r - 1) mod k`` for the rank ``r`` by ``(u(key, salt), key)`` in its class."""
    ranked = keyed_rank(rows, KEY, salt, [LABEL], rank_col="_r")
    return ranked.withColumn("fold", ((F.col("_r") - F.lit(1)) % F.lit(k)).cast("int")).drop("_r")


def sample_rows(rows: DataFrame, n: int = 500, salt: str = "explain") -> DataFrame:
    """The ``n`` rows with the smallest ``(u(key, salt), key)``: a bounded top-n, kept per
    partition and merged, never a full sort."""
    from sparkfunnel.functions.hashing import keyed_uniform

    return rows.withColumn("_u", keyed_uniform(KEY, salt)).orderBy("_u", KEY).limit(n).drop("_u")
