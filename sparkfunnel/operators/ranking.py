"""Exact ranks by a keyed hash, without a single-task window.

A window ordered over a whole table (or over a binary label) runs in one or two tasks.  Here
rows are first cut into buckets by ``floor(u * B)`` of their keyed uniform ``u``; because
``u`` is a hash of distinct keys, buckets are evenly filled and no bucket can be hot.  Row
counts per bucket (a tiny aggregate) give each bucket's offset through a running sum, and a
window partitioned by bucket numbers the rows inside it.  rank = offset + row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfunnel.functions.hashing import keyed_uniform

# Fixed fine bucketing: 2^16 evenly filled buckets keep each ranking window near 150k rows
# even at 10^10 rows, and the offsets table (one row per non-empty bucket and partition
# value) stays a small broadcast.  A fixed count needs no counting pass first.
DEFAULT_BUCKETS = 1 << 16


def keyed_rank(df: DataFrame, key: str, salt: str, partition_cols=(), buckets: int = DEFAULT_BUCKETS,
               rank_col: str = "rank", total_col: str | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based rank of each row by ``(u(key, salt), key)`` within
    ``partition_cols``; optionally ``total_col``, the row count of the row's partition.

    ``buckets`` sets the parallelism of the ranking window; the offsets table has up to
    ``buckets`` rows per partition value, so ``partition_cols`` must be low-cardinality
    (a class label, a flag).
    """
    parts = list(partition_cols)
    with_u = df.withColumn("_u", keyed_uniform(key, salt)).withColumn(
        "_b", F.least(F.floor(F.col("_u") * F.lit(buckets)).cast("int"), F.lit(buckets - 1))
    )
    counts = with_u.groupBy(*parts, "_b").agg(F.count("*").alias("_cnt"))
    before = Window.partitionBy(*parts).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_cnt").over(Window.partitionBy(*parts)))
    offsets = offsets.drop("_cnt")
    inner = Window.partitionBy(*parts, "_b").orderBy("_u", key)
    ranked = with_u.join(F.broadcast(offsets), on=[*parts, "_b"], how="inner").withColumn(
        rank_col, (F.col("_off") + F.row_number().over(inner)).cast("long")
    )
    return ranked.drop("_u", "_b", "_off")


def keyed_sample_exact(df: DataFrame, key: str, salt: str, fraction: float, partition_cols=(),
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly ``rint(fraction * m)`` of the ``m`` rows (per partition), without replacement:
    those with the smallest ``(u(key, salt), key)``."""
    ranked = keyed_rank(df, key, salt, partition_cols, buckets, "_r", "_m")
    keep = F.col("_r") <= F.rint(F.lit(float(fraction)) * F.col("_m"))
    return ranked.where(keep).drop("_r", "_m")
