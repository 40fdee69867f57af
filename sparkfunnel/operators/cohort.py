"""Monthly cohort retention.

An entity's cohort is the month of its first row (converted or not); a row's period is the
number of calendar months from the cohort month to the row's month.  Rows are first rolled
up to one row per entity and month (partial aggregation absorbs entities with very many
rows), so the per-entity window that finds the cohort sees at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfunnel.functions.numeric import safe_div


def month_index(c) -> Column:
    """Months since year 0 of a date or timestamp: calendar month arithmetic on integers."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * F.lit(12) + F.month(c) - F.lit(1)


def month_text(idx) -> Column:
    """``yyyy-MM`` text of a month index."""
    idx = F.col(idx) if isinstance(idx, str) else idx
    y = F.floor(idx / F.lit(12)).cast("int")
    m = (idx - y * F.lit(12) + F.lit(1)).cast("int")
    return F.format_string("%04d-%02d", y, m)


def entity_months(df: DataFrame, entity: str, ts: str, label: str = "converted") -> DataFrame:
    """One row per entity and month with the entity's cohort month and the period number;
    ``active`` is 1 when the entity converted in that month."""
    monthly = (
        df.where(F.col(entity).isNotNull())
        .groupBy(entity, month_index(ts).alias("month_idx"))
        .agg(F.max(F.col(label)).alias("active"))
    )
    first = F.min("month_idx").over(Window.partitionBy(entity))
    return monthly.withColumn("cohort_idx", first).withColumn(
        "period_number", (F.col("month_idx") - F.col("cohort_idx")).cast("int")
    )


def cohort_counts(months: DataFrame) -> DataFrame:
    """Distinct converting entities per cohort month and period."""
    return (
        months.where(F.col("active") == F.lit(1))
        .groupBy("cohort_idx", "period_number")
        .agg(F.count("*").alias("shoppers"))
    )


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Count over the cohort's period-0 count, rounded to 3 decimals and shown as percent
    (``rint(1000 * ratio) / 10``); NULL when the cohort has no period-0 converter."""
    base = F.max(F.when(F.col("period_number") == F.lit(0), F.col("shoppers"))).over(
        Window.partitionBy("cohort_idx")
    )
    ratio = safe_div(F.col("shoppers"), base)
    return counts.withColumn("retention", F.rint(ratio * F.lit(1000.0)) / F.lit(10.0))


def cohort_matrix(retention: DataFrame, periods=range(6)) -> DataFrame:
    """One row per cohort, one column ``p<k>`` per period; gaps are NULL."""
    periods = list(periods)
    wide = retention.groupBy("cohort_idx").pivot("period_number", periods).agg(F.first("retention"))
    return wide.select(
        month_text("cohort_idx").alias("cohort_month"),
        *[F.col(str(p)).cast("double").alias(f"p{p}") for p in periods],
    )
