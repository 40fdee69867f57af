"""Funnel reach, losses and drop-off breakdowns over a table of sessions with a ``step_idx``.

Reaching a stage means the session's last stage has that ``step_idx`` or a higher one.  All
stage counts of a group come from one aggregate of conditional counts (one scan, partial
aggregation before the single shuffle); the few result rows are then unpivoted and the
loss ratios computed with small windows over the stage order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfunnel.functions.numeric import round_half_even, safe_div
from sparkfunnel.operators.stages import Ladder


def pct(num, den, digits: int = 2) -> Column:
    """``num / den * 100`` rounded half to even; the fraction is taken first."""
    return round_half_even(safe_div(num, den) * F.lit(100.0), digits)


def funnel_reach(df: DataFrame, ladder: Ladder, group_cols=(), idx_col: str = "step_idx") -> DataFrame:
    """Sessions reaching each stage, one row per group and stage, zero counts included.

    Columns: ``group_cols``, ``step_idx``, ``stage``, ``users`` and ``group_sessions`` (all
    sessions of the group).
    """
    group_cols = list(group_cols)
    aggs = [F.count("*").alias("_n")] + [
        F.count_if(F.col(idx_col) >= F.lit(i)).alias(f"_u{k}") for k, i in enumerate(ladder.indexes)
    ]
    counted = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("step_idx"),
                F.lit(s).alias("stage"),
                F.col(f"_u{k}").cast("long").alias("users"),
            )
            for k, (i, s) in enumerate(zip(ladder.indexes, ladder.stages))
        ]
    )
    return counted.select(*group_cols, F.col("_n").cast("long").alias("group_sessions"), F.inline(rows))


def funnel_summary(reach: DataFrame, group_cols=()) -> DataFrame:
    """Losses between consecutive stages and conversion percentages.

    ``drop_off`` is the previous stage's users minus this stage's (0 on the first stage);
    ``drop_off_pct`` and ``stage_conv_pct`` are relative to the previous stage and
    ``overall_conv`` to the first; percentages are rounded half to even to 2 decimals and
    undefined ones are 0.
    """
    w = Window.partitionBy(*group_cols).orderBy("step_idx")
    prev = F.lag("users").over(w)
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    zero = F.lit(0.0)
    return (
        reach.withColumn("_prev", prev)
        .withColumn("_first", first)
        .withColumn("drop_off", F.coalesce((F.col("_prev") - F.col("users")).cast("double"), zero))
        .withColumn("drop_off_pct", F.coalesce(pct(F.col("_prev") - F.col("users"), "_prev"), zero))
        .withColumn("stage_conv_pct", F.coalesce(pct("users", "_prev"), zero))
        .withColumn("overall_conv", F.coalesce(pct("users", "_first"), zero))
        .drop("_prev", "_first")
    )


def stage_losses(df: DataFrame, ladder: Ladder) -> DataFrame:
    """Per stage after the first: unrounded loss % relative to the previous stage (NULL if 0)."""
    reach = funnel_reach(df, ladder)
    w = Window.orderBy("step_idx")
    return (
        reach.withColumn("_prev", F.lag("users").over(w))
        .where(F.col("_prev").isNotNull())
        .withColumn("loss_pct", safe_div(F.col("_prev") - F.col("users"), "_prev") * F.lit(100.0))
        .select("step_idx", "stage", "users", "loss_pct")
    )


def stage_criticality(df: DataFrame, ladder: Ladder, high: float = 30.0, critical: float = 40.0) -> DataFrame:
    """Rank transitions by rounded loss % and tag them normal, high or critical."""
    losses = stage_losses(df, ladder).withColumn(
        "drop_off_pct", F.coalesce(round_half_even("loss_pct", 2), F.lit(0.0))
    )
    w = Window.orderBy(F.desc("drop_off_pct"))
    level = (
        F.when(F.col("drop_off_pct") >= F.lit(critical), "critical")
        .when(F.col("drop_off_pct") >= F.lit(high), "high")
        .otherwise("normal")
    )
    return losses.select(
        "stage", "drop_off_pct", F.rank().over(w).cast("int").alias("rank"), level.alias("level")
    )


def exit_reason_counts(df: DataFrame, stage: str, stage_col: str = "exited_at") -> DataFrame:
    """Counts of non-NULL exit reasons of sessions that left at ``stage``."""
    return (
        df.where((F.col(stage_col) == F.lit(stage)) & F.col("exit_reason").isNotNull())
        .groupBy("exit_reason")
        .agg(F.count("*").alias("sessions"))
    )


def top_reasons_by_stage(df: DataFrame, ladder: Ladder, k: int = 5) -> DataFrame:
    """The ``k`` most frequent exit reasons of every stage but the last; ties by reason."""
    counts = (
        df.where(F.col("exit_reason").isNotNull() & (F.col("step_idx") != F.lit(ladder.last_index)))
        .groupBy("step_idx", "exited_at", "exit_reason")
        .agg(F.count("*").alias("sessions"))
    )
    w = Window.partitionBy("step_idx").orderBy(F.desc("sessions"), F.asc("exit_reason"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select(F.col("exited_at").alias("stage"), "rank", "exit_reason", "sessions")
    )


def conversion_by(df: DataFrame, dim: str, label: str = "converted") -> DataFrame:
    """Conversions, sessions and conversion % (2 dp) per non-NULL value of ``dim``."""
    return (
        df.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(F.sum(label).cast("long").alias("conversions"), F.count("*").alias("sessions"))
        .withColumn("conv_rate", pct("conversions", "sessions"))
    )


def hourly_dropoff(df: DataFrame, hour_col: str = "hour", label: str = "converted") -> DataFrame:
    """Sessions, conversions and the non-converting share (%, 2 dp) per observed hour."""
    return (
        df.where(F.col(hour_col).isNotNull())
        .groupBy(hour_col)
        .agg(F.count("*").alias("sessions"), F.sum(label).cast("long").alias("conversions"))
        .withColumn(
            "drop_rate",
            round_half_even((F.lit(1.0) - safe_div("conversions", "sessions")) * F.lit(100.0), 2),
        )
    )


def monthly_trend(df: DataFrame, month_col: str = "month", label: str = "converted") -> DataFrame:
    """Session volume and conversion % per month."""
    return (
        df.where(F.col(month_col).isNotNull())
        .groupBy(month_col)
        .agg(F.count("session_id").alias("sessions"), F.sum(label).cast("long").alias("conversions"))
        .withColumn("conv_rate", pct("conversions", "sessions"))
    )


def class_balance(df: DataFrame, label: str = "converted") -> DataFrame:
    """Sessions and share (3 dp) of each label value."""
    counts = df.groupBy(label).agg(F.count("*").alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy())
    return counts.withColumn("proportion", round_half_even(safe_div(F.col("sessions"), total), 3))


def dropoff_by_threshold(df: DataFrame, col: str = "load_time_s", threshold: float = 4.0,
                         label: str = "converted") -> DataFrame:
    """Non-conversion % of sessions above ``threshold`` versus the rest, and their ratio."""
    slow = F.col(col) > F.lit(threshold)
    agg = df.where(F.col(col).isNotNull()).agg(
        F.count_if(slow).alias("slow_sessions"),
        F.count_if(~slow).alias("fast_sessions"),
        F.sum(F.when(slow, F.col(label))).alias("_slow_conv"),
        F.sum(F.when(~slow, F.col(label))).alias("_fast_conv"),
    )
    slow_rate = (F.lit(1.0) - safe_div("_slow_conv", "slow_sessions")) * F.lit(100.0)
    fast_rate = (F.lit(1.0) - safe_div("_fast_conv", "fast_sessions")) * F.lit(100.0)
    return agg.select(
        F.col("slow_sessions").cast("long"),
        F.col("fast_sessions").cast("long"),
        round_half_even(slow_rate, 2).alias("slow_drop_rate"),
        round_half_even(fast_rate, 2).alias("fast_drop_rate"),
        round_half_even(F.try_divide(slow_rate, fast_rate), 4).alias("drop_ratio"),
    )


def headline_kpis(df: DataFrame, ladder: Ladder) -> DataFrame:
    """One row: sessions, orders, conversion %, worst transition and top exit reason."""
    totals = df.agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("step_idx") == F.lit(ladder.last_index)).alias("orders"),
    ).withColumn("conversion_pct", pct("orders", "sessions"))
    losses = stage_losses(df, ladder).where(F.col("loss_pct").isNotNull())
    worst = losses.agg(
        F.min_by(F.struct("stage", "loss_pct"), F.struct(-F.col("loss_pct"), F.col("step_idx"))).alias("w")
    ).select(F.col("w.stage").alias("worst_stage"), round_half_even("w.loss_pct", 2).alias("worst_drop_pct"))
    reasons = (
        df.where(F.col("exit_reason").isNotNull())
        .groupBy("exit_reason")
        .agg(F.count("*").alias("n"))
        .agg(F.min_by(F.struct("exit_reason", "n"), F.struct(-F.col("n"), F.col("exit_reason"))).alias("r"))
        .select(F.col("r.exit_reason").alias("top_exit_reason"), F.col("r.n").alias("top_reason_sessions"))
    )
    return totals.crossJoin(worst).crossJoin(reasons).select(
        F.col("sessions").cast("long"),
        F.col("orders").cast("long"),
        "conversion_pct",
        "worst_stage",
        "worst_drop_pct",
        "top_exit_reason",
        F.col("top_reason_sessions").cast("long"),
    )


def conversion_by_segments(df: DataFrame, dims, label: str = "converted") -> DataFrame:
    """Conversion per value of each dimension and overall, as one grouping-sets aggregate."""
    dims = list(dims)
    sets = [[d] for d in dims] + [[]]
    cube = df.groupingSets(sets, *dims).agg(
        F.count("*").alias("sessions"),
        F.sum(label).cast("long").alias("conversions"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    dimension = F.lit("all")
    value = F.lit(None).cast("string")
    for d in reversed(dims):
        dimension = F.when(F.col(f"_g_{d}") == F.lit(0), F.lit(d)).otherwise(dimension)
        value = F.when(F.col(f"_g_{d}") == F.lit(0), F.col(d).cast("string")).otherwise(value)
    out = cube.select(dimension.alias("dimension"), value.alias("value"), "sessions", "conversions")
    out = out.where((F.col("dimension") == F.lit("all")) | F.col("value").isNotNull())
    return out.withColumn("conv_rate", pct("conversions", "sessions"))


def unusual_losses(reach: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Compare each day's losses at every funnel step with those of the ``days`` calendar days before.

    ``reach`` is :func:`funnel_reach` per ``date``.  ``z_stat`` is the pooled two-proportion statistic
    of the day against the earlier days, null where it is undefined; ``alert`` is true above ``threshold``.
    The windows hold one row per day, whatever the number of sessions.
    """
    steps = reach.withColumn("entered", F.lag("users").over(Window.partitionBy("date").orderBy("step_idx"))).where("entered IS NOT NULL")
    steps = steps.withColumn("lost", F.col("entered") - F.col("users"))
    before = Window.partitionBy("step_idx").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    steps = steps.select("date", "stage", "entered", "lost", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"base_{c}") for c in ("entered", "lost")))
    pooled = safe_div(F.col("base_lost") + F.col("lost"), F.col("base_entered") + F.col("entered"))
    spread = F.sqrt(pooled * (1 - pooled) * (safe_div(F.lit(1), "base_entered") + safe_div(F.lit(1), "entered")))
    z = safe_div(safe_div("lost", "entered") - safe_div("base_lost", "base_entered"), spread)
    return steps.withColumns({"z_stat": round_half_even(z, 4), "alert": F.coalesce(z > threshold, F.lit(False))})
