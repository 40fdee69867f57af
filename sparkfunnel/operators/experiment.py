"""Experiment arms, exposure clean-up and two-arm test statistics.

Arm 1 is control and arm 2 treatment; ``n`` sessions, ``x`` conversions and ``p = x / n``.
All statistics are column expressions over one aggregate row per experiment (or segment), so
a readout is one scan, one small aggregate and a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfunnel.functions.hashing import keyed_uniform
from sparkfunnel.functions.numeric import (
    chi2_1df_upper_tail,
    normal_two_sided_tail,
    round_half_even,
    safe_div,
)
from sparkfunnel.functions.text import normalized
from sparkfunnel.operators.ranking import keyed_rank

CONTROL = "control"
TREATMENT = "treatment"


def assign_arms(df: DataFrame, key: str = "session_id", control_share: float = 0.5,
                salt: str = "ab", arm_col: str = "ab_group") -> DataFrame:
    """Stand-in arm per row from a keyed hash: control when ``u(key, salt) < control_share``."""
    arm = F.when(keyed_uniform(key, salt) < F.lit(float(control_share)), F.lit(CONTROL)).otherwise(F.lit(TREATMENT))
    return df.withColumn(arm_col, arm)


def clean_exposures(exposures: DataFrame) -> DataFrame:
    """One row per (experiment, session) with its arm and first exposure time.

    Arms are trimmed and lower-cased and NULL arms dropped; repeated exposures count once and a
    session seen in both arms of an experiment is dropped.  The data are hash-partitioned by
    ``session_id`` before the aggregate, so the result is already partitioned for the join
    to sessions and that join needs no further exchange on this side.
    """
    arms = exposures.select(
        "experiment_id", "session_id", normalized("arm").alias("arm"), "exposed_at"
    ).where(F.col("arm").isNotNull())
    per_session = (
        arms.repartition("session_id")
        .groupBy("session_id", "experiment_id")
        .agg(F.min("arm").alias("_lo"), F.max("arm").alias("_hi"), F.min("exposed_at").alias("first_exposed_at"))
        .where(F.col("_lo") == F.col("_hi"))
    )
    return per_session.select("experiment_id", "session_id", F.col("_lo").alias("ab_group"), "first_exposed_at")


def exposed_sessions(exposures: DataFrame, current: DataFrame) -> DataFrame:
    """Clean exposures joined to the current sessions on ``session_id``."""
    return clean_exposures(exposures).join(current, "session_id", "inner")


def arm_totals(df: DataFrame, group_cols, arm_col: str = "ab_group", label: str = "converted",
               value_col: str | None = None) -> DataFrame:
    """Per group: ``n1, x1, n2, x2`` and, with ``value_col``, the sum and count of the value
    over converted rows of both arms (as exact decimal)."""
    is1 = F.col(arm_col) == F.lit(CONTROL)
    is2 = F.col(arm_col) == F.lit(TREATMENT)
    aggs = [
        F.count_if(is1).alias("n1"),
        F.coalesce(F.sum(F.when(is1, F.col(label))), F.lit(0)).cast("long").alias("x1"),
        F.count_if(is2).alias("n2"),
        F.coalesce(F.sum(F.when(is2, F.col(label))), F.lit(0)).cast("long").alias("x2"),
    ]
    if value_col:
        conv = (F.col(label) == F.lit(1)) & (is1 | is2)
        aggs += [
            F.sum(F.when(conv, F.col(value_col).cast("decimal(18,2)"))).alias("_vsum"),
            F.count_if(conv & F.col(value_col).isNotNull()).alias("_vcnt"),
        ]
    return df.groupBy(*group_cols).agg(*aggs)


def _rates():
    n1, x1, n2, x2 = (F.col(c).cast("double") for c in ("n1", "x1", "n2", "x2"))
    p1 = safe_div(x1, n1)
    p2 = safe_div(x2, n2)
    q = safe_div(x1 + x2, n1 + n2)
    se = F.sqrt(q * (F.lit(1.0) - q) * (safe_div(F.lit(1.0), n1) + safe_div(F.lit(1.0), n2)))
    return p1, p2, q, se


def z_columns(alpha: Column | None = None) -> dict:
    """Pooled two-proportion z-test: ``z_stat`` (4 dp), ``p_value`` (6 dp), ``significant``."""
    p1, p2, _, se = _rates()
    z = F.when(se > F.lit(0.0), (p2 - p1) / se)
    p = normal_two_sided_tail(z)
    out = {"z_stat": round_half_even(z, 4), "p_value": round_half_even(p, 6)}
    if alpha is not None:
        out["significant"] = p < alpha
    return out


def chi_square_columns() -> dict:
    """Yates-corrected chi-square of the 2x2 arm-by-outcome table and its p-value."""
    n1, x1, n2, x2 = (F.col(c).cast("double") for c in ("n1", "x1", "n2", "x2"))
    total = n1 + n2
    conv = x1 + x2
    cells = [  # (observed, row total, column total)
        (n1 - x1, n1, total - conv),
        (x1, n1, conv),
        (n2 - x2, n2, total - conv),
        (x2, n2, conv),
    ]
    expected = [safe_div(r * c, total) for _, r, c in cells]
    defined = None
    stat = F.lit(0.0)
    for (obs, _, _), e in zip(cells, expected):
        ok = e.isNotNull() & (e > F.lit(0.0))
        defined = ok if defined is None else defined & ok
        stat = stat + F.pow(F.greatest(F.abs(obs - e) - F.lit(0.5), F.lit(0.0)), F.lit(2.0)) / e
    chi2 = F.when(defined, stat)
    return {"chi2": round_half_even(chi2, 4), "p_chi": round_half_even(chi2_1df_upper_tail(chi2), 6)}


def uplift_columns() -> dict:
    """Relative uplift % (2 dp) and the 95% interval of ``p2 - p1`` with the pooled se (4 dp)."""
    p1, p2, _, se = _rates()
    diff = p2 - p1
    return {
        "relative_uplift": round_half_even(safe_div(diff, p1) * F.lit(100.0), 2),
        "ci_lo": round_half_even(diff - F.lit(1.96) * se, 4),
        "ci_hi": round_half_even(diff + F.lit(1.96) * se, 4),
    }


def revenue_columns() -> dict:
    """Average converted order value, extra conversions (raw and size-adjusted) and the
    revenue they imply; needs ``arm_totals(..., value_col=...)``."""
    p1, p2, _, _ = _rates()
    mean = F.try_divide(F.col("_vsum"), F.col("_vcnt").cast("decimal(20,0)")).cast("double")
    extra = (F.col("x2") - F.col("x1")).cast("long")
    return {
        "avg_order_value": round_half_even(mean, 2),
        "extra_conversions": extra,
        "extra_conversions_adj": round_half_even((p2 - p1) * F.col("n2").cast("double"), 2),
        "revenue_lift": round_half_even(extra.cast("double") * mean, 2),
    }


def recover_targets(df: DataFrame, stage: str, reason: str, fraction: float, last_stage: str,
                    arm_col: str = "ab_group", key: str = "session_id", salt: str = "sample") -> DataFrame:
    """What-if recovery: of the treatment rows lost at ``stage`` for ``reason`` (``m`` rows),
    the ``rint(fraction * m)`` with the smallest ``(u(key, salt), key)`` are recovered: they
    reach ``last_stage``, lose their exit reason and convert with ``order_value =
    cart_value``.  Adds ``recovered``.

    Only the targeted rows are ranked; they are joined back on the key, so the full table,
    already partitioned by the key, is not reshuffled.
    """
    targets = df.where(
        (F.col(arm_col) == F.lit(TREATMENT))
        & (F.col("exited_at") == F.lit(stage))
        & (F.col("exit_reason") == F.lit(reason))
    ).select(key)
    ranked = keyed_rank(targets, key, salt, (), rank_col="_r", total_col="_m")
    chosen = ranked.where(F.col("_r") <= F.rint(F.lit(float(fraction)) * F.col("_m"))).select(
        key, F.lit(True).alias("_rec")
    )
    out = df.join(chosen, key, "left")
    rec = F.coalesce(F.col("_rec"), F.lit(False))
    return (
        out.withColumn("exited_at", F.when(rec, F.lit(last_stage)).otherwise(F.col("exited_at")))
        .withColumn("exit_reason", F.when(rec, F.lit(None).cast("string")).otherwise(F.col("exit_reason")))
        .withColumn("converted", F.when(rec, F.lit(1)).otherwise(F.col("converted")))
        .withColumn("order_value", F.when(rec, F.col("cart_value")).otherwise(F.col("order_value")))
        .withColumn("recovered", rec)
        .drop("_rec")
    )


def exposure_health(exposures: DataFrame, experiments: DataFrame) -> DataFrame:
    """Whether the exposure log of each of ``experiments`` (a small table) can be trusted.

    Counts sessions seen in one arm only and in both, exposures without a valid arm and those outside
    the experiment's dates, and tests the split of sessions against ``control_share`` (chi-square with one degree of
    freedom, no correction; null where an expected count is 0).
    """
    plans = experiments.select("experiment_id", "start_date", "end_date", "control_share")
    arm, day = normalized("arm"), F.to_date("exposed_at")
    seen = lambda name: F.coalesce(F.max(arm == name), F.lit(False)).alias(name)
    by_session = exposures.join(F.broadcast(plans), "experiment_id").groupBy("experiment_id", "session_id").agg(
        seen("control"), seen("treatment"), F.count_if(~F.coalesce(arm.isin("control", "treatment"), F.lit(False))).alias("unassigned"),
        F.count_if((day < F.col("start_date")) | (day > F.col("end_date"))).alias("outside"))
    counts = by_session.groupBy("experiment_id").agg(
        F.count_if(F.expr("control AND NOT treatment")).alias("control_sessions"), F.count_if(F.expr("treatment AND NOT control")).alias("treatment_sessions"),
        F.count_if(F.expr("control AND treatment")).alias("crossed_sessions"), F.sum("unassigned").alias("unassigned_exposures"),
        F.sum("outside").alias("outside_exposures"))
    rows = plans.join(counts, "experiment_id", "left").na.fill(0, counts.columns[1:])
    total = F.col("control_sessions") + F.col("treatment_sessions")
    gap = lambda seen, share: safe_div((F.col(seen) - share * total) ** 2, share * total)
    chi2 = gap("control_sessions", F.col("control_share")) + gap("treatment_sessions", 1 - F.col("control_share"))
    return rows.select(*counts.columns, round_half_even(chi2, 4).alias("chi2"), round_half_even(chi2_1df_upper_tail(chi2), 6).alias("p_value"))
