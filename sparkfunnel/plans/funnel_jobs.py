"""Funnel and drop-off jobs over the current sessions of the session export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.config import new_run_dir
from sparkfunnel.operators import funnel as fn
from sparkfunnel.plans.common import CURRENT_SESSIONS_SQL, ladder, sessions
from sparkfunnel.sources import read_back, write_table

_W = "WITH " + CURRENT_SESSIONS_SQL


def funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Sessions reaching each stage with losses and conversion %; writes the funnel table."""
    stages = ladder(spark, base)
    reach = fn.funnel_reach(sessions(spark, base, stages, []), stages).drop("group_sessions")
    summary = fn.funnel_summary(reach).select(
        "step_idx", "stage", "users", "drop_off", "drop_off_pct", "stage_conv_pct", "overall_conv"
    )
    path = write_table(summary.coalesce(1), new_run_dir(spark, "funnel_report"))
    return read_back(spark, path)


FUNNEL_REPORT_SQL = _W + """,
reach AS (
    SELECT f.step_idx, f.stage, (SELECT count(*) FROM cur WHERE cur.step_idx >= f.step_idx)::BIGINT AS users
    FROM funnel_steps f
),
w AS (
    SELECT *, lag(users) OVER (ORDER BY step_idx) AS prev, first(users) OVER (ORDER BY step_idx) AS first_u
    FROM reach
)
SELECT step_idx, stage, users,
       coalesce((prev - users)::DOUBLE, 0) AS drop_off,
       coalesce(round_even((prev - users)::DOUBLE / nullif(prev, 0) * 100 * 100, 0) / 100, 0) AS drop_off_pct,
       coalesce(round_even(users::DOUBLE / nullif(prev, 0) * 100 * 100, 0) / 100, 0) AS stage_conv_pct,
       coalesce(round_even(users::DOUBLE / nullif(first_u, 0) * 100 * 100, 0) / 100, 0) AS overall_conv
FROM w
"""


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One headline row for the dashboard; writes the headline table."""
    stages = ladder(spark, base)
    row = fn.headline_kpis(sessions(spark, base, stages, ["exit_reason"]), stages)
    path = write_table(row.coalesce(1), new_run_dir(spark, "dashboard_kpis"))
    return read_back(spark, path)


DASHBOARD_KPIS_SQL = _W + """,
reach AS (
    SELECT f.step_idx, f.stage, (SELECT count(*) FROM cur WHERE cur.step_idx >= f.step_idx) AS users
    FROM funnel_steps f
),
loss AS (
    SELECT step_idx, stage, (prev - users)::DOUBLE / prev * 100 AS l FROM (
        SELECT *, lag(users) OVER (ORDER BY step_idx) AS prev FROM reach
    ) WHERE prev IS NOT NULL AND prev > 0
),
worst AS (SELECT stage, l FROM loss ORDER BY l DESC, step_idx LIMIT 1),
reasons AS (
    SELECT exit_reason, count(*) AS n FROM cur WHERE exit_reason IS NOT NULL
    GROUP BY 1 ORDER BY n DESC, exit_reason LIMIT 1
),
tot AS (
    SELECT count(*)::BIGINT AS sessions,
           count(*) FILTER (WHERE step_idx = (SELECT max(step_idx) FROM funnel_steps))::BIGINT AS orders
    FROM cur
)
SELECT sessions, orders,
       round_even(orders::DOUBLE / nullif(sessions, 0) * 100 * 100, 0) / 100 AS conversion_pct,
       (SELECT stage FROM worst) AS worst_stage,
       round_even((SELECT l FROM worst) * 100, 0) / 100 AS worst_drop_pct,
       (SELECT exit_reason FROM reasons) AS top_exit_reason,
       (SELECT n FROM reasons)::BIGINT AS top_reason_sessions
FROM tot
"""


def sessions_reaching_stage(spark: SparkSession, base: str, stage: str = "add_to_cart") -> DataFrame:
    """Current sessions that reached ``stage`` or a later one."""
    stages = ladder(spark, base)
    i = stages.index_of(stage)
    return sessions(spark, base, stages, []).where(F.col("step_idx") >= F.lit(i)).select("session_id", "exited_at")


SESSIONS_REACHING_STAGE_SQL = _W + """
SELECT session_id, exited_at FROM cur
WHERE step_idx >= (SELECT step_idx FROM funnel_steps WHERE stage = 'add_to_cart')
"""


def exit_reasons(spark: SparkSession, base: str, stage: str = "product_detail") -> DataFrame:
    """Exit reason counts of current sessions that left the funnel at ``stage``."""
    stages = ladder(spark, base)
    stages.index_of(stage)
    return fn.exit_reason_counts(sessions(spark, base, stages, ["exit_reason"]), stage)


EXIT_REASONS_SQL = _W + """
SELECT exit_reason, count(*)::BIGINT AS sessions FROM cur
WHERE exited_at = 'product_detail' AND exit_reason IS NOT NULL GROUP BY 1
"""


def top_reasons_by_stage(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent exit reasons at every stage except the last."""
    stages = ladder(spark, base)
    return fn.top_reasons_by_stage(sessions(spark, base, stages, ["exit_reason"]), stages, k)


TOP_REASONS_BY_STAGE_SQL = _W + """
SELECT stage, rank::INTEGER AS rank, exit_reason, sessions FROM (
    SELECT exited_at AS stage, exit_reason, count(*)::BIGINT AS sessions,
           row_number() OVER (PARTITION BY exited_at ORDER BY count(*) DESC, exit_reason) AS rank
    FROM cur
    WHERE exit_reason IS NOT NULL AND step_idx < (SELECT max(step_idx) FROM funnel_steps)
    GROUP BY 1, 2
) WHERE rank <= 5
"""


def conversion_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, conversions and conversion % per device."""
    return fn.conversion_by(sessions(spark, base, columns=["device", "converted"]), "device").select(
        "device", "conversions", "sessions", "conv_rate"
    )


CONVERSION_BY_DEVICE_SQL = _W + """
SELECT device, sum(converted)::BIGINT AS conversions, count(*)::BIGINT AS sessions,
       round_even(sum(converted)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS conv_rate
FROM cur WHERE device IS NOT NULL GROUP BY 1
"""


def hourly_dropoff(spark: SparkSession, base: str) -> DataFrame:
    """Non-converting share of sessions per hour of day."""
    return fn.hourly_dropoff(sessions(spark, base, columns=["hour", "converted"])).select("hour", "sessions", "conversions", "drop_rate")


HOURLY_DROPOFF_SQL = _W + """
SELECT hour, count(*)::BIGINT AS sessions, sum(converted)::BIGINT AS conversions,
       round_even((1 - sum(converted)::DOUBLE / count(*)) * 100 * 100, 0) / 100 AS drop_rate
FROM cur WHERE hour IS NOT NULL GROUP BY 1
"""


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Session volume and conversion % per calendar month."""
    return fn.monthly_trend(sessions(spark, base, columns=["month", "converted"])).select("month", "sessions", "conversions", "conv_rate")


MONTHLY_TREND_SQL = _W + """
SELECT month, count(session_id)::BIGINT AS sessions, sum(converted)::BIGINT AS conversions,
       round_even(sum(converted)::DOUBLE / count(session_id) * 100 * 100, 0) / 100 AS conv_rate
FROM cur WHERE month IS NOT NULL GROUP BY 1
"""


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Share of converted and non-converted current sessions."""
    return fn.class_balance(sessions(spark, base, columns=["converted"])).select("converted", "sessions", "proportion")


CLASS_BALANCE_SQL = _W + """
SELECT converted, count(*)::BIGINT AS sessions,
       round_even(count(*)::DOUBLE / (SELECT count(*) FROM cur) * 1000, 0) / 1000 AS proportion
FROM cur GROUP BY 1
"""


def stage_criticality(spark: SparkSession, base: str, high: float = 30.0, critical: float = 40.0) -> DataFrame:
    """Transitions ranked by loss and tagged normal, high or critical."""
    stages = ladder(spark, base)
    return fn.stage_criticality(sessions(spark, base, stages, []), stages, high, critical)


STAGE_CRITICALITY_SQL = _W + """,
reach AS (
    SELECT f.step_idx, f.stage, (SELECT count(*) FROM cur WHERE cur.step_idx >= f.step_idx) AS users
    FROM funnel_steps f
),
loss AS (
    SELECT stage, coalesce(round_even((prev - users)::DOUBLE / nullif(prev, 0) * 100 * 100, 0) / 100, 0) AS drop_off_pct
    FROM (SELECT *, lag(users) OVER (ORDER BY step_idx) AS prev FROM reach) WHERE prev IS NOT NULL
)
SELECT stage, drop_off_pct, (rank() OVER (ORDER BY drop_off_pct DESC))::INTEGER AS rank,
       CASE WHEN drop_off_pct >= 40 THEN 'critical' WHEN drop_off_pct >= 30 THEN 'high' ELSE 'normal' END AS level
FROM loss
"""


def dropoff_by_load_time(spark: SparkSession, base: str, threshold: float = 4.0) -> DataFrame:
    """Non-conversion % of slow-loading sessions (over ``threshold`` s) against the rest."""
    return fn.dropoff_by_threshold(sessions(spark, base, columns=["load_time_s", "converted"]), "load_time_s", threshold)


DROPOFF_BY_LOAD_TIME_SQL = _W + """,
a AS (
    SELECT count(*) FILTER (WHERE load_time_s > 4) AS sn, count(*) FILTER (WHERE load_time_s <= 4) AS fn,
           sum(converted) FILTER (WHERE load_time_s > 4) AS sx, sum(converted) FILTER (WHERE load_time_s <= 4) AS fx
    FROM cur WHERE load_time_s IS NOT NULL
),
r AS (SELECT *, (1 - sx::DOUBLE / nullif(sn, 0)) * 100 AS sr, (1 - fx::DOUBLE / nullif(fn, 0)) * 100 AS fr FROM a)
SELECT sn::BIGINT AS slow_sessions, fn::BIGINT AS fast_sessions,
       round_even(sr * 100, 0) / 100 AS slow_drop_rate, round_even(fr * 100, 0) / 100 AS fast_drop_rate,
       round_even(sr / nullif(fr, 0) * 10000, 0) / 10000 AS drop_ratio
FROM r
"""


def funnel_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Sessions reaching each stage per device and their share of the device's sessions."""
    stages = ladder(spark, base)
    cur = sessions(spark, base, stages, ["device"]).where(F.col("device").isNotNull())
    reach = fn.funnel_reach(cur, stages, ["device"])
    return reach.select("device", "stage", "users", fn.pct("users", "group_sessions").alias("overall_conv"))


FUNNEL_BY_DEVICE_SQL = _W + """,
d AS (SELECT device, count(*) AS n FROM cur WHERE device IS NOT NULL GROUP BY 1)
SELECT d.device, f.stage,
       (SELECT count(*) FROM cur c WHERE c.device = d.device AND c.step_idx >= f.step_idx)::BIGINT AS users,
       round_even((SELECT count(*) FROM cur c WHERE c.device = d.device AND c.step_idx >= f.step_idx)::DOUBLE
                  / d.n * 100 * 100, 0) / 100 AS overall_conv
FROM d CROSS JOIN funnel_steps f
"""


def conversion_by_segments(spark: SparkSession, base: str) -> DataFrame:
    """Conversion by device, traffic source, price range and overall, in one grouped result."""
    cur = sessions(spark, base, columns=["device", "utm_source", "price_range", "converted"]).withColumn("utm_source", F.lower(F.trim("utm_source")))
    return fn.conversion_by_segments(cur, ["device", "utm_source", "price_range"]).select(
        "dimension", "value", "sessions", "conversions", "conv_rate"
    )


CONVERSION_BY_SEGMENTS_SQL = _W + """,
c AS (SELECT * REPLACE (lower(trim(utm_source)) AS utm_source) FROM cur),
u AS (
    SELECT 'device' AS dimension, device AS value, converted FROM c WHERE device IS NOT NULL
    UNION ALL SELECT 'utm_source', utm_source, converted FROM c WHERE utm_source IS NOT NULL
    UNION ALL SELECT 'price_range', price_range, converted FROM c WHERE price_range IS NOT NULL
    UNION ALL SELECT 'all', NULL, converted FROM c
)
SELECT dimension, value, count(*)::BIGINT AS sessions, sum(converted)::BIGINT AS conversions,
       round_even(sum(converted)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS conv_rate
FROM u GROUP BY 1, 2
"""


def approx_cart_value_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of cart value per device.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error about
    1/accuracy), merged across partitions, so no group is ever held in full.
    """
    q = F.percentile_approx("cart_value", [0.1, 0.5, 0.9], accuracy)
    return (
        sessions(spark, base, columns=["device", "cart_value"])
        .where(F.col("device").isNotNull())
        .groupBy("device")
        .agg(F.count("*").alias("sessions"), q.alias("q"))
        .select("device", "sessions", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p90"))
    )


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per column of the raw session export: position, type, row count and NULLs."""
    from sparkfunnel.sources import read_session_log

    raw = read_session_log(spark, base)
    counts = raw.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(raw.columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(typ).alias("spark_type"),
                F.col("_rows").cast("long").alias("rows"),
                F.col(f"_n{i}").cast("long").alias("nulls"),
            )
            for i, (name, typ) in enumerate(raw.dtypes)
        ]
    )
    return counts.select(F.inline(rows))


TABLE_PROFILE_SQL = """
SELECT position::INTEGER AS position, column_name, spark_type, rows::BIGINT AS rows, nulls::BIGINT AS nulls FROM (
    SELECT 1 AS position, 'session_id' AS column_name, 'bigint' AS spark_type, count(*) AS rows, count(*) - count(session_id) AS nulls FROM session_log
    UNION ALL SELECT 2, 'shopper_id', 'bigint', count(*), count(*) - count(shopper_id) FROM session_log
    UNION ALL SELECT 3, 'date', 'date', count(*), count(*) - count(date) FROM session_log
    UNION ALL SELECT 4, 'month', 'string', count(*), count(*) - count(month) FROM session_log
    UNION ALL SELECT 5, 'device', 'string', count(*), count(*) - count(device) FROM session_log
    UNION ALL SELECT 6, 'load_time_s', 'double', count(*), count(*) - count(load_time_s) FROM session_log
    UNION ALL SELECT 7, 'hour', 'int', count(*), count(*) - count(hour) FROM session_log
    UNION ALL SELECT 8, 'is_weekend', 'int', count(*), count(*) - count(is_weekend) FROM session_log
    UNION ALL SELECT 9, 'is_new_user', 'int', count(*), count(*) - count(is_new_user) FROM session_log
    UNION ALL SELECT 10, 'price_range', 'string', count(*), count(*) - count(price_range) FROM session_log
    UNION ALL SELECT 11, 'n_pages_viewed', 'int', count(*), count(*) - count(n_pages_viewed) FROM session_log
    UNION ALL SELECT 12, 'has_coupon', 'int', count(*), count(*) - count(has_coupon) FROM session_log
    UNION ALL SELECT 13, 'cart_value', 'double', count(*), count(*) - count(cart_value) FROM session_log
    UNION ALL SELECT 14, 'utm_source', 'string', count(*), count(*) - count(utm_source) FROM session_log
    UNION ALL SELECT 15, 'exited_at', 'string', count(*), count(*) - count(exited_at) FROM session_log
    UNION ALL SELECT 16, 'exit_reason', 'string', count(*), count(*) - count(exit_reason) FROM session_log
    UNION ALL SELECT 17, 'converted', 'int', count(*), count(*) - count(converted) FROM session_log
    UNION ALL SELECT 18, 'order_value', 'double', count(*), count(*) - count(order_value) FROM session_log
    UNION ALL SELECT 19, 'exported_at', 'timestamp_ntz', count(*), count(*) - count(exported_at) FROM session_log
)
"""


def funnel_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Funnel reach per traffic source (trimmed, lower-cased; NULL sources left out) and
    each stage's share of the source's sessions: which channels bring buyers, not clicks."""
    stages = ladder(spark, base)
    cur = sessions(spark, base, stages, ["utm_source"]).withColumn("utm_source", F.lower(F.trim("utm_source")))
    reach = fn.funnel_reach(cur.where(F.col("utm_source").isNotNull()), stages, ["utm_source"])
    return reach.select("utm_source", "stage", "users", fn.pct("users", "group_sessions").alias("overall_conv"))


FUNNEL_BY_SOURCE_SQL = _W + """,
c AS (SELECT * REPLACE (lower(trim(utm_source)) AS utm_source) FROM cur WHERE utm_source IS NOT NULL),
d AS (SELECT utm_source, count(*) AS n FROM c GROUP BY 1)
SELECT d.utm_source, f.stage,
       (SELECT count(*) FROM c WHERE c.utm_source = d.utm_source AND c.step_idx >= f.step_idx)::BIGINT AS users,
       round_even((SELECT count(*) FROM c WHERE c.utm_source = d.utm_source AND c.step_idx >= f.step_idx)::DOUBLE
                  / d.n * 100 * 100, 0) / 100 AS overall_conv
FROM d CROSS JOIN funnel_steps f
"""


def funnel_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a funnel step lost unusually many sessions against the four weeks before, as a
    broken page or checkout would make it."""
    stages = ladder(spark, base)
    return fn.unusual_losses(fn.funnel_reach(sessions(spark, base, stages, ["date"]), stages, ["date"]))


FUNNEL_ALERTS_SQL = _W + """,
r AS (SELECT date, f.step_idx, stage, count(*) FILTER (WHERE c.step_idx >= f.step_idx) AS users FROM cur c CROSS JOIN funnel_steps f GROUP BY 1, 2, 3),
s AS (SELECT *, lag(users) OVER (PARTITION BY date ORDER BY step_idx) AS entered FROM r),
b AS (
    SELECT date, stage, entered, entered - users AS lost, coalesce(sum(entered) OVER w, 0)::BIGINT AS base_entered, coalesce(sum(entered - users) OVER w, 0)::BIGINT AS base_lost
    FROM s WHERE entered IS NOT NULL
    WINDOW w AS (PARTITION BY step_idx ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
q AS (SELECT *, (base_lost + lost) / nullif(base_entered + entered, 0)::DOUBLE AS q FROM b),
z AS (
    SELECT *, (lost / nullif(entered, 0)::DOUBLE - base_lost / nullif(base_entered, 0)::DOUBLE)
           / nullif(sqrt(q * (1 - q) * (1 / nullif(base_entered, 0)::DOUBLE + 1 / nullif(entered, 0)::DOUBLE)), 0) AS z
    FROM q
)
SELECT date, stage, entered, lost, base_entered, base_lost, round_even(z * 10000, 0) / 10000 AS z_stat, coalesce(z > 3, false) AS alert FROM z
"""
