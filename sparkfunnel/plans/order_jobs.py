"""Cohort retention, RFM segmentation and monthly trends of the order log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfunnel.config import new_run_dir
from sparkfunnel.functions.numeric import round_half_even, safe_div
from sparkfunnel.functions.text import normalized
from sparkfunnel.ml.forecast import forecast_purchases
from sparkfunnel.operators import cohort as co
from sparkfunnel.operators import rfm
from sparkfunnel.operators.attribution import with_touches
from sparkfunnel.plans.common import CURRENT_SESSIONS_SQL, sessions
from sparkfunnel.sources import read_back, read_shop_orders, read_site_events, write_table
from sparkfunnel.sources.writers import stored


def orders(spark: SparkSession, base: str) -> DataFrame:
    """One row per order (repeats are identical copies); ``converted`` unless cancelled."""
    return (
        read_shop_orders(spark, base)
        .dropDuplicates(["order_id"])
        .withColumn("status", normalized("status"))
        .withColumn("converted", F.when(F.col("status") == F.lit("cancelled"), F.lit(0)).otherwise(F.lit(1)))
    )


def purchases(spark: SparkSession, base: str) -> DataFrame:
    """Orders of known shoppers that were not cancelled, with their calendar date."""
    return (
        orders(spark, base)
        .where(F.col("shopper_id").isNotNull() & (F.col("converted") == F.lit(1)))
        .withColumn("purchase_date", F.to_date("order_ts"))
    )


def _order_months(spark: SparkSession, base: str) -> DataFrame:
    return co.entity_months(orders(spark, base), "shopper_id", "order_ts")


_ORDERS_SQL = """
o AS (
    SELECT DISTINCT ON (order_id) * REPLACE (lower(trim(status)) AS status) FROM shop_orders
),
oc AS (SELECT *, CASE WHEN status = 'cancelled' THEN 0 ELSE 1 END AS converted FROM o),
tagged AS (
    SELECT order_id, shopper_id, converted,
           (year(order_ts) * 12 + month(order_ts) - 1) AS m,
           min(year(order_ts) * 12 + month(order_ts) - 1) OVER (PARTITION BY shopper_id) AS c
    FROM oc WHERE shopper_id IS NOT NULL
),
counts AS (
    SELECT c, (m - c) AS period_number, count(DISTINCT shopper_id) AS shoppers
    FROM tagged WHERE converted = 1 GROUP BY 1, 2
),
ret AS (
    SELECT c, period_number, shoppers,
           round_even(1000.0::DOUBLE * shoppers / max(CASE WHEN period_number = 0 THEN shoppers END) OVER (PARTITION BY c), 0) / 10 AS retention
    FROM counts
)"""


def _ym(expr: str) -> str:
    return f"printf('%04d-%02d', ({expr}) // 12, ({expr}) % 12 + 1)"


def assign_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Every order of a known shopper with the shopper's cohort month and the period number.

    The per-shopper cohort comes from the shopper-month roll-up; joining it back to the
    orders is a join on ``shopper_id`` in which adaptive execution splits the partitions of
    shoppers with very many orders.
    """
    o = orders(spark, base).where(F.col("shopper_id").isNotNull())
    cohorts = _order_months(spark, base).select("shopper_id", "cohort_idx").dropDuplicates(["shopper_id"])
    tagged = o.join(cohorts, "shopper_id").withColumn("month_idx", co.month_index("order_ts"))
    return tagged.select(
        "order_id",
        "shopper_id",
        co.month_text("cohort_idx").alias("cohort_month"),
        co.month_text("month_idx").alias("order_month"),
        (F.col("month_idx") - F.col("cohort_idx")).cast("int").alias("period_number"),
        F.col("converted").cast("int"),
    )


ASSIGN_COHORTS_SQL = "WITH " + _ORDERS_SQL + f"""
SELECT order_id, shopper_id, {_ym('c')} AS cohort_month, {_ym('m')} AS order_month,
       (m - c)::INTEGER AS period_number, converted::INTEGER AS converted
FROM tagged
"""


def cohort_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct converting shoppers per cohort month and months since first order."""
    counts = co.cohort_counts(_order_months(spark, base))
    return counts.select(co.month_text("cohort_idx").alias("cohort_month"), "period_number", "shoppers")


COHORT_COUNTS_SQL = "WITH " + _ORDERS_SQL + f"""
SELECT {_ym('c')} AS cohort_month, period_number::INTEGER AS period_number, shoppers::BIGINT AS shoppers FROM counts
"""


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Retention per shopper cohort and period, relative to the cohort's first month."""
    ret = co.cohort_retention(co.cohort_counts(_order_months(spark, base)))
    return ret.select(co.month_text("cohort_idx").alias("cohort_month"), "period_number", "retention")


COHORT_RETENTION_SQL = "WITH " + _ORDERS_SQL + f"""
SELECT {_ym('c')} AS cohort_month, period_number::INTEGER AS period_number, retention FROM ret
"""


def cohort_report(spark: SparkSession, base: str) -> DataFrame:
    """Cohort retention matrix (periods 0 to 5); writes the matrix table."""
    ret = co.cohort_retention(co.cohort_counts(_order_months(spark, base)))
    matrix = co.cohort_matrix(ret, range(6))
    path = write_table(matrix.coalesce(1), new_run_dir(spark, "cohort_report"))
    return read_back(spark, path)


COHORT_REPORT_SQL = "WITH " + _ORDERS_SQL + f"""
SELECT {_ym('c')} AS cohort_month,
       max(retention) FILTER (WHERE period_number = 0) AS p0, max(retention) FILTER (WHERE period_number = 1) AS p1,
       max(retention) FILTER (WHERE period_number = 2) AS p2, max(retention) FILTER (WHERE period_number = 3) AS p3,
       max(retention) FILTER (WHERE period_number = 4) AS p4, max(retention) FILTER (WHERE period_number = 5) AS p5
FROM ret GROUP BY c
"""


def session_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Cohort retention from current sessions, shoppers as entity, first session month as cohort."""
    cur = sessions(spark, base, columns=["shopper_id", "date", "converted"])
    months = co.entity_months(cur, "shopper_id", "date")
    ret = co.cohort_retention(co.cohort_counts(months))
    return ret.select(co.month_text("cohort_idx").alias("cohort_month"), "period_number", "retention")


SESSION_COHORT_RETENTION_SQL = "WITH " + CURRENT_SESSIONS_SQL + f""",
tagged AS (
    SELECT shopper_id, converted, (year(date) * 12 + month(date) - 1) AS m,
           min(year(date) * 12 + month(date) - 1) OVER (PARTITION BY shopper_id) AS c
    FROM cur WHERE shopper_id IS NOT NULL
),
counts AS (
    SELECT c, (m - c) AS period_number, count(DISTINCT shopper_id) AS shoppers
    FROM tagged WHERE converted = 1 GROUP BY 1, 2
)
SELECT {_ym('c')} AS cohort_month, period_number::INTEGER AS period_number,
       round_even(1000.0::DOUBLE * shoppers / max(CASE WHEN period_number = 0 THEN shoppers END) OVER (PARTITION BY c), 0) / 10 AS retention
FROM counts
"""


def _rfm_metrics_table(spark: SparkSession, base: str, job: str) -> DataFrame:
    metrics = rfm.rfm_metrics(purchases(spark, base), "shopper_id", "purchase_date", "order_total")
    path = write_table(metrics, new_run_dir(spark, job) + "/metrics")
    return read_back(spark, path)


def rfm_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Days since last purchase, purchase count and total spend per purchasing shopper."""
    return rfm.rfm_metrics(purchases(spark, base), "shopper_id", "purchase_date", "order_total")


_PURCHASES_SQL = """
p AS (
    SELECT DISTINCT ON (order_id) order_id, shopper_id, order_ts::DATE AS d, order_total FROM shop_orders
    WHERE shopper_id IS NOT NULL AND lower(trim(status)) <> 'cancelled'
),
met AS (
    SELECT shopper_id, (SELECT max(d) FROM p) + 1 - max(d) AS recency, count(*)::BIGINT AS frequency,
           round_even(coalesce(sum(order_total::DECIMAL(18, 2)), 0)::DOUBLE * 100, 0) / 100 AS monetary
    FROM p GROUP BY 1
),
edges AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me,
           count(*) AS n
    FROM met
),
scored AS (
    SELECT m.*,
           (5 - (CASE WHEN recency > re[1] THEN 1 ELSE 0 END) - (CASE WHEN recency > re[2] THEN 1 ELSE 0 END)
              - (CASE WHEN recency > re[3] THEN 1 ELSE 0 END) - (CASE WHEN recency > re[4] THEN 1 ELSE 0 END))::INTEGER AS R_score,
           (CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (row_number() OVER (ORDER BY frequency, shopper_id) - 1) / (n - 1))) END)::INTEGER AS F_score,
           (1 + (CASE WHEN monetary > me[1] THEN 1 ELSE 0 END) + (CASE WHEN monetary > me[2] THEN 1 ELSE 0 END)
              + (CASE WHEN monetary > me[3] THEN 1 ELSE 0 END) + (CASE WHEN monetary > me[4] THEN 1 ELSE 0 END))::INTEGER AS M_score
    FROM met m, edges
),
seg AS (
    SELECT *, (R_score + F_score + M_score)::INTEGER AS RFM_score,
           CASE WHEN R_score + F_score + M_score >= 13 THEN 'Champions'
                WHEN R_score + F_score + M_score >= 10 THEN 'Loyal Customers'
                WHEN R_score + F_score + M_score >= 7 THEN 'Potential Loyalists'
                WHEN R_score + F_score + M_score >= 5 THEN 'At Risk' ELSE 'Lost' END AS segment
    FROM scored
)"""

RFM_METRICS_SQL = "WITH " + _PURCHASES_SQL + """
SELECT shopper_id, recency::INTEGER AS recency, frequency, monetary FROM met
"""


def rfm_quantile_edges(spark: SparkSession, base: str) -> DataFrame:
    """The four inner quintile edges of shopper recency and of shopper spend."""
    metrics = _rfm_metrics_table(spark, base, "rfm_quantile_edges")
    n = metrics.count()
    rows = []
    for metric in ("recency", "monetary"):
        for k, e in enumerate(rfm.quintile_edges(metrics, metric, n), start=1):
            rows.append((metric, k, e))
    return spark.createDataFrame(rows, "metric string, k int, edge double")


RFM_QUANTILE_EDGES_SQL = "WITH " + _PURCHASES_SQL + """
SELECT 'recency' AS metric, k::INTEGER AS k, re[k] AS edge FROM edges, range(1, 5) t(k)
UNION ALL SELECT 'monetary', k::INTEGER, me[k] FROM edges, range(1, 5) t(k)
"""


def _scored(spark: SparkSession, base: str, job: str) -> DataFrame:
    return rfm.rfm_scores(_rfm_metrics_table(spark, base, job), "shopper_id")


def rfm_report(spark: SparkSession, base: str) -> DataFrame:
    """RFM scores and segments of every purchasing shopper; writes the RFM table."""
    scored = _scored(spark, base, "rfm_report")
    path = write_table(scored, new_run_dir(spark, "rfm_report") + "/scores")
    return read_back(spark, path).select(
        "shopper_id", "recency", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_score", "segment"
    )


RFM_REPORT_SQL = "WITH " + _PURCHASES_SQL + """
SELECT shopper_id, recency::INTEGER AS recency, frequency, monetary, R_score, F_score, M_score, RFM_score, segment FROM seg
"""


def segment_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Number and share of purchasing shoppers in each RFM segment."""
    seg = _scored(spark, base, "segment_sizes").groupBy("segment").agg(F.count("*").alias("shoppers"))
    total = F.sum("shoppers").over(Window.partitionBy())
    return seg.withColumn("share", round_half_even(safe_div(F.col("shoppers"), total), 4))


SEGMENT_SIZES_SQL = "WITH " + _PURCHASES_SQL + """
SELECT segment, count(*)::BIGINT AS shoppers,
       round_even(count(*)::DOUBLE / (SELECT count(*) FROM seg) * 10000, 0) / 10000 AS share
FROM seg GROUP BY 1
"""


def segment_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Total spend and size of each RFM segment."""
    return _scored(spark, base, "segment_revenue").groupBy("segment").agg(
        F.count("*").alias("shoppers"),
        round_half_even(F.sum(F.col("monetary").cast("decimal(18,2)")).cast("double"), 2).alias("revenue"),
    )


SEGMENT_REVENUE_SQL = "WITH " + _PURCHASES_SQL + """
SELECT segment, count(*)::BIGINT AS shoppers,
       round_even(sum(monetary::DECIMAL(18, 2))::DOUBLE * 100, 0) / 100 AS revenue
FROM seg GROUP BY 1
"""


def segment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean recency, frequency and spend of each RFM segment."""
    return _scored(spark, base, "segment_profile").groupBy("segment").agg(
        round_half_even(F.avg("recency"), 2).alias("avg_recency"),
        round_half_even(F.avg("frequency"), 2).alias("avg_frequency"),
        round_half_even(
            (F.sum(F.col("monetary").cast("decimal(18,2)")) / F.count("*").cast("decimal(20,0)")).cast("double"), 2
        ).alias("avg_monetary"),
    )


SEGMENT_PROFILE_SQL = "WITH " + _PURCHASES_SQL + """
SELECT segment, round_even(avg(recency) * 100, 0) / 100 AS avg_recency,
       round_even(avg(frequency) * 100, 0) / 100 AS avg_frequency,
       round_even((sum(monetary::DECIMAL(18, 2)) / count(*))::DOUBLE * 100, 0) / 100 AS avg_monetary
FROM seg GROUP BY 1
"""


def monthly_order_trend(spark: SparkSession, base: str) -> DataFrame:
    """Orders, converting orders, buyers and revenue per calendar month of the order log."""
    o = orders(spark, base).withColumn("month", F.date_format("order_ts", "yyyy-MM"))
    conv = F.col("converted") == F.lit(1)
    return o.groupBy("month").agg(
        F.count("*").alias("orders"),
        F.count_if(conv).alias("converted_orders"),
        F.count_distinct(F.when(conv, F.col("shopper_id"))).alias("buyers"),
        round_half_even(
            F.coalesce(F.sum(F.when(conv, F.col("order_total").cast("decimal(18,2)"))), F.lit(0).cast("decimal(28,2)")).cast("double"), 2
        ).alias("revenue"),
    )


MONTHLY_ORDER_TREND_SQL = "WITH " + _ORDERS_SQL + """
SELECT strftime(order_ts, '%Y-%m') AS month, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE converted = 1)::BIGINT AS converted_orders,
       count(DISTINCT shopper_id) FILTER (WHERE converted = 1)::BIGINT AS buyers,
       round_even(coalesce(sum(order_total::DECIMAL(18, 2)) FILTER (WHERE converted = 1), 0)::DOUBLE * 100, 0) / 100 AS revenue
FROM oc GROUP BY 1
"""


def approx_monetary_edges(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quintile edges of shopper spend from a mergeable quantile sketch."""
    spend = purchases(spark, base).groupBy("shopper_id").agg(
        F.coalesce(F.sum("order_total"), F.lit(0.0)).alias("monetary")
    )
    agg = spend.agg(
        F.percentile_approx("monetary", list(rfm.QUINTILES), accuracy).alias("q"),
        F.count("*").alias("shoppers"),
    )
    rows = F.array(*[F.struct(F.lit(k + 1).alias("k"), F.col("q")[k].alias("edge")) for k in range(4)])
    return agg.select(F.inline(rows), F.col("shoppers").cast("long")).select("k", "edge", "shoppers")


def repeat_purchase_interval(spark: SparkSession, base: str) -> DataFrame:
    """How soon shoppers buy again: days between consecutive purchases of a shopper (in
    order-time order, ties by order id), summarised per cohort month (the month of the
    shopper's first order of any status): repeat purchases, shoppers with a repeat, mean
    and exact median days (3 decimals).

    The previous purchase comes from the chunked ordering of
    :func:`sparkfunnel.operators.events.with_previous_time`, so shoppers with very many
    orders do not land in one task.
    """
    from sparkfunnel.operators.events import epoch_micros, with_previous_time
    from sparkfunnel.operators.selection import grouped_quantiles

    p = purchases(spark, base).select("order_id", "shopper_id", "order_ts").withColumn("_us", epoch_micros("order_ts"))
    prev = with_previous_time(p, "shopper_id", "_us", "order_id", chunk_seconds=30 * 86_400)
    gaps = prev.where(F.col("_prev").isNotNull()).select(
        "shopper_id", ((F.col("_us") - F.col("_prev")) / F.lit(86_400_000_000.0)).alias("days")
    )
    cohorts = _order_months(spark, base).select("shopper_id", "cohort_idx").dropDuplicates(["shopper_id"])
    tagged = gaps.join(cohorts, "shopper_id")
    stored = read_back(spark, write_table(tagged, new_run_dir(spark, "repeat_purchase_interval")))
    summary = stored.groupBy("cohort_idx").agg(
        F.count("*").alias("n"), F.count_distinct("shopper_id").alias("s"), F.avg("days").alias("m")
    ).collect()
    medians = grouped_quantiles(stored, "cohort_idx", "days", [0.5], {r["cohort_idx"]: r["n"] for r in summary})
    rows = [(int(r["cohort_idx"]), r["n"], r["s"], r["m"], *medians[r["cohort_idx"]]) for r in summary]
    out = spark.createDataFrame(rows, "cohort_idx int, repeat_purchases long, shoppers long, mean_days double, median_days double")
    return out.select(
        co.month_text("cohort_idx").alias("cohort_month"), "repeat_purchases", "shoppers",
        round_half_even("mean_days", 3).alias("mean_days"), round_half_even("median_days", 3).alias("median_days"),
    )


REPEAT_PURCHASE_INTERVAL_SQL = "WITH " + _ORDERS_SQL + f""",
p AS (
    SELECT order_id, shopper_id, order_ts, epoch_us(order_ts) AS us,
           lag(epoch_us(order_ts)) OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id) AS prev_us
    FROM oc WHERE shopper_id IS NOT NULL AND converted = 1
),
c AS (SELECT DISTINCT shopper_id, c FROM tagged),
g AS (SELECT p.shopper_id, c.c, (us - prev_us) / 86400000000.0 AS days FROM p JOIN c USING (shopper_id) WHERE prev_us IS NOT NULL)
SELECT {_ym('c')} AS cohort_month, count(*)::BIGINT AS repeat_purchases, count(DISTINCT shopper_id)::BIGINT AS shoppers,
       round_even(avg(days) * 1000, 0) / 1000 AS mean_days,
       round_even(quantile_cont(days, 0.5) * 1000, 0) / 1000 AS median_days
FROM g GROUP BY c
"""


def order_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase with the traffic sources that first and last brought its shopper to the shop, up to
    the time of the order; both null if none did."""
    bought = purchases(spark, base).select("order_id", "shopper_id", "order_ts", "order_total")
    touches = read_site_events(spark, base).where("shopper_id IS NOT NULL AND utm_source IS NOT NULL").select(
        "event_id", "shopper_id", "ts", normalized("utm_source").alias("source"))
    found = with_touches(bought, touches, "shopper_id", "order_ts", "ts", "event_id", "source")  # repeated events change nothing
    return found.withColumnsRenamed({"first_touch": "first_source", "last_touch": "last_source"})


ORDER_ATTRIBUTION_SQL = "WITH " + _ORDERS_SQL + """,
t AS (SELECT DISTINCT event_id, shopper_id, ts, lower(trim(utm_source)) AS source FROM site_events WHERE shopper_id IS NOT NULL AND utm_source IS NOT NULL)
SELECT order_id, oc.shopper_id, order_ts, order_total, arg_min(source, (ts, event_id)) AS first_source, arg_max(source, (ts, event_id)) AS last_source
FROM oc LEFT JOIN t ON t.shopper_id = oc.shopper_id AND t.ts <= order_ts
WHERE converted = 1 AND oc.shopper_id IS NOT NULL
GROUP BY ALL
"""


def rfm_history(spark: SparkSession, base: str) -> DataFrame:
    """Every shopper's RFM score and segment as of the end of each month, with the segment of the month before,
    to see who slips or climbs; writes the history table."""
    metrics = stored(rfm.rfm_metrics_by_month(purchases(spark, base), "shopper_id", "purchase_date", "order_total"), "rfm-history-metrics")
    scored = rfm.rfm_scores_by_group(metrics, "reference_date", "shopper_id")
    before = F.lag("segment").over(Window.partitionBy("shopper_id").orderBy("reference_date"))  # one row per month
    return stored(scored.select("reference_date", "shopper_id", "recency", "frequency", "monetary", "RFM_score", "segment", before.alias("previous_segment")), "rfm-history")


RFM_HISTORY_SQL = "WITH " + _ORDERS_SQL + """,
p AS (SELECT shopper_id, order_ts::DATE AS d, order_total FROM oc WHERE converted = 1 AND shopper_id IS NOT NULL),
dates AS (SELECT DISTINCT (date_trunc('month', d) + INTERVAL 1 MONTH)::DATE AS reference_date FROM p),
m AS (
    SELECT reference_date, shopper_id, (reference_date - max(d))::INTEGER AS recency, count(*)::BIGINT AS frequency,
           round_even(coalesce(sum(order_total::DECIMAL(18, 2)), 0)::DOUBLE * 100, 0) / 100 AS monetary
    FROM dates JOIN p ON d < reference_date GROUP BY 1, 2
),
e AS (
    SELECT reference_date, count(*) AS n, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me
    FROM m GROUP BY 1
),
s AS (
    SELECT m.*, (5 - len(list_filter(re, lambda x: x < recency)) + 1 + len(list_filter(me, lambda x: x < monetary))
           + CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (row_number() OVER (PARTITION BY m.reference_date ORDER BY frequency, shopper_id) - 1) / (n - 1))) END
           )::INTEGER AS RFM_score
    FROM m JOIN e USING (reference_date)
),
g AS (
    SELECT *, CASE WHEN RFM_score >= 13 THEN 'Champions' WHEN RFM_score >= 10 THEN 'Loyal Customers' WHEN RFM_score >= 7 THEN 'Potential Loyalists'
                   WHEN RFM_score >= 5 THEN 'At Risk' ELSE 'Lost' END AS segment
    FROM s
)
SELECT *, lag(segment) OVER (PARTITION BY shopper_id ORDER BY reference_date) AS previous_segment FROM g
"""


def purchase_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The chance ``p_buy`` that each past buyer buys again within 30 days, to choose whom to win back: for the day after
    the latest purchase, and for 30 days before it as a backtest, with what happened in ``bought``."""
    return forecast_purchases(purchases(spark, base).select("shopper_id", F.col("purchase_date").alias("day")))
