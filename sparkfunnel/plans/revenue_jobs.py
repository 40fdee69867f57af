"""Revenue checks and follow-ups: order reconciliation, abandoned carts and the value of new shoppers by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.functions.text import normalized
from sparkfunnel.operators import revenue
from sparkfunnel.operators.events import epoch_micros
from sparkfunnel.operators.sessions import latest_exports
from sparkfunnel.plans.common import CURRENT_SESSIONS_SQL, ladder, sessions
from sparkfunnel.plans.order_jobs import purchases
from sparkfunnel.sources import read_session_log, read_shop_orders, read_site_events
from sparkfunnel.sources.writers import stored


def order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Order log against session export, session by session: orders without a session, conversions without an order,
    and amounts that differ, to settle before revenue is reported."""
    orders = read_shop_orders(spark, base).select("order_id", "session_id", "order_total").dropDuplicates(["order_id"])
    latest = latest_exports(read_session_log(spark, base).select("session_id", "exported_at", "exited_at", "cart_value"))
    converted = F.coalesce(normalized("exited_at") == "order_confirmed", F.lit(False))
    return revenue.reconcile(orders, latest.select("session_id", "cart_value", converted.alias("converted")))


ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, session_id, order_total FROM shop_orders),
t AS (SELECT session_id, count(*) AS orders, round_even(coalesce(sum(order_total), 0) * 100, 0) / 100 AS order_amount FROM o GROUP BY 1),
s AS (
    SELECT session_id, coalesce(lower(trim(arg_max(struct_pack(e := exited_at), exported_at).e)) = 'order_confirmed', false) AS converted,
           arg_max(cart_value, exported_at) AS cart_value
    FROM session_log GROUP BY 1
),
b AS (
    SELECT coalesce(t.session_id, s.session_id) AS session_id, converted, coalesce(orders, 0)::BIGINT AS orders,
           coalesce(order_amount, 0) AS order_amount, CASE WHEN converted THEN round_even(cart_value * 100, 0) / 100 WHEN NOT converted THEN 0 END AS session_amount
    FROM t FULL JOIN s ON t.session_id = s.session_id WHERE converted OR orders > 0
)
SELECT session_id, orders, order_amount, session_amount,
       CASE WHEN session_id IS NULL THEN 'no_session_id' WHEN converted IS NULL THEN 'unknown_session' WHEN NOT converted THEN 'not_converted'
            WHEN orders = 0 THEN 'no_order' WHEN order_amount <> session_amount THEN 'amount_differs' ELSE 'matched' END AS finding
FROM b
"""


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Carts that known shoppers left before the order was confirmed and that no purchase of theirs on the same day or later
    has followed: whom to write to, and about what."""
    stages = ladder(spark, base)
    left = sessions(spark, base, stages, ["shopper_id", "date", "exit_reason", "cart_value"]).where(
        F.col("shopper_id").isNotNull() & F.col("step_idx").between(stages.index_of("add_to_cart"), stages.index_of("order_confirmed") - 1))
    bought = read_shop_orders(spark, base).where(F.col("shopper_id").isNotNull() & (normalized("status") != "cancelled"))
    carts = left.select("session_id", "shopper_id", "date", "exited_at", "exit_reason", "cart_value")
    return revenue.not_won_back(carts, bought.select("shopper_id", "order_ts"))


ABANDONED_CARTS_SQL = "WITH " + CURRENT_SESSIONS_SQL + """
SELECT session_id, shopper_id, date, exited_at, exit_reason, cart_value FROM cur
WHERE shopper_id IS NOT NULL AND step_idx >= (SELECT step_idx FROM funnel_steps WHERE stage = 'add_to_cart')
  AND step_idx < (SELECT step_idx FROM funnel_steps WHERE stage = 'order_confirmed')
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.shopper_id = cur.shopper_id AND lower(trim(o.status)) <> 'cancelled' AND o.order_ts::DATE >= cur.date)
"""


def channel_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Spend per newly won shopper in their first 30, 60 and 90 days, by the traffic source that first brought them:
    what a channel may cost."""
    bought = stored(purchases(spark, base).select("shopper_id", epoch_micros("order_ts").alias("us"), "order_total"), "first-purchases")
    touches = read_site_events(spark, base).where("shopper_id IS NOT NULL AND utm_source IS NOT NULL").select(
        "shopper_id", epoch_micros("ts").alias("us"), "event_id", normalized("utm_source").alias("source"))
    return revenue.early_spend(bought, touches)


CHANNEL_LIFETIME_VALUE_SQL = """
WITH p AS (
    SELECT DISTINCT order_id, shopper_id, order_ts, order_total FROM shop_orders WHERE shopper_id IS NOT NULL AND lower(trim(status)) <> 'cancelled'
),
w AS (SELECT shopper_id, min(order_ts) AS won FROM p GROUP BY 1),
f AS (
    SELECT w.shopper_id, won, arg_min(lower(trim(utm_source)), (ts, event_id)) AS source
    FROM w LEFT JOIN site_events e ON e.shopper_id = w.shopper_id AND utm_source IS NOT NULL AND ts <= won GROUP BY 1, 2
),
s AS (
    SELECT f.shopper_id, source, days, coalesce(sum(order_total) FILTER (WHERE order_ts < won + to_days(days)), 0) AS spent
    FROM f CROSS JOIN (SELECT unnest([30, 60, 90])::INTEGER AS days) JOIN p ON p.shopper_id = f.shopper_id
    WHERE won + to_days(days) <= (SELECT max(order_ts) FROM p) GROUP BY 1, 2, 3
)
SELECT source, days, count(*)::BIGINT AS shoppers, sum(spent) AS revenue, sum(spent) / count(*) AS value_per_shopper FROM s GROUP BY 1, 2
"""
