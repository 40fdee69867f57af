"""Carts, orders and spend: what was left behind, what does not add up, and what new shoppers are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfunnel.functions.numeric import round_half_even

_DAY_US = 86_400_000_000


def reconcile(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compare orders with the sessions that they name.

    ``orders`` has one row per order (``session_id``, ``order_total``), ``sessions`` one per session
    (``session_id``, ``converted`` boolean, ``cart_value``).  The result has a row for every session that
    converted or that an order names, and one with a null ``session_id`` for all orders that name none.
    Orders are summed per session first, so those without a session never meet in one task.
    """
    totals = orders.groupBy("session_id").agg(F.count("*").alias("orders"), F.coalesce(F.sum("order_total"), F.lit(0.0)).alias("order_amount"))
    value = F.when(F.col("converted"), F.col("cart_value")).otherwise(0.0)
    both = totals.join(sessions.withColumn("value", value), "session_id", "full").where("converted OR orders IS NOT NULL")
    amounts = both.select(
        "session_id", "converted", F.coalesce("orders", F.lit(0)).alias("orders"),
        round_half_even(F.coalesce("order_amount", F.lit(0.0)), 2).alias("order_amount"), round_half_even("value", 2).alias("session_amount"))
    finding = (F.when(F.col("session_id").isNull(), "no_session_id").when(F.col("converted").isNull(), "unknown_session")
               .when(~F.col("converted"), "not_converted").when(F.col("orders") == 0, "no_order")
               .when(F.col("order_amount") != F.col("session_amount"), "amount_differs").otherwise("matched"))
    return amounts.select("session_id", "orders", "order_amount", "session_amount", finding.alias("finding"))


def not_won_back(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """``carts`` (``shopper_id``, ``date``) whose shopper bought nothing on that day or later.

    Only a shopper's latest purchase matters, so ``purchases`` (``shopper_id``, ``order_ts``; repeats do no
    harm) shrink to one row per shopper before the join.
    """
    latest = purchases.groupBy("shopper_id").agg(F.to_date(F.max("order_ts")).alias("_latest"))
    return carts.join(latest, "shopper_id", "left").where("_latest IS NULL OR _latest < date").select(*carts.columns)


def early_spend(purchases: DataFrame, touches: DataFrame, windows=(30, 60, 90)) -> DataFrame:
    """Spend of new shoppers in their first ``windows`` days, by the source that first brought them.

    ``purchases`` has one row per purchase (``shopper_id``, ``us``, ``order_total``) and is read several times;
    ``touches`` has ``shopper_id, us, event_id, source`` and may repeat rows.  Times are in microseconds.  The first touch
    counts if it is no later than the first purchase.  A shopper counts for a window that has passed
    before the latest purchase of all.
    """
    won = purchases.groupBy("shopper_id").agg(F.min("us").alias("won"))
    within = lambda days: F.when(F.col("us") - F.col("won") < days * _DAY_US, F.col("order_total"))
    spent = purchases.join(won, "shopper_id").groupBy("shopper_id", "won").agg(
        *(F.coalesce(F.sum(within(d)), F.lit(0.0)).alias(f"spent_{d}") for d in windows))
    first = touches.groupBy("shopper_id").agg(F.min_by(F.struct("us", "source"), F.struct("us", "event_id")).alias("touch"))
    latest = purchases.agg(F.max("us").alias("latest"))  # one row
    each = F.array(*(F.struct(F.lit(d).alias("days"), F.col(f"spent_{d}").alias("spent")) for d in windows))
    rows = spent.join(first, "shopper_id", "left").crossJoin(F.broadcast(latest)).select(
        F.when(F.col("touch.us") <= F.col("won"), F.col("touch.source")).alias("source"), "won", "latest", F.inline(each))
    return (rows.where(F.col("latest") - F.col("won") >= F.col("days").cast("long") * _DAY_US).groupBy("source", "days")
            .agg(F.count("*").alias("shoppers"), F.sum("spent").alias("revenue"))
            .withColumn("value_per_shopper", F.col("revenue") / F.col("shoppers")))
