"""Who buys again: the chance of another purchase within a window of days, from earlier buying habits.

A snapshot describes every past buyer as of a date by habits in coarse levels: how long ago, how often, how
often lately and since when they buy.  The model for a date learns from the snapshot one window earlier,
whose outcome is known by then, so a forecast never sees an order of its own date or later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfunnel.ml.odds import fit_effects
from sparkfunnel.sources.writers import stored

HABITS = ["since_last", "orders", "lately", "since_first"]


def _level(number: Column, per_doubling: int = 1) -> Column:
    """A number from 0 on as text, in levels that widen with it."""
    return F.floor(per_doubling * F.log2(number + 1)).cast("string")


def snapshots(orders: DataFrame, dates: list[dt.date], window: int) -> DataFrame:
    """Every shopper's habits before each of ``dates``, and whether they ``bought`` in the ``window`` days from it.

    ``orders`` has one row per order (``shopper_id``, ``day``).  Orders are counted per shopper and day before
    they are repeated for the dates, so busy shoppers stay small.
    """
    days = orders.groupBy("shopper_id", "day").agg(F.count("*").alias("n"))
    each = days.select("*", F.explode(F.array(*map(F.lit, dates))).alias("forecast_date")).where(F.col("day") < F.date_add("forecast_date", window))
    before = F.col("day") < F.col("forecast_date")
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0))
    facts = each.groupBy("forecast_date", "shopper_id").agg(
        F.max(F.when(before, F.col("day"))).alias("last"), F.min("day").alias("first"), total(before).alias("all"),
        total(before & (F.col("day") >= F.date_sub("forecast_date", window))).alias("late"), F.max((~before).cast("int")).alias("bought"))
    ago = lambda c: F.datediff("forecast_date", c)
    return facts.where("last IS NOT NULL").select(
        "forecast_date", "shopper_id", _level(ago("last"), 2).alias("since_last"), _level(F.col("all"), 2).alias("orders"),
        _level(F.col("late"), 2).alias("lately"), _level(ago("first")).alias("since_first"), "bought")


def forecast_purchases(orders: DataFrame, window: int = 30) -> DataFrame:
    """The chance ``p_buy`` that each past buyer buys within ``window`` days: for the day after the latest order, and
    as a backtest for the date one window earlier, where ``bought`` tells what happened.

    ``orders`` is as in ``snapshots``.  Without a buyer to learn from, every chance is one half.
    """
    latest = orders.agg(F.max("day")).first()[0]
    if latest is None:
        return orders.sparkSession.createDataFrame([], "forecast_date date, shopper_id long, p_buy double, bought int")
    now = latest + dt.timedelta(days=1)
    training, backtest = (now - dt.timedelta(days=k * window) for k in (2, 1))
    known = stored(snapshots(orders, [training, backtest, now], window), "purchase-habits")
    of = lambda date: known.where(F.col("forecast_date") == F.lit(date))
    forecast = lambda learned, date, bought: of(date).select(
        "forecast_date", "shopper_id", fit_effects(of(learned), HABITS, "bought").probability().alias("p_buy"), bought.alias("bought"))
    return forecast(training, backtest, F.col("bought")).union(forecast(backtest, now, F.lit(None).cast("int")))
