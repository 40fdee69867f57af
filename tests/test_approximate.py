"""Approximate jobs stay within their stated error of the exact answers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from sparkfunnel.plans import event_jobs, funnel_jobs, order_jobs
from sparkfunnel.plans.common import sessions
from sparkfunnel.sources import read_site_events


@pytest.fixture(scope="module")
def base():
    return sf_dir("sf0.01")


def test_daily_visitors_within_five_percent(spark, base):
    got = event_jobs.approx_daily_visitors(spark, base).toPandas().set_index("date")
    exact = (
        read_site_events(spark, base)
        .groupBy(F.to_date("ts").alias("date"))
        .agg(F.count_distinct("visitor_id").alias("v"), F.count_distinct("shopper_id").alias("s"))
        .toPandas()
        .set_index("date")
    )
    j = got.join(exact)
    assert len(j) == len(exact)
    assert ((j.visitors - j.v).abs() <= 0.05 * j.v).all()
    assert ((j.shoppers - j.s).abs() <= 0.05 * j.s).all()


def _rank_ok(values, estimate, q):
    vals = np.sort(np.asarray(values))
    n = len(vals)
    lo = np.searchsorted(vals, estimate, "left")
    hi = np.searchsorted(vals, estimate, "right")
    target = q * n
    return estimate in set(vals) and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_cart_value_quantiles_rank_error(spark, base):
    got = funnel_jobs.approx_cart_value_quantiles(spark, base).collect()
    cur = sessions(spark, base).where(F.col("device").isNotNull()).select("device", "cart_value").toPandas()
    for r in got:
        vals = cur[cur.device == r.device].cart_value
        assert r.sessions == len(vals)
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, est, q)


def test_monetary_edges_rank_error(spark, base):
    got = order_jobs.approx_monetary_edges(spark, base).collect()
    spend = (
        order_jobs.purchases(spark, base).groupBy("shopper_id")
        .agg(F.coalesce(F.sum("order_total"), F.lit(0.0)).alias("m")).toPandas()
    )
    assert [r.k for r in sorted(got, key=lambda r: r.k)] == [1, 2, 3, 4]
    for r in got:
        assert r.shoppers == len(spend)
        assert _rank_ok(spend.m, r.edge, r.k / 5)
    assert isinstance(spend, pd.DataFrame)
