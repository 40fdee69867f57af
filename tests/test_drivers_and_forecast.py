"""Effects of factors on an outcome, and purchase forecasts, against plain NumPy and by their laws."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from sparkfunnel.ml.forecast import forecast_purchases
from sparkfunnel.ml.odds import fit_effects, odds_ratios
from sparkfunnel.plans.order_jobs import purchase_forecast

DAY = dt.date(2024, 3, 1)


def effects_by_hand(rows, baseline):
    """Newton's method on one dense matrix; rows are ``(a, b, outcome)``."""
    terms = sorted({(k, r[k]) for r in rows for k in (0, 1) if r[k] != baseline[k]})
    x = np.array([[1.0] + [float(r[k] == level) for k, level in terms] for r in rows])
    y, w, penalty = np.array([r[2] for r in rows]), np.zeros(1 + len(terms)), np.diag([0.0] + [1.0] * len(terms))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        w = w - np.linalg.solve(curve, x.T @ (p - y) + penalty @ w)
    return {t: (w[k], np.sqrt(np.linalg.inv(curve)[k, k])) for k, t in enumerate(terms, 1)}


def test_odds_ratios_equal_a_dense_regression(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        a, b = rng.choice("xxxyz"), rng.choice("pq")
        rows.append((a, b, int(rng.random() < {"x": 0.3, "y": 0.8, "z": 0.5}[a] + 0.1 * (b == "q"))))
    rows += [("rare", "p", 1)] * 3  # a level with one outcome only
    counts = {level: sum(r[1] == level for r in rows) for level in "pq"}
    baseline = ("x", min("pq", key=lambda level: (-counts[level], level)))
    expected = effects_by_hand(rows, baseline)
    found = odds_ratios(spark.createDataFrame(rows, "a string, b string, y int").repartition(5), ["a", "b"], "y").collect()
    assert {("ab".index(r["factor"]), r["level"]) for r in found} == set(expected)
    for r in found:
        k = "ab".index(r["factor"])
        w, e = expected[k, r["level"]]
        assert r["baseline"] == baseline[k] and r["sessions"] == sum(row[k] == r["level"] for row in rows)
        assert [r["odds_ratio"], r["ci_lo"], r["ci_hi"]] == pytest.approx([np.exp(w), np.exp(w - 1.96 * e), np.exp(w + 1.96 * e)], rel=1e-6)


def test_equal_outcomes_tell_no_effect(spark):
    same = spark.createDataFrame([("x", 1), ("x", 1), ("y", 1)], "a string, y int")
    assert [tuple(r) for r in odds_ratios(same, ["a"], "y").collect()] == [("a", "y", "x", 1, None, None, None)]
    assert odds_ratios(same.limit(0), ["a"], "y").count() == 0
    assert fit_effects(same.limit(0), ["a"], "y").weights.tolist() == [0.0]


def orders(seed, people=60):
    rng = random.Random(seed)
    return [(who, DAY + dt.timedelta(days=rng.randrange(120))) for who in range(people) for _ in range(1 + rng.randrange(1 + who % 7))]


def test_forecasts_learn_from_earlier_orders_only(spark):
    frame = lambda rows: spark.createDataFrame(rows, "shopper_id long, day date")
    rows = orders(1) + [(7, DAY + dt.timedelta(days=120))]
    now = DAY + dt.timedelta(days=121)
    back = now - dt.timedelta(days=30)
    found = {(r["forecast_date"], r["shopper_id"]): (r["p_buy"], r["bought"]) for r in forecast_purchases(frame(rows)).collect()}
    assert set(found) == {(date, who) for who, day in rows for date in (back, now) if day < date}
    assert all(0 <= p <= 1 for p, _ in found.values())
    buyers = {who for who, day in rows if day >= back}
    assert all(bought == (int(who in buyers) if date == back else None) for (date, who), (_, bought) in found.items())
    # other orders from the backtest's date on change none of its chances
    other = [r for r in rows if r[1] < back] + [(who, back + dt.timedelta(days=who % 29)) for who in range(0, 60, 2)] + [rows[-1]]
    again = {r["shopper_id"]: r["p_buy"] for r in forecast_purchases(frame(other)).where("bought IS NOT NULL").collect()}
    assert again == pytest.approx({who: p for (date, who), (p, _) in found.items() if date == back})


def test_forecasts_of_few_orders(spark):
    one = spark.createDataFrame([(1, DAY)], "shopper_id long, day date")
    assert [tuple(r) for r in forecast_purchases(one).collect()] == [(DAY + dt.timedelta(days=1), 1, 0.5, None)]
    assert forecast_purchases(one.limit(0)).count() == 0
