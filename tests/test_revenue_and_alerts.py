"""Reconciliation, abandoned carts, early spend, loss alerts and exposure checks, against plain Python over built rows."""

import datetime as dt
import math
import random

import pytest

from sparkfunnel.operators.experiment import exposure_health
from sparkfunnel.operators.funnel import funnel_reach, unusual_losses
from sparkfunnel.operators.revenue import early_spend, not_won_back, reconcile
from sparkfunnel.operators.stages import Ladder

DAY = 86_400_000_000
START = dt.date(2024, 1, 1)


def test_every_order_is_reconciled_once(spark):
    orders = [(None, 5.0), (None, None), (1, 10.1), (1, 0.2), (2, 7.0), (3, 7.0), (4, None), (9, 1.0)]
    sessions = [(1, True, 10.3), (2, True, 8.0), (3, False, 7.0), (4, True, 0.0), (5, True, 3.0), (6, False, 3.0)]
    tables = spark.createDataFrame(orders, "session_id long, order_total double"), spark.createDataFrame(sessions, "session_id long, converted boolean, cart_value double")
    found = {r["session_id"]: tuple(r)[1:] for r in reconcile(*tables).collect()}
    assert found == {
        None: (2, 5.0, None, "no_session_id"), 1: (2, 10.3, 10.3, "matched"), 2: (1, 7.0, 8.0, "amount_differs"),
        3: (1, 7.0, 0.0, "not_converted"), 4: (1, 0.0, 0.0, "matched"), 5: (0, 0.0, 3.0, "no_order"), 9: (1, 1.0, None, "unknown_session")}
    assert reconcile(*(t.limit(0) for t in tables)).count() == 0


def test_a_purchase_on_the_day_wins_a_cart_back(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    carts = spark.createDataFrame([(k, who, dt.date(2024, 1, day)) for k, (who, day) in enumerate([(1, 5), (1, 6), (1, 7), (2, 5)])],
                                  "session_id long, shopper_id long, date date")
    bought = spark.createDataFrame([(1, at(2)), (1, at(6)), (1, at(6)), (3, at(9))], "shopper_id long, order_ts timestamp_ntz")
    assert sorted(r["session_id"] for r in not_won_back(carts, bought).collect()) == [2, 3]
    assert not_won_back(carts, bought.limit(0)).count() == 4


def test_early_spend_counts_whole_windows_only(spark):
    rng = random.Random(3)
    moment = lambda last: rng.randrange(last) * DAY // 2  # half days, so that window edges are hit exactly
    bought = [(rng.choice([1, 1, 1, *range(2, 30)]), moment(240), rng.choice([None, 5.0, 7.5])) for _ in range(300)]
    touches = [(rng.randrange(1, 30), moment(60), k, rng.choice(["ads", "mail"])) for k in range(80)]
    found = early_spend(spark.createDataFrame(bought, "shopper_id long, us long, order_total double"),
                        spark.createDataFrame(touches + touches[:20], "shopper_id long, us long, event_id long, source string")).collect()
    expected, latest = {}, max(us for _, us, _ in bought)
    for who in {b[0] for b in bought}:
        won = min(us for s, us, _ in bought if s == who)
        before = sorted((us, k, source) for s, us, k, source in touches if s == who and us <= won)
        for days in (30, 60, 90):
            if won + days * DAY <= latest:
                key = before[0][2] if before else None, days
                spent = sum(v or 0 for s, us, v in bought if s == who and us < won + days * DAY)
                expected[key] = [a + b for a, b in zip(expected.get(key, [0, 0.0]), (1, spent))]
    assert {(r["source"], r["days"]): [r["shoppers"], r["revenue"]] for r in found} == expected
    assert all(r["value_per_shopper"] == r["revenue"] / r["shoppers"] for r in found)


def test_alerts_look_at_the_calendar_days_before(spark):
    ladder = Ladder.from_stages(["a", "b", "c"])
    days = {0: (60, 40, 30), 1: (60, 40, 30), 28: (90, 5, 5), 29: (10, 40, 30), 60: (10, 0, 0)}  # sessions that end at a, b and c
    rows = [(START + dt.timedelta(days=d), step) for d, ends in days.items() for step, n in enumerate(ends) for _ in range(n)]
    reach = funnel_reach(spark.createDataFrame(rows, "date date, step_idx int"), ladder, ["date"])
    found = {((r["date"] - START).days, r["stage"]): r for r in unusual_losses(reach).collect()}
    assert len(found) == 10
    for (day, stage), r in found.items():
        k = "abc".index(stage)
        entered, lost = (lambda d: sum(days[d][k - 1:])), (lambda d: days[d][k - 1])
        base = [d for d in days if day - 28 <= d < day]
        e, x, be, bx = entered(day), lost(day), sum(map(entered, base)), sum(map(lost, base))
        assert (r["entered"], r["lost"], r["base_entered"], r["base_lost"]) == (e, x, be, bx)
        if be and e and 0 < bx + x < be + e:
            q = (bx + x) / (be + e)
            z = (x / e - bx / be) / math.sqrt(q * (1 - q) * (1 / be + 1 / e))
            assert r["z_stat"] == pytest.approx(z, abs=1e-4) and r["alert"] == (z > 3)
        else:
            assert r["z_stat"] is None and r["alert"] is False
    assert found[28, "b"]["alert"] and not found[29, "b"]["alert"]


def test_exposures_are_checked_per_experiment(spark):
    plans = spark.createDataFrame([(1, START, START, 0.5), (2, START, START, 0.5), (3, START, START, 1.0)],
                                  "experiment_id int, start_date date, end_date date, control_share double")
    rows = [(1, s, "control", 0) for s in range(60)] + [(1, s, " Treatment", 0) for s in range(50, 90)]  # 50 to 59 in both arms
    rows += [(1, 0, "control", 1), (1, 500, None, 0), (1, 501, "other", -1), (3, 1, "control", 0), (7, 1, "control", 0)]
    noon = dt.datetime(2024, 1, 1, 12)
    seen = spark.createDataFrame([(e, s, arm, noon + dt.timedelta(days=d)) for e, s, arm, d in rows], "experiment_id int, session_id long, arm string, exposed_at timestamp_ntz")
    found = {r["experiment_id"]: tuple(r)[1:] for r in exposure_health(seen, plans).collect()}
    assert found == {1: (50, 30, 10, 2, 2, 5.0, 0.025347), 2: (0, 0, 0, 0, 0, None, None), 3: (1, 0, 0, 0, 0, None, None)}
