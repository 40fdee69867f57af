"""People behind cookies, touches before purchases and stage moves, against plain Python over built rows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from sparkfunnel.operators.attribution import with_touches
from sparkfunnel.operators.events import stage_moves, staged_steps
from sparkfunnel.operators.identities import people
from sparkfunnel.operators.stages import Ladder

START = dt.datetime(2024, 3, 1)


def people_by_hand(rows):
    person = {v: v for v, _ in rows}
    changed = True
    while changed:
        changed = False
        for s in {s for _, s in rows if s is not None}:
            own = {v for v, x in rows if x == s}
            least = min(person[v] for v in own)
            changed |= any(person[v] != least for v in own)
            person.update({v: least for v in own})
    return {v: (p, len({s for w, s in rows if s is not None and person[w] == p})) for v, p in person.items()}


def test_people_are_joined_by_chains_and_busy_logins(spark):
    chain = [(v, 100 + (v + d) // 2) for v in range(40) for d in (0, 1)]  # each shares a login with the next
    busy = [(v, 7) for v in range(1000, 1400)]  # one login in very many browsers, with ids that visitors have too
    rng = random.Random(1)
    rows = chain + busy + [(rng.randrange(2000, 2100), rng.choice([None, rng.randrange(3000, 3060)])) for _ in range(150)] + [(5000, None)] * 3 + [(-4, -9), (-2, -9)]
    table = spark.createDataFrame(rows, "visitor_id long, shopper_id long")
    found = {r["visitor_id"]: (r["person_id"], r["shoppers"]) for r in people(table).collect()}
    assert found == people_by_hand(rows)
    assert found[39][0] == 0 and found[1399] == (1000, 1) and found[5000] == (5000, 0)
    assert people(table.limit(0)).count() == 0
    assert {r["person_id"] for r in people(table.where("shopper_id IS NULL")).collect()} == {v for v, s in rows if s is None}


def test_touches_of_busy_shoppers_at_equal_times(spark):
    rng = random.Random(2)
    at = lambda: START + dt.timedelta(hours=6 * rng.randrange(60))  # many equal times
    touches = [(k, rng.choice([1, 1, 1, 2, 3, None]), at(), rng.choice(["ads", "mail", "search", None])) for k in range(300)]
    orders = [(k, rng.choice([1, 1, 2, 3, 4]), at()) for k in range(200)] + [(900, 1, START - dt.timedelta(days=9))]
    found = with_touches(spark.createDataFrame(orders, "order_id long, shopper long, bought timestamp_ntz"),
                         spark.createDataFrame(touches + touches[:40], "event long, shopper long, ts timestamp_ntz, source string"),
                         "shopper", "bought", "ts", "event", "source", chunk_seconds=86_400).collect()
    assert len(found) == len(orders)
    for r in found:
        own = sorted((t, k, s) for k, who, t, s in touches if who == r["shopper"] and s and t <= r["bought"])
        assert (r["first_touch"], r["last_touch"]) == ((own[0][2], own[-1][2]) if own else (None, None))


def test_stays_span_time_chunks(spark):
    ladder = Ladder.from_stages(["a", "b", "c"])
    minutes = [(0, 0), (25, 0), (50, 1), (61, 1), (75, 1), (100, 0), (131, 0), (131, 2), (131, 1)]  # the gap before 131 is 31 minutes
    rows = [(k, 1, START + dt.timedelta(minutes=m), step) for k, (m, step) in enumerate(minutes)]
    staged = spark.createDataFrame(rows, "event_id long, visitor_id long, ts timestamp_ntz, step_idx int")
    found = {(r["from_stage"], r["to_stage"]): r["moves"] for r in stage_moves(staged, ladder).collect()}
    assert found == {("a", "b"): 1, ("b", "a"): 1, ("a", "exit"): 1, ("a", "c"): 1, ("c", "b"): 1, ("b", "exit"): 1}
    assert stage_moves(staged.where(F.lit(False)), ladder).count() == 0


def test_moves_need_no_join_of_events_and_no_sorted_texts(spark, capsys):
    rng = random.Random(5)
    rows = [(k, rng.randrange(4), START + dt.timedelta(minutes=rng.randrange(3000)), rng.randrange(3)) for k in range(600)]
    types = [[" X", "x"], ["y", "Y "], ["z", "Z"]]
    ladder = Ladder(tuple((i, name, (kinds[1].strip().lower(),), ()) for i, (name, kinds) in enumerate(zip("abc", types))))
    given = [(k, v, t, types[s][k % 2]) for k, v, t, s in rows] + [(-1, 0, START, "other")]
    events = spark.createDataFrame(given + given[::7], "event_id long, visitor_id long, ts timestamp_ntz, event_type string")
    staged = staged_steps(events, ladder)
    moves = stage_moves(staged, ladder)
    found = {(r["from_stage"], r["to_stage"]): r["moves"] for r in moves.collect()}
    wanted = Counter()
    for v in range(4):
        own = sorted((t, k, s) for k, w, t, s in rows if w == v)
        for (t, _, s), after in zip(own, [*own[1:], None]):
            to = "abc"[after[2]] if after and after[0] - t <= dt.timedelta(minutes=30) else "exit"
            wanted["abc"[s], to] += to != "abc"[s]
    assert found == {k: n for k, n in wanted.items() if n}
    capsys.readouterr()
    staged.explain()
    moves.explain()
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "SortAggregate" not in plans and "Join" not in plans
