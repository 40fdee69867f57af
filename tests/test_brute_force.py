"""Distributed operators against direct single-machine computations on built rows."""

import itertools
import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkfunnel.functions.hashing import keyed_uniform
from sparkfunnel.operators.events import gap_sessions
from sparkfunnel.operators.ranking import keyed_rank
from sparkfunnel.operators.stages import Ladder


def test_keyed_rank_equals_full_sort(spark):
    df = spark.range(500).select((F.col("id") * 7919).alias("k"), (F.col("id") % 2).alias("c"))
    got = keyed_rank(df, "k", "fold", ["c"], buckets=16).withColumn("u", keyed_uniform("k", "fold")).toPandas()
    for c, g in got.groupby("c"):
        want = g.sort_values(["u", "k"]).reset_index(drop=True)
        assert list(want["rank"]) == list(range(1, len(g) + 1))


def _brute_sessions(events, gap):
    out = []
    for v, g in events.groupby("visitor_id"):
        g = g.sort_values(["ts", "event_id"])
        cur = None
        prev = None
        for r in g.itertuples():
            if prev is None or (r.ts - prev) > gap:
                if cur:
                    out.append(cur)
                cur = {"session_id": r.event_id, "visitor_id": v, "start": r.ts, "end": r.ts, "n": 0, "mx": -1}
            cur["session_id"] = min(cur["session_id"], r.event_id)
            cur["end"] = r.ts
            cur["n"] += 1
            cur["mx"] = max(cur["mx"], r.step_idx)
            prev = r.ts
        out.append(cur)
    return sorted((s["session_id"], s["visitor_id"], s["start"], s["end"], s["n"], s["mx"]) for s in out)


def test_gap_sessions_match_sequential_scan(spark):
    stages = Ladder.from_stages(["landing", "browse", "buy"])
    rng = np.random.default_rng(3)
    t0 = datetime(2024, 1, 1, 23, 0)
    rows = []
    eid = 0
    for v in range(6):
        t = t0
        for _ in range(60 if v else 300):  # visitor 0 is a heavy one
            step = rng.choice([60, 600, 1799, 1800, 1801, 7200, 0])
            t = t + timedelta(seconds=int(step), microseconds=int(rng.integers(0, 2)) if step == 1800 else 0)
            rows.append((eid, v, t, int(rng.integers(0, 3))))
            eid += 1
    # exactly 30 minutes apart continues a session; a microsecond more splits it
    rows += [(10_000, 99, t0, 0), (10_001, 99, t0 + timedelta(minutes=30), 1),
             (10_002, 99, t0 + timedelta(minutes=60, microseconds=1), 2)]
    df = spark.createDataFrame(rows, "event_id long, visitor_id long, ts timestamp_ntz, step_idx int")
    got = gap_sessions(df, stages, 1800, chunk_seconds=900).toPandas()
    names = {i: s for i, s in enumerate(stages.stages)}
    got_rows = sorted(
        (r.session_id, r.visitor_id, r.session_start.to_pydatetime() if hasattr(r.session_start, "to_pydatetime") else r.session_start,
         r.session_end.to_pydatetime() if hasattr(r.session_end, "to_pydatetime") else r.session_end,
         r.n_events, stages.stages.index(r.exited_at))
        for r in got.itertuples()
    )
    want = _brute_sessions(pd.DataFrame(rows, columns=["event_id", "visitor_id", "ts", "step_idx"]), timedelta(minutes=30))
    assert got_rows == want
    assert names


def _rand_tree(rng, depth, nfeat):
    left, right, feat, thr, cover, value = [], [], [], [], [], []

    def build(d, c):
        i = len(left)
        left.append(-1), right.append(-1), feat.append(-1), thr.append(0.0), cover.append(c), value.append(rng.normal())
        if d > 0:
            feat[i] = int(rng.integers(nfeat))
            thr[i] = float(rng.integers(0, 3)) + 0.5
            cl = float(rng.integers(1, int(c))) if c > 1 else 0.5
            left[i] = build(d - 1, cl)
            right[i] = build(d - 1, c - cl)
        return i

    build(depth, 100.0)
    return {k: np.array(v) for k, v in dict(left=left, right=right, feat=feat, thr=thr, cover=cover, value=value).items()} | {"weight": 1.0}


def _expect(t, x, present, node=0):
    if t["left"][node] < 0:
        return t["value"][node]
    f = t["feat"][node]
    left, right = t["left"][node], t["right"][node]
    if f in present:
        return _expect(t, x, present, left if x[f] <= t["thr"][node] else right)
    return (t["cover"][left] * _expect(t, x, present, left) + t["cover"][right] * _expect(t, x, present, right)) / t["cover"][node]


def test_tree_shapley_values_match_definition():
    from sparkfunnel.ml import attributions as at

    rng = np.random.default_rng(1)
    nfeat = 4
    trees = [_rand_tree(rng, int(rng.integers(1, 5)), nfeat) for _ in range(4)]
    x = rng.integers(0, 4, size=(12, nfeat)).astype(float)
    phi = at.shap_values(at.prepare(trees), x)
    for r in range(len(x)):
        for i in range(nfeat):
            others = [j for j in range(nfeat) if j != i]
            want = 0.0
            for s in range(nfeat):
                w = math.factorial(s) * math.factorial(nfeat - s - 1) / math.factorial(nfeat)
                for sub in itertools.combinations(others, s):
                    want += w * sum(_expect(t, x[r], set(sub) | {i}) - _expect(t, x[r], set(sub)) for t in trees)
            assert abs(phi[r, i] - want) < 1e-12
    assert np.abs(phi.sum(axis=1) + at.base_value(trees) - at.predict(trees, x)).max() < 1e-12


def test_depth_two_tree_example():
    from sparkfunnel.ml import attributions as at

    # A depth-2 tree on two binary features, four equally filled leaves, output 80 only at (1, 1).
    tree = {"left": np.array([1, 3, 5, -1, -1, -1, -1]), "right": np.array([2, 4, 6, -1, -1, -1, -1]),
            "feat": np.array([0, 1, 1, -1, -1, -1, -1]), "thr": np.array([0.5, 0.5, 0.5, 0, 0, 0, 0]),
            "cover": np.array([4.0, 2, 2, 1, 1, 1, 1]), "value": np.array([0, 0, 0, 0, 0, 0, 80.0]), "weight": 1.0}
    phi = at.shap_values(at.prepare([tree]), np.array([[1.0, 1.0]]))
    assert at.base_value([tree]) == 20.0
    assert np.allclose(phi, [[30.0, 30.0]])
