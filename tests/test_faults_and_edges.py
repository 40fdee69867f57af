"""Faults that must not pass for empty tables, and edges of the event jobs and the power calculation."""

import datetime as dt
import math
import os
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from sparkfunnel.operators.components import connected_components
from sparkfunnel.plans import event_jobs, experiment_jobs
from sparkfunnel.plans.common import ladder
from sparkfunnel.sources.schemas import SITE_EVENTS
from sparkfunnel.sources.writers import read_if_written
from sparkfunnel.streaming import jobs


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "never"), "x long").count() == 0
    (tmp_path / "lost").mkdir()
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "lost"), "x long").count()
    spark.range(9).write.parquet(str(tmp_path / "bad"))
    for part in (tmp_path / "bad").glob("*.parquet"):
        part.write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "bad"), "id long").count()


def events(spark, tmp_path, rows):
    """A made-up clickstream beside the real stage ladder."""
    base = str(tmp_path)
    names = [f.name for f in SITE_EVENTS.fields]
    full = [tuple({"event_id": k, "visitor_id": 1, "ts": t, "received_at": t, "event_type": kind, "page_url": "/"}.get(n) for n in names)
            for k, (t, kind) in enumerate(rows)]
    spark.createDataFrame(full, SITE_EVENTS).coalesce(1).write.parquet(f"{base}/site_events.parquet")
    os.symlink(os.path.join(sf_dir("sf0.001"), "funnel_steps.parquet"), f"{base}/funnel_steps.parquet")
    return base


def test_session_gap_edge(spark, tmp_path):
    start, gap = dt.datetime(2024, 1, 1), dt.timedelta(minutes=30)
    base = events(spark, tmp_path, [(start, "landing"), (start + gap, "browse"), (start + 2 * gap + dt.timedelta(microseconds=1), "browse")])
    found = jobs.run_session_stream(spark, f"{base}/site_events.parquet", ladder(spark, base), str(tmp_path / "work"))
    assert sorted(r["n_events"] for r in found.collect()) == [1, 2]


def test_clean_events_without_any_stage(spark, tmp_path):
    base = events(spark, tmp_path, [(dt.datetime(2024, 1, 1), "debug_ping")])
    assert event_jobs.clean_events(spark, base).count() == 0
    assert event_jobs.clean_events(spark, events(spark, tmp_path / "none", [])).count() == 0


def test_power_by_hand(spark):
    base = sf_dir("sf0.01")
    plans = experiment_jobs.experiment_params(spark, base)
    seen = experiment_jobs.exposed(spark, base).join(spark.read.parquet(f"{base}/session_log.parquet").groupBy("session_id").agg(
        F.max_by("exit_reason", "exported_at").alias("reason")), "session_id").toPandas()
    for r in experiment_jobs.experiment_power(spark, base).collect():
        plan, rows = plans[r["experiment_id"]], seen[seen.experiment_id == r["experiment_id"]]
        control = rows[rows.ab_group == "control"]
        assert (r["control_sessions"], r["treatment_sessions"]) == (len(control), len(rows) - len(control))
        p1, c = control.converted.mean(), plan["control_share"]
        p2 = p1 + plan["expected_recovery"] * ((control.exited_at == plan["target_stage"]) & (control.reason == plan["target_reason"])).mean()
        if p1 == p2 or not len(control):
            assert r["control_needed"] is None
            continue
        q, z = c * p1 + (1 - c) * p2, NormalDist().inv_cdf
        n = ((z(1 - plan["alpha"] / 2) * math.sqrt(q * (1 - q) / c / (1 - c)) + z(0.8) * math.sqrt(p1 * (1 - p1) / c + p2 * (1 - p2) / (1 - c))) / (p2 - p1)) ** 2
        assert math.isclose(r["control_needed"], c * n, rel_tol=1e-9) and math.isclose(r["treatment_needed"], (1 - c) * n, rel_tol=1e-9)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(30)] + [(7, 7), (200, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200}
