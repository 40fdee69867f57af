"""The rerunnable session table and the streaming jobs: order, reruns, restarts, replays."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkfunnel.operators.stages import Ladder
from sparkfunnel.plans.session_jobs import UPSERT_SCHEMA, upsert_session_exports
from sparkfunnel.sources import latest_table
from sparkfunnel.sources.latest_table import LatestWinsTable
from sparkfunnel.sources.schemas import SESSION_LOG
from sparkfunnel.streaming import jobs


def _exports(spark):
    t = datetime(2024, 3, 1, 3, 0)
    rows = []
    # session 1: exported open on day 1, final on day 3; session 2: exported once, repeated
    for sid, day, stage, conv in [(1, 0, "browse", 0), (1, 2, "order_confirmed", 1), (2, 1, "landing", 0),
                                  (2, 1, "landing", 0), (3, 2, "checkout", 0), (3, 0, "landing", 0)]:
        rows.append({"session_id": sid, "exported_at": t + timedelta(days=day), "exited_at": stage,
                     "converted": conv, "order_value": 10.0 * conv})
    full = [{f.name: r.get(f.name) for f in SESSION_LOG.fields} for r in rows]
    return spark.createDataFrame(full, SESSION_LOG)


def _latest(log):
    return sorted((r.session_id, r.exited_at) for r in log.groupBy("session_id").agg(F.max_by("exited_at", "exported_at").alias("exited_at")).collect())


def _content(table):
    return sorted((r.session_id, r.exited_at) for r in table.current().collect())


def test_upsert_is_order_free_idempotent_and_resumable(spark, tmp_path, monkeypatch):
    log = _exports(spark)
    want = _latest(log)
    one_by_one = upsert_session_exports(spark, log, str(tmp_path / "a"), batches_per_commit=1)
    assert _content(one_by_one) == want
    assert len(one_by_one.merged_batches()) == 3
    # each commit holds the rows of its own batch only
    written = sorted(spark.read.parquet(str(d)).count() for d in (tmp_path / "a" / "deltas").iterdir())
    assert written == [1, 2, 2]

    # A rerun merges nothing new and leaves the table as it was.
    monkeypatch.setattr(LatestWinsTable, "merge", lambda *a: pytest.fail("nothing is new"))
    assert _content(upsert_session_exports(spark, log, str(tmp_path / "a"))) == want
    monkeypatch.undo()

    # Merge the latest batch first: order does not matter.
    batched = log.select(*one_by_one.schema.fieldNames()).withColumn("_batch", F.date_format(F.to_date("exported_at"), "yyyy-MM-dd"))
    partial = LatestWinsTable(spark, str(tmp_path / "b"), "session_id", "exported_at", one_by_one.schema)
    partial.merge(batched, "_batch", {"2024-03-03": "x"})
    assert _content(upsert_session_exports(spark, log, str(tmp_path / "b"))) == want


def test_a_stopped_merge_resumes_after_the_last_commit(spark, tmp_path, monkeypatch):
    log, target = _exports(spark), str(tmp_path / "t")
    note, calls = LatestWinsTable._note, []

    def stop_at_second(self, seq, folder, batches):  # its rows are written, its log entry is not
        calls.append(batches)
        if len(calls) == 2:
            raise KeyboardInterrupt
        note(self, seq, folder, batches)

    monkeypatch.setattr(LatestWinsTable, "_note", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        upsert_session_exports(spark, log, target, batches_per_commit=1)
    monkeypatch.undo()
    assert LatestWinsTable(spark, target, "session_id", "exported_at", UPSERT_SCHEMA).merged_batches() == {"2024-03-01"}
    monkeypatch.setattr(latest_table, "MAX_DELTAS", 1)  # now with snapshots
    resumed = upsert_session_exports(spark, log, target, batches_per_commit=1)
    assert _content(resumed) == _latest(log) and (tmp_path / "t" / "snapshots").is_dir()
    later = log.where("session_id = 2").limit(1).withColumn("exited_at", F.lit("payment")).withColumn("exported_at", F.expr("exported_at + INTERVAL 1 HOUR"))
    more = log.union(later)  # a merged day gets another row
    assert _content(upsert_session_exports(spark, more, target)) == _latest(more)


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "event_id long, visitor_id long, shopper_id long, ts timestamp_ntz, received_at timestamp_ntz, "
        "event_type string, page_url string, device string, utm_source string, load_ms int, value double, props string")


def test_streams_resume_after_stop_and_drop_repeats(spark, tmp_path):
    stages = Ladder.from_stages(["landing", "browse", "order_confirmed"], {"landing": ("landing", "error")})
    t = datetime(2024, 1, 1, 23, 50)
    ev = lambda i, v, m, typ: (i, v, None, t + timedelta(minutes=m), t + timedelta(minutes=m), typ, "/", None, None, None, None, None)
    first = [ev(1, 10, 0, "landing"), ev(2, 10, 20, " Browse"), ev(3, 11, 0, "error"), ev(4, 11, 5, "debug_ping")]
    # second file: a repeat of event 2, a late event for visitor 10 that bridges a gap, a new visitor
    second = [ev(2, 10, 20, " Browse"), ev(5, 10, 80, "order_confirmed"), ev(6, 10, 50, "browse"), ev(7, 12, 0, "landing")]
    src = tmp_path / "src"
    _events(spark, first).coalesce(1).write.parquet(str(src / "part1"))
    work = str(tmp_path / "work")

    def run():
        return jobs.run_session_stream(spark, str(src / "*"), stages, work)

    before = {r.session_id: r.n_events for r in run().collect()}
    assert before == {1: 2, 3: 1}
    _events(spark, second).coalesce(1).write.parquet(str(src / "part2"))
    after = {r.session_id: (r.n_events, r.exited_at) for r in run().collect()}
    # 23:50, 00:10, 00:40 (late), 01:10: every gap is at most 30 minutes, so one session
    assert after == {1: (4, "order_confirmed"), 3: (1, "landing"), 7: (1, "landing")}

    fwork = str(tmp_path / "funnel")
    jobs.run_funnel_stream(spark, str(src / "part1"), stages, fwork)
    funnel = {r.stage: r.users for r in jobs.run_funnel_stream(spark, str(src / "*"), stages, fwork).collect()}
    # visitor-days: (10, Jan 1), (10, Jan 2), (11, Jan 1), (12, Jan 1)
    assert funnel == {"landing": 4, "browse": 1, "order_confirmed": 1}
    assert os.path.isdir(os.path.join(fwork, "checkpoint"))

    hourly = jobs.run_hourly_stream(spark, str(src / "*"), stages, str(tmp_path / "hourly")).collect()
    counts = {(r.window_start, r.stage): (r.events, r.visitors) for r in hourly}
    assert counts[(datetime(2024, 1, 2, 0, 0), "browse")] == (2, 1)


def test_session_table_csv_round_trip(spark, tmp_path):
    from conftest import sf_dir
    from sparkfunnel.sources import read_session_log, read_sessions_csv, write_table

    log = read_session_log(spark, sf_dir("sf0.001"))
    path = write_table(log, str(tmp_path / "sessions_csv"), fmt="csv")
    back = read_sessions_csv(spark, path)
    assert back.schema == log.schema
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0


def test_session_stream_with_watermark_emits_closed_sessions_once(spark, tmp_path):
    stages = Ladder.from_stages(["landing", "browse"])
    t = datetime(2024, 1, 1, 8, 0)
    ev = lambda i, v, m: (i, v, None, t + timedelta(minutes=m), t + timedelta(minutes=m), "landing", "/", None, None, None, None, None)
    rows = [ev(1, 1, 0), ev(2, 1, 10), ev(3, 2, 5), ev(4, 1, 300), ev(5, 2, 600)]
    src = tmp_path / "src"
    _events(spark, rows).coalesce(1).write.parquet(str(src / "part1"))
    exact = {r.session_id: r.n_events for r in jobs.run_session_stream(spark, str(src / "*"), stages, str(tmp_path / "a")).collect()}
    assert exact == {1: 2, 3: 1, 4: 1, 5: 1}
    closed = {r.session_id: r.n_events
              for r in jobs.run_session_stream(spark, str(src / "*"), stages, str(tmp_path / "b"), watermark="1 hour").collect()}
    # the watermark ends at 18:00 - 1 h: sessions ending by then are emitted, the last one stays open
    assert closed == {1: 2, 3: 1, 4: 1}


def test_exposure_stream_drops_sessions_seen_in_both_arms_after_restart(spark, tmp_path):
    current = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "session_id long, converted int")
    t = datetime(2024, 3, 5, 12, 0)
    schema = "exposure_id long, experiment_id int, session_id long, arm string, exposed_at timestamp_ntz"
    src = tmp_path / "src"
    spark.createDataFrame([(1, 101, 1, "control", t), (2, 101, 2, " Treatment", t), (3, 101, 3, None, t)], schema) \
        .coalesce(1).write.parquet(str(src / "part1"))
    work = str(tmp_path / "work")
    first = {(r.ab_group, r.sessions, r.conversions) for r in jobs.run_exposure_stream(spark, str(src / "*"), current, work).collect()}
    assert first == {("control", 1, 1), ("treatment", 1, 0)}
    # later: session 1 shows up in the other arm, session 2 repeats, session 3 gets an arm
    spark.createDataFrame([(4, 101, 1, "treatment", t), (5, 101, 2, "treatment", t), (6, 101, 3, "CONTROL", t)], schema) \
        .coalesce(1).write.parquet(str(src / "part2"))
    second = {(r.ab_group, r.sessions, r.conversions)
              for r in jobs.run_exposure_stream(spark, str(src / "*"), current, work).collect()}
    assert second == {("control", 1, 1), ("treatment", 1, 0)}
