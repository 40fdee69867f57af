"""Streaming versions of the funnel, traffic, session and exposure jobs.

Each job reads its log as a stream of files with a declared schema, keeps its state in
the checkpoint folder (restart-safe, exactly-once via the replay-safe sink of
:mod:`sparkfunnel.streaming.runner`) and counts late events in the period of their event
time however late they arrive: no watermark drops data.  The final result is a batch read
of the sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.config import new_run_dir
from sparkfunnel.functions.text import normalized
from sparkfunnel.operators import funnel as fn
from sparkfunnel.operators.events import epoch_micros, with_event_stage
from sparkfunnel.operators.stages import Ladder
from sparkfunnel.plans.common import ladder, sessions
from sparkfunnel.sources import read_back, write_table
from sparkfunnel.sources.schemas import AB_EXPOSURES, SITE_EVENTS
from sparkfunnel.streaming import runner

# Sessions end after more than 30 minutes without events.  Spark merges session windows that
# touch, so events exactly 30 minutes apart share a session.
SESSION_GAP = "30 minutes"


def _staged_stream(spark: SparkSession, source: str, stages: Ladder, max_files: int | None) -> DataFrame:
    events = runner.stream_files(spark, source, SITE_EVENTS, max_files)
    staged = with_event_stage(events.select("event_id", "visitor_id", "ts", "event_type"), stages)
    return staged.where(F.col("step_idx").isNotNull()).dropDuplicates(["event_id"])


def run_funnel_stream(spark: SparkSession, source: str, stages: Ladder, work: str,
                      max_files: int | None = None) -> DataFrame:
    """Visitor-day furthest stage kept as streaming state; returns the funnel counts."""
    runner.use_rocksdb_state(spark)
    staged = _staged_stream(spark, source, stages, max_files)
    days = staged.groupBy("visitor_id", F.to_date("ts").alias("date")).agg(F.max("step_idx").alias("step_idx"))
    runner.run_to_table(days, "update", work + "/sink", work + "/checkpoint")
    rows = runner.read_sink(spark, work + "/sink", "visitor_id long, date date, step_idx int, batch_id long")
    final = rows.groupBy("visitor_id", "date").agg(F.max("step_idx").alias("step_idx"))
    return fn.funnel_reach(final, stages).select("step_idx", "stage", "users")


def streaming_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Running funnel counts of visitor-day sessions from the clickstream read as a stream."""
    return run_funnel_stream(spark, runner.table_stream_path(base, "site_events"), ladder(spark, base),
                             new_run_dir(spark, "streaming_funnel"))


def run_hourly_stream(spark: SparkSession, source: str, stages: Ladder, work: str,
                      max_files: int | None = None) -> DataFrame:
    """Per hour, stage and visitor, the distinct events, kept as streaming state."""
    runner.use_rocksdb_state(spark)
    staged = _staged_stream(spark, source, stages, max_files)
    hourly = staged.groupBy(
        F.window("ts", "1 hour").start.alias("window_start"), "stage", "visitor_id"
    ).agg(F.count("*").alias("events"))
    runner.run_to_table(hourly, "update", work + "/sink", work + "/checkpoint")
    rows = runner.read_sink(
        spark, work + "/sink", "window_start timestamp_ntz, stage string, visitor_id long, events long, batch_id long"
    )
    latest = runner.latest_per_key(rows, ["window_start", "stage", "visitor_id"])
    return latest.groupBy("window_start", "stage").agg(
        F.sum("events").cast("long").alias("events"), F.count("*").alias("visitors")
    )


def streaming_hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Hourly events and visitors per stage from the clickstream read as a stream."""
    return run_hourly_stream(spark, runner.table_stream_path(base, "site_events"), ladder(spark, base),
                             new_run_dir(spark, "streaming_hourly_traffic"))


def run_session_stream(spark: SparkSession, source: str, stages: Ladder, work: str,
                       max_files: int | None = None, watermark: str | None = None) -> DataFrame:
    """Gap sessions with Spark's session windows.

    Without ``watermark`` every trigger emits all sessions (complete mode), so a late event
    of any age that extends or merges sessions is reflected.  With a watermark delay (for
    example ``"3 days"``) closed sessions are emitted once (append mode) and their state is
    dropped, which bounds state and output for unbounded streams, at the price of ignoring
    events older than the watermark.
    """
    runner.use_rocksdb_state(spark)
    staged = _staged_stream(spark, source, stages, max_files)
    # Watermarks need a time-zone-aware timestamp: read the wall clock as UTC (exact epoch
    # microseconds, so no daylight-saving shift can change a gap).
    staged = staged.withColumn("_et", F.timestamp_micros(epoch_micros("ts")))
    if watermark:
        staged = staged.withWatermark("_et", watermark)
    sess = staged.groupBy("visitor_id", F.session_window("_et", SESSION_GAP).alias("w")).agg(
        F.min("event_id").alias("session_id"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("n_events"),
        F.max("step_idx").alias("step_idx"),
    ).drop("w")
    runner.run_to_table(sess, "append" if watermark else "complete", work + "/sink", work + "/checkpoint")
    rows = runner.read_sink(
        spark, work + "/sink",
        "visitor_id long, session_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
        "n_events long, step_idx int, batch_id long",
    )
    if watermark:
        final = rows.drop("batch_id").dropDuplicates(["session_id"])
    else:
        final = runner.last_snapshot(rows, ["session_id"])
    return final.select(
        "session_id", "visitor_id", "session_start", "session_end", "n_events",
        stages.stage_name(F.col("step_idx")).alias("exited_at"),
    )


def streaming_session_windows(spark: SparkSession, base: str) -> DataFrame:
    """Gap-based visitor sessions built from the clickstream read as a stream."""
    return run_session_stream(spark, runner.table_stream_path(base, "site_events"), ladder(spark, base),
                              new_run_dir(spark, "streaming_session_windows"))


def run_exposure_stream(spark: SparkSession, source: str, current: DataFrame, work: str,
                        max_files: int | None = None) -> DataFrame:
    """Exposures joined to the fixed current-session table, one state row per experiment
    and session (its arms seen and outcome); returns live arm totals."""
    runner.use_rocksdb_state(spark)
    # The fixed side is stored per run, so a restart with the same checkpoint reads the
    # session table as it is now.
    static_path = write_table(current.select("session_id", "converted"), f"{work}/sessions/{uuid.uuid4().hex}")
    static = read_back(spark, static_path)
    exposures = runner.stream_files(spark, source, AB_EXPOSURES, max_files)
    arms = exposures.select("experiment_id", "session_id", normalized("arm").alias("arm")).where(F.col("arm").isNotNull())
    per = arms.join(static, "session_id").groupBy("experiment_id", "session_id").agg(
        F.min("arm").alias("lo"), F.max("arm").alias("hi"), F.max("converted").alias("converted")
    )
    runner.run_to_table(per, "update", work + "/sink", work + "/checkpoint")
    rows = runner.read_sink(
        spark, work + "/sink",
        "experiment_id int, session_id long, lo string, hi string, converted int, batch_id long",
    )
    latest = runner.latest_per_key(rows, ["experiment_id", "session_id"]).where(F.col("lo") == F.col("hi"))
    return latest.groupBy("experiment_id", F.col("lo").alias("ab_group")).agg(
        F.count("*").alias("sessions"), F.sum("converted").cast("long").alias("conversions")
    )


def streaming_exposure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Live arm totals per experiment from the exposure log read as a stream."""
    return run_exposure_stream(spark, runner.table_stream_path(base, "ab_exposures"), sessions(spark, base, columns=["converted"]),
                               new_run_dir(spark, "streaming_exposure_counts"))


# Reference SQL: the same results computed in one batch.
_STAGED_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM site_events),
types AS (SELECT step_idx, stage, unnest(event_types) AS t FROM funnel_steps),
staged AS (SELECT e.*, t.step_idx, t.stage FROM ev e JOIN types t ON t.t = lower(trim(e.event_type)))"""

STREAMING_FUNNEL_SQL = _STAGED_SQL + """,
s AS (SELECT visitor_id, ts::DATE AS d, max(step_idx) AS mx FROM staged GROUP BY 1, 2)
SELECT f.step_idx, f.stage, (SELECT count(*) FROM s WHERE s.mx >= f.step_idx)::BIGINT AS users FROM funnel_steps f
"""

STREAMING_HOURLY_TRAFFIC_SQL = _STAGED_SQL + """
SELECT date_trunc('hour', ts) AS window_start, stage, count(DISTINCT event_id)::BIGINT AS events,
       count(DISTINCT visitor_id)::BIGINT AS visitors
FROM staged GROUP BY 1, 2
"""

STREAMING_SESSION_WINDOWS_SQL = _STAGED_SQL + """,
g AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS st
    FROM staged
),
n AS (SELECT *, sum(st) OVER (PARTITION BY visitor_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS k FROM g),
s AS (
    SELECT visitor_id, k, min(event_id) AS session_id, min(ts) AS session_start, max(ts) AS session_end,
           count(*)::BIGINT AS n_events, max(step_idx) AS mx
    FROM n GROUP BY 1, 2
)
SELECT session_id, visitor_id, session_start, session_end, n_events, f.stage AS exited_at
FROM s JOIN funnel_steps f ON f.step_idx = s.mx
"""


def _exposure_counts_sql() -> str:
    from sparkfunnel.plans.experiment_jobs import _EXPOSED_SQL

    return _EXPOSED_SQL + """
SELECT experiment_id, ab_group, count(*)::BIGINT AS sessions, sum(converted)::BIGINT AS conversions
FROM exposed GROUP BY 1, 2
"""


STREAMING_EXPOSURE_COUNTS_SQL = _exposure_counts_sql()
