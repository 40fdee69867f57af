"""Inputs shared by the query jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfunnel.operators.sessions import current_sessions
from sparkfunnel.operators.stages import Ladder
from sparkfunnel.sources import read_funnel_steps, read_session_log


# Configuration tables are read once per Spark application and input folder.
_LADDERS: dict = {}


def ladder(spark: SparkSession, base: str) -> Ladder:
    """The funnel's stage ladder of the input folder ``base``."""
    key = (spark.sparkContext.applicationId, base)
    if key not in _LADDERS:
        _LADDERS[key] = Ladder.from_table(read_funnel_steps(spark, base))
    return _LADDERS[key]


def sessions(spark: SparkSession, base: str, stages: Ladder | None = None, columns=None) -> DataFrame:
    """Current sessions with normalised ``exited_at`` and ``device`` and their ``step_idx``;
    ``columns`` limits the other columns read (all when None)."""
    stages = stages or ladder(spark, base)
    return current_sessions(read_session_log(spark, base), stages, columns=columns)


# DuckDB form of the current sessions, shared by the reference SQL of the jobs below.
CURRENT_SESSIONS_SQL = """
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY exported_at DESC) AS rn
        FROM session_log
    ) WHERE rn = 1
),
cur AS (
    SELECT l.* REPLACE (lower(trim(l.exited_at)) AS exited_at, lower(trim(l.device)) AS device),
           f.step_idx
    FROM latest l JOIN funnel_steps f ON f.stage = lower(trim(l.exited_at))
)"""
