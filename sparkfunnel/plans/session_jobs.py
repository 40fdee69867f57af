"""Session export ingestion and the persistent, rerunnable session table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfunnel.config import new_run_dir, shared_root
from sparkfunnel.functions.text import normalized
from sparkfunnel.operators.sessions import latest_exports, split_valid
from sparkfunnel.plans.common import ladder
from sparkfunnel.sources import read_back, read_session_log, write_table
from sparkfunnel.sources.latest_table import LatestWinsTable
from sparkfunnel.sources.schemas import SESSION_LOG


def ingest_sessions(session_log: DataFrame, stages, out_dir: str):
    """Keep each session's latest export; sessions whose last stage is NULL or unknown go
    to ``<out_dir>/quarantine`` as raw rows, the others, normalised and with the outcome
    derived from the stage, to ``<out_dir>/sessions``.  Returns both paths."""
    valid, bad = split_valid(latest_exports(session_log), stages)
    converted = (F.col("exited_at") == F.lit(stages.last_stage)).cast("int")
    clean = (
        valid.withColumn("exited_at", normalized("exited_at"))
        .withColumn("device", normalized("device"))
        .withColumn("converted", converted)
        .withColumn("order_value", F.when(converted == F.lit(1), F.col("cart_value")).otherwise(F.lit(0.0)))
        .select(*session_log.columns)
    )
    q = write_table(bad, out_dir + "/quarantine")
    s = write_table(clean, out_dir + "/sessions")
    return s, q


def session_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Validate the raw session export and write the clean session table and a quarantine."""
    s, _ = ingest_sessions(read_session_log(spark, base), ladder(spark, base), new_run_dir(spark, "session_ingest"))
    return read_back(spark, s, SESSION_LOG)


SESSION_INGEST_SQL = """
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY exported_at DESC) AS rn FROM session_log
    ) WHERE rn = 1
)
SELECT session_id, shopper_id, date, month, lower(trim(device)) AS device, load_time_s, hour, is_weekend,
       is_new_user, price_range, n_pages_viewed, has_coupon, cart_value, utm_source,
       lower(trim(exited_at)) AS exited_at, exit_reason,
       CASE WHEN lower(trim(exited_at)) = 'order_confirmed' THEN 1 ELSE 0 END::INTEGER AS converted,
       CASE WHEN lower(trim(exited_at)) = 'order_confirmed' THEN cart_value ELSE 0.0 END AS order_value,
       exported_at
FROM latest WHERE lower(trim(exited_at)) IN (SELECT stage FROM funnel_steps)
"""

UPSERT_COLUMNS = ["session_id", "exported_at", "exited_at", "exit_reason", "converted", "order_value"]
UPSERT_SCHEMA = T.StructType([f for f in SESSION_LOG.fields if f.name in UPSERT_COLUMNS])


def upsert_session_exports(spark: SparkSession, session_log: DataFrame, target: str,
                           batches_per_commit: int = 32) -> LatestWinsTable:
    """Merge the export runs of ``session_log`` (batched by the calendar date of
    ``exported_at``) into the persistent table at ``target``; reruns skip merged batches."""
    table = LatestWinsTable(spark, target, "session_id", "exported_at", UPSERT_SCHEMA)
    rows = session_log.select(*UPSERT_SCHEMA.fieldNames()).withColumn(
        "_batch", F.date_format(F.to_date("exported_at"), "yyyy-MM-dd")
    )
    table.merge_in_order(rows, "_batch", batches_per_commit)
    return table


def session_table_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the export runs that are new since the last run into the session table, latest export winning.
    The table of an input folder lasts in the shared folder; each commit adds the changed rows only."""
    source = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    target = f"{shared_root(spark)}/sparkfunnel/session-table/{source}"
    table = upsert_session_exports(spark, read_session_log(spark, base), target)
    return table.current().select(*UPSERT_COLUMNS)


SESSION_TABLE_UPSERT_SQL = """
SELECT session_id, exported_at, exited_at, exit_reason, converted, order_value FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY exported_at DESC) AS rn FROM session_log
) WHERE rn = 1
"""
