"""Current sessions from the session export.

The export holds one row per session and export run; a session exported while still open
appears again later with its final state, and some rows are exact repeats.  The current state
of a session is its row with the latest ``exported_at``.  That is one hash aggregation keyed
by ``session_id`` (partial aggregation before the shuffle, at most a few rows per key, so no
key can be hot), taking the maximum of a struct that leads with ``exported_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfunnel.functions.text import normalized
from sparkfunnel.operators.stages import Ladder


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows equal in (key, order_col) must be identical, so the choice among them is immaterial;
    comparing the whole struct still makes it deterministic.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order_col] + others]).select(*df.columns)


def latest_exports(session_log: DataFrame) -> DataFrame:
    """The latest export of every session, values as exported."""
    return latest_per_key(session_log, "session_id", "exported_at")


def with_stage(df: DataFrame, ladder: Ladder, stage_col: str = "exited_at") -> DataFrame:
    """Normalise ``stage_col`` (trim, lower-case) and add its ``step_idx`` (NULL if unknown)."""
    norm = normalized(stage_col)
    return df.withColumn(stage_col, norm).withColumn("step_idx", ladder.stage_index(F.col(stage_col)))


def current_sessions(session_log: DataFrame, ladder: Ladder, normalize_device: bool = True,
                     columns=None) -> DataFrame:
    """Current sessions: the latest export of each session whose last stage is a known stage.

    ``exited_at`` is trimmed and lower-cased and ``step_idx`` added; ``device`` is normalised
    the same way when asked.  Sessions whose latest ``exited_at`` is NULL or unknown are left
    out (see :func:`split_valid` to keep them aside).

    ``columns`` names the columns the caller needs besides the key, export time and stage.
    Selecting them before the aggregate matters: the latest row is carried as one struct,
    and Spark cannot prune struct fields through an aggregate, so without it the scan
    would read every column of the export.
    """
    if columns is not None:
        keep = ["session_id", "exported_at", "exited_at"]
        keep += [c for c in columns if c not in keep]
        session_log = session_log.select(*keep)
    cur = with_stage(latest_exports(session_log), ladder).where(F.col("step_idx").isNotNull())
    if normalize_device and "device" in cur.columns:
        cur = cur.withColumn("device", normalized("device"))
    return cur


def split_valid(latest: DataFrame, ladder: Ladder):
    """Split latest exports into (valid with normalised stage, quarantined raw rows)."""
    idx = ladder.stage_index(normalized("exited_at"))
    tagged = latest.withColumn("_idx", idx)
    valid = tagged.where(F.col("_idx").isNotNull()).drop("_idx")
    bad = tagged.where(F.col("_idx").isNull()).drop("_idx")
    return valid, bad
