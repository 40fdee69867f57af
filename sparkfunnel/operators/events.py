"""Clickstream clean-up, visitor-day roll-up and gap-based sessionisation.

Events can be delivered twice as identical rows; they are deduplicated on ``event_id`` first
(a hash aggregate on a near-unique key, so evenly spread).  Event types are normalised and
mapped to funnel stages through literal maps built from the stage ladder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfunnel.functions.text import json_string_member, normalized
from sparkfunnel.operators.stages import Ladder
from sparkfunnel.sources.writers import stored


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (copies are identical)."""
    return events.dropDuplicates(["event_id"])


def with_event_stage(events: DataFrame, ladder: Ladder) -> DataFrame:
    """Normalise ``event_type`` and add ``step_idx`` and ``stage`` (NULL when unmapped)."""
    return (
        events.withColumn("event_type", normalized("event_type"))
        .withColumn("step_idx", ladder.event_stage_index(F.col("event_type")))
        .withColumn("stage", ladder.stage_name(F.col("step_idx")))
    )


def staged_events(events: DataFrame, ladder: Ladder) -> DataFrame:
    """Deduplicated events that map to a funnel stage."""
    return with_event_stage(dedupe_events(events), ladder).where(F.col("step_idx").isNotNull())


def staged_steps(events: DataFrame, ladder: Ladder) -> DataFrame:
    """``event_id, visitor_id, ts, step_idx`` of the events that map to a stage, each event once.  Stages come first,
    so that copies are dropped without carrying or sorting any text."""
    staged = with_event_stage(events, ladder).where(F.col("step_idx").isNotNull())
    return dedupe_events(staged.select("event_id", "visitor_id", "ts", "step_idx"))


def with_exit_reason(events: DataFrame, props_col: str = "props") -> DataFrame:
    """``exit_reason``: the string member of the JSON object in ``props``, else NULL."""
    return events.withColumn("exit_reason", json_string_member(props_col, "exit_reason"))


def visitor_day_sessions(staged: DataFrame, ladder: Ladder) -> DataFrame:
    """One session per visitor and calendar date of ``ts``: smallest event id, first time,
    event count, furthest stage, largest cart value and outcome.

    Grouping keys are (visitor, day): partial aggregation collapses a busy visitor-day to
    one row per map task before the shuffle.
    """
    sessions = staged.groupBy("visitor_id", F.to_date("ts").alias("date")).agg(
        F.min("event_id").alias("session_id"),
        F.min("ts").alias("first_ts"),
        F.count("*").alias("n_events"),
        F.max("step_idx").alias("step_idx"),
        F.max("value").alias("cart_value"),
    )
    converted = (F.col("step_idx") == F.lit(ladder.last_index)).cast("int")
    return sessions.select(
        "session_id",
        "visitor_id",
        "date",
        "first_ts",
        F.col("n_events").cast("long"),
        ladder.stage_name(F.col("step_idx")).alias("exited_at"),
        "step_idx",
        "cart_value",
        converted.alias("converted"),
        F.when(converted == F.lit(1), F.coalesce(F.col("cart_value"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("order_value"),
    )


def with_previous_time(df: DataFrame, entity: str, us: str, tie: str, chunk_seconds: int = 3600) -> DataFrame:
    """Adds ``_prev``: the previous row's ``us`` (epoch microseconds) of the same ``entity`` in
    ``(us, tie)`` order, NULL for the entity's first row; also ``_chunk``.

    Skew-safe: rows are ordered only inside (entity, time chunk) partitions; a summary with
    one row per chunk, ordered per entity, supplies the last time of the previous chunk.
    """
    out = df.withColumn("_chunk", F.floor(F.col(us) / F.lit(chunk_seconds * 1_000_000)))
    w_in = Window.partitionBy(entity, "_chunk").orderBy(us, tie)
    out = out.withColumn("_prev_in", F.lag(us).over(w_in))
    chunks = out.groupBy(entity, "_chunk").agg(F.max(us).alias("_cmax"))
    w_c = Window.partitionBy(entity).orderBy("_chunk")
    chunks = chunks.withColumn("_prev_chunk", F.lag("_cmax").over(w_c)).drop("_cmax")
    out = out.join(chunks, [entity, "_chunk"])
    return out.withColumn("_prev", F.coalesce(F.col("_prev_in"), F.col("_prev_chunk"))).drop("_prev_in", "_prev_chunk")


def assign_gap_sessions(staged: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Every event with ``_sess``, the start (epoch microseconds) of its gap session; the
    visitor and ``_sess`` together identify the session.  See :func:`gap_sessions`."""
    ev = staged.select("event_id", "visitor_id", "ts", "step_idx").withColumn("_us", epoch_micros("ts"))
    ev = with_previous_time(ev, "visitor_id", "_us", "event_id", chunk_seconds)
    w_in = Window.partitionBy("visitor_id", "_chunk").orderBy("_us", "event_id")
    w_c = Window.partitionBy("visitor_id").orderBy("_chunk")
    prev = F.col("_prev")
    is_start = prev.isNull() | ((F.col("_us") - prev) > F.lit(gap_seconds * 1_000_000))
    ev = ev.withColumn("_start", F.when(is_start, F.col("_us")))
    ev = ev.withColumn("_run", F.max("_start").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = ev.groupBy("visitor_id", "_chunk").agg(F.max("_start").alias("_last"))
    starts = starts.withColumn(
        "_carried", F.max("_last").over(w_c.rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_last")
    ev = ev.join(starts, ["visitor_id", "_chunk"]).withColumn("_sess", F.coalesce("_run", "_carried"))
    return ev


def gap_sessions(staged: DataFrame, ladder: Ladder, gap_seconds: int = 1800,
                 chunk_seconds: int = 3600) -> DataFrame:
    """Sessions of each visitor split where the gap to the previous event exceeds
    ``gap_seconds`` (ordered by ``ts``, ties by ``event_id``).

    A window over a whole visitor would put a visitor holding a large share of all events
    into one task.  Instead each visitor's events are cut into time chunks
    (``chunk_seconds``): gaps and running session starts are found inside each
    (visitor, chunk) partition, and only a one-row-per-chunk summary is ordered per
    visitor to carry the last event time and the open session's start across chunk edges.

    ``converted_at`` is the time of the session's first event at the last stage (NULL when
    the session did not convert).
    """
    ev = assign_gap_sessions(staged, gap_seconds, chunk_seconds)
    sessions = ev.groupBy("visitor_id", "_sess").agg(
        F.min("event_id").alias("session_id"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("n_events"),
        F.max("step_idx").alias("step_idx"),
        F.min(F.when(F.col("step_idx") == F.lit(ladder.last_index), F.col("ts"))).alias("converted_at"),
    )
    return sessions.select(
        "session_id",
        "visitor_id",
        "session_start",
        "session_end",
        F.col("n_events").cast("long"),
        ladder.stage_name(F.col("step_idx")).alias("exited_at"),
        (F.col("step_idx") == F.lit(ladder.last_index)).cast("int").alias("converted"),
        "converted_at",
    )


def epoch_micros(ts: str):
    """Microseconds since 1970-01-01 of a wall-clock (``timestamp_ntz``) column; no time
    zone is involved, so gaps are exact across daylight-saving changes."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def calendar_fields(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Date, ``yyyy-MM`` month, hour and weekend flag (Saturday, Sunday) of ``ts``."""
    return df.select(
        "event_id",
        F.to_date(ts).alias("date"),
        F.date_format(ts, "yyyy-MM").alias("month"),
        F.hour(ts).cast("int").alias("hour"),
        (F.weekday(ts) >= F.lit(5)).cast("int").alias("is_weekend"),
    )


def stage_dwell(staged: DataFrame, ladder: Ladder, gap_seconds: int = 1800) -> DataFrame:
    """Per gap session and consecutive stage pair: seconds from the session's first event at
    a stage to its first event at the next stage, where both occur and the later stage is
    not reached first.  Columns: ``step_idx`` (of the earlier stage) and ``seconds``.

    Sessions have at most one row per stage here, so the pairing is an equi-join on
    (visitor, session, stage) with no hot key.
    """
    ev = assign_gap_sessions(staged, gap_seconds)
    firsts = ev.groupBy("visitor_id", "_sess", "step_idx").agg(F.min("_us").alias("_first"))
    nxt = firsts.select(
        "visitor_id", "_sess", (F.col("step_idx") - F.lit(1)).alias("step_idx"), F.col("_first").alias("_next")
    )
    pairs = firsts.join(nxt, ["visitor_id", "_sess", "step_idx"])
    return pairs.where(F.col("_next") >= F.col("_first")).select(
        "step_idx", ((F.col("_next") - F.col("_first")) / F.lit(1_000_000.0)).alias("seconds")
    )


def stage_moves(staged: DataFrame, ladder: Ladder, gap_seconds: int = 1800) -> DataFrame:
    """Moves between the stages of gap sessions: ``from_stage, to_stage, moves``, the last stage of a
    session followed by ``exit``.  Successive events of one stage are one stay.

    All that counts is the next event of the visitor: one after a longer gap, or none, is an exit.  It is found
    inside the event's own time chunk; only the first and last events of chunks are ordered per visitor.
    """
    ev = staged.select("visitor_id", "event_id", epoch_micros("ts").alias("_us"), F.col("step_idx").alias("a")).dropna(subset=["visitor_id", "_us"])
    ev = ev.withColumn("_chunk", F.floor(F.col("_us") / F.lit(3600 * 1_000_000)))
    inside = Window.partitionBy("visitor_id", "_chunk").orderBy("_us", "event_id")
    following = F.lead(F.struct("_us", "a"))
    ev = stored(ev.select("visitor_id", "event_id", "_us", "a", following.over(inside).alias("_next"), F.lag("_us").over(inside).isNull().alias("_first")), "stage-moves")
    across = Window.partitionBy("visitor_id").orderBy("_us", "event_id")
    edges = ev.where(F.col("_first") | F.col("_next").isNull()).withColumn("_later", following.over(across))
    last = edges.where(F.col("_next").isNull()).select("_us", "a", F.col("_later").alias("_next"))
    each = ev.where(F.col("_next").isNotNull()).select("_us", "a", "_next").union(last)
    stays = F.col("_next._us") - F.col("_us") <= F.lit(gap_seconds * 1_000_000)
    moves = each.select("a", F.when(stays, F.col("_next.a")).alias("b")).where("b IS NULL OR a <> b")
    counts = moves.groupBy("a", "b").agg(F.count("*").alias("moves"))
    return counts.select(ladder.stage_name(F.col("a")).alias("from_stage"), F.coalesce(ladder.stage_name(F.col("b")), F.lit("exit")).alias("to_stage"), "moves")
