"""Jobs over the raw clickstream: clean events, sessions, daily funnels and traffic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfunnel.config import new_run_dir
from sparkfunnel.functions.numeric import round_half_even
from sparkfunnel.functions.text import normalized
from sparkfunnel.operators import events as evo
from sparkfunnel.operators import funnel as fn
from sparkfunnel.operators.identities import people
from sparkfunnel.plans.common import ladder
from sparkfunnel.sources import read_back, read_site_events, write_table

CLEAN_COLUMNS = ["event_id", "visitor_id", "shopper_id", "ts", "received_at", "event_type", "stage",
                 "step_idx", "device", "value", "exit_reason"]


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated events mapped to stages, with device normalised and the exit reason from
    the event properties; writes the clean table and a quarantine of unmapped events."""
    stages = ladder(spark, base)
    tagged = evo.with_exit_reason(evo.with_event_stage(evo.dedupe_events(read_site_events(spark, base)), stages))
    tagged = tagged.withColumn("device", normalized("device")).withColumn(
        "mapped", F.col("step_idx").isNotNull()
    )
    # One pass writes both tables: mapped=true is the clean table, mapped=false the quarantine.
    run = new_run_dir(spark, "clean_events")
    tagged = tagged.select(*CLEAN_COLUMNS, "mapped")
    write_table(tagged, run + "/events", partition_by=["mapped"])
    return read_back(spark, run + "/events", tagged.schema).where("mapped").select(*CLEAN_COLUMNS)


_EVENTS_SQL = """
ev AS (SELECT DISTINCT ON (event_id) * FROM site_events),
types AS (SELECT step_idx, stage, unnest(event_types) AS t FROM funnel_steps),
staged AS (
    SELECT e.* REPLACE (lower(trim(e.event_type)) AS event_type), t.step_idx, t.stage
    FROM ev e JOIN types t ON t.t = lower(trim(e.event_type))
)"""

CLEAN_EVENTS_SQL = "WITH " + _EVENTS_SQL + """
SELECT event_id, visitor_id, shopper_id, ts, received_at, event_type, stage, step_idx::INTEGER AS step_idx,
       lower(trim(device)) AS device, value,
       CASE WHEN json_valid(props) AND json_type(props::JSON) = 'OBJECT'
                 AND json_type(props::JSON, '$.exit_reason') = 'VARCHAR'
            THEN json_extract_string(props::JSON, '$.exit_reason') END AS exit_reason
FROM staged
"""


def sessions_from_events(spark: SparkSession, base: str) -> DataFrame:
    """One session per visitor and calendar day with furthest stage and outcome; writes it."""
    stages = ladder(spark, base)
    sessions = evo.visitor_day_sessions(evo.staged_events(read_site_events(spark, base), stages), stages).drop("step_idx")
    path = write_table(sessions, new_run_dir(spark, "sessions_from_events"))
    return read_back(spark, path)


SESSIONS_FROM_EVENTS_SQL = "WITH " + _EVENTS_SQL + """,
s AS (
    SELECT visitor_id, ts::DATE AS date, min(event_id) AS session_id, min(ts) AS first_ts, count(*)::BIGINT AS n_events,
           max(step_idx) AS mx, max(value) AS cart_value
    FROM staged GROUP BY 1, 2
)
SELECT session_id, visitor_id, date, first_ts, n_events, f.stage AS exited_at, cart_value,
       CASE WHEN mx = (SELECT max(step_idx) FROM funnel_steps) THEN 1 ELSE 0 END::INTEGER AS converted,
       CASE WHEN mx = (SELECT max(step_idx) FROM funnel_steps) THEN coalesce(cart_value, 0.0) ELSE 0.0 END AS order_value
FROM s JOIN funnel_steps f ON f.step_idx = s.mx
"""


def sessionize_events(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Visitor sessions split by more than ``gap_minutes`` without events."""
    stages = ladder(spark, base)
    sessions = evo.gap_sessions(evo.staged_events(read_site_events(spark, base), stages), stages, gap_minutes * 60)
    return sessions.drop("converted_at")


SESSIONIZE_EVENTS_SQL = "WITH " + _EVENTS_SQL + """,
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
SELECT session_id, visitor_id, session_start, session_end, n_events, f.stage AS exited_at,
       CASE WHEN mx = (SELECT max(step_idx) FROM funnel_steps) THEN 1 ELSE 0 END::INTEGER AS converted
FROM s JOIN funnel_steps f ON f.step_idx = s.mx
"""


def daily_funnel_from_events(spark: SparkSession, base: str) -> DataFrame:
    """Visitor-day sessions reaching each stage per calendar day."""
    stages = ladder(spark, base)
    sessions = evo.visitor_day_sessions(evo.staged_events(read_site_events(spark, base), stages), stages)
    reach = fn.funnel_reach(sessions, stages, ["date"])
    return reach.select("date", "stage", "users", fn.pct("users", "group_sessions").alias("overall_conv"))


DAILY_FUNNEL_FROM_EVENTS_SQL = "WITH " + _EVENTS_SQL + """,
s AS (SELECT visitor_id, ts::DATE AS date, max(step_idx) AS mx FROM staged GROUP BY 1, 2),
d AS (SELECT date, count(*) AS n FROM s GROUP BY 1),
c AS (SELECT date, mx, count(*) AS k FROM s GROUP BY 1, 2)
SELECT d.date, f.stage,
       coalesce((SELECT sum(k) FROM c WHERE c.date = d.date AND c.mx >= f.step_idx), 0)::BIGINT AS users,
       round_even(coalesce((SELECT sum(k) FROM c WHERE c.date = d.date AND c.mx >= f.step_idx), 0)::DOUBLE / d.n * 10000, 0) / 100
           AS overall_conv
FROM d CROSS JOIN funnel_steps f
"""


def exit_reasons_from_events(spark: SparkSession, base: str) -> DataFrame:
    """Exit reasons recorded in event properties, by the stage of the event carrying them."""
    stages = ladder(spark, base)
    ev = evo.with_exit_reason(evo.staged_events(read_site_events(spark, base), stages))
    return (
        ev.where(F.col("exit_reason").isNotNull())
        .groupBy("stage", "exit_reason")
        .agg(F.count("*").alias("events"), F.count_distinct("visitor_id").alias("visitors"))
    )


EXIT_REASONS_FROM_EVENTS_SQL = "WITH " + _EVENTS_SQL + """,
r AS (
    SELECT *, CASE WHEN json_valid(props) AND json_type(props::JSON) = 'OBJECT'
                        AND json_type(props::JSON, '$.exit_reason') = 'VARCHAR'
                   THEN json_extract_string(props::JSON, '$.exit_reason') END AS exit_reason
    FROM staged
)
SELECT stage, exit_reason, count(DISTINCT event_id)::BIGINT AS events, count(DISTINCT visitor_id)::BIGINT AS visitors
FROM r WHERE exit_reason IS NOT NULL GROUP BY 1, 2
"""


def event_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Date, month, hour and weekend flag of every distinct event."""
    return evo.calendar_fields(evo.dedupe_events(read_site_events(spark, base).select("event_id", "ts")))


EVENT_CALENDAR_SQL = """
SELECT DISTINCT event_id, ts::DATE AS date, strftime(ts, '%Y-%m') AS month, hour(ts)::INTEGER AS hour,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END::INTEGER AS is_weekend
FROM site_events
"""


def approx_daily_visitors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct visitors and logged-in shoppers per day."""
    return (
        read_site_events(spark, base)
        .groupBy(F.to_date("ts").alias("date"))
        .agg(
            F.approx_count_distinct("visitor_id", rsd).alias("visitors"),
            F.approx_count_distinct("shopper_id", rsd).alias("shoppers"),
        )
    )


def time_to_convert(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """How long buying takes: for gap sessions of the clickstream that reach the last stage,
    minutes from the session's first event to its first order confirmation; one row with the
    session count, the mean and the exact median and 90th percentile (interpolated), in
    minutes to 4 decimals."""
    from sparkfunnel.operators.selection import interpolated_quantiles

    stages = ladder(spark, base)
    sessions = evo.gap_sessions(evo.staged_events(read_site_events(spark, base), stages), stages, gap_minutes * 60)
    minutes = sessions.where(F.col("converted_at").isNotNull()).select(
        (F.expr("timestampdiff(MICROSECOND, session_start, converted_at)") / F.lit(60_000_000.0)).alias("minutes")
    )
    path = write_table(minutes, new_run_dir(spark, "time_to_convert"))
    stored = read_back(spark, path)
    n = stored.count()
    p50, p90 = interpolated_quantiles(stored, "minutes", [0.5, 0.9], n)
    mean = stored.agg(F.avg("minutes").alias("m")).first()["m"]
    row = spark.createDataFrame(
        [(n, mean, p50, p90)],
        "converted_sessions long, mean_minutes double, p50_minutes double, p90_minutes double",
    )
    return row.select("converted_sessions", *[round_half_even(c, 4).alias(c) for c in row.columns[1:]])


TIME_TO_CONVERT_SQL = "WITH " + _EVENTS_SQL + """,
g AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS st
    FROM staged
),
n AS (SELECT *, sum(st) OVER (PARTITION BY visitor_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS k FROM g),
s AS (
    SELECT visitor_id, k, min(ts) AS start_ts,
           min(ts) FILTER (WHERE step_idx = (SELECT max(step_idx) FROM funnel_steps)) AS conv_ts
    FROM n GROUP BY 1, 2
),
m AS (SELECT epoch_us(conv_ts) - epoch_us(start_ts) AS us FROM s WHERE conv_ts IS NOT NULL)
SELECT count(*)::BIGINT AS converted_sessions,
       round_even(avg(us / 60000000.0) * 10000, 0) / 10000 AS mean_minutes,
       round_even(quantile_cont(us / 60000000.0, 0.5) * 10000, 0) / 10000 AS p50_minutes,
       round_even(quantile_cont(us / 60000000.0, 0.9) * 10000, 0) / 10000 AS p90_minutes
FROM m
"""


def stage_dwell_times(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Where sessions slow down rather than drop: for each pair of consecutive stages, the
    gap sessions that reach both (in order), with the mean and exact median seconds from the
    first event at the earlier stage to the first at the later one (3 decimals)."""
    from sparkfunnel.operators.selection import grouped_quantiles

    stages = ladder(spark, base)
    dwell = evo.stage_dwell(evo.staged_events(read_site_events(spark, base), stages), stages, gap_minutes * 60)
    stored = read_back(spark, write_table(dwell, new_run_dir(spark, "stage_dwell_times")))
    summary = {
        r["step_idx"]: (r["n"], r["m"])
        for r in stored.groupBy("step_idx").agg(F.count("*").alias("n"), F.avg("seconds").alias("m")).collect()
    }
    medians = grouped_quantiles(stored, "step_idx", "seconds", [0.5], {i: n for i, (n, _) in summary.items()})
    rows = [(s, t, *summary[i], *medians[i]) for (i, s, _, _), (_, t, _, _) in zip(stages.steps, stages.steps[1:]) if i in summary]
    out = spark.createDataFrame(rows, "from_stage string, to_stage string, sessions long, mean_seconds double, median_seconds double")
    return out.select("from_stage", "to_stage", "sessions",
                      round_half_even("mean_seconds", 3).alias("mean_seconds"),
                      round_half_even("median_seconds", 3).alias("median_seconds"))


STAGE_DWELL_TIMES_SQL = "WITH " + _EVENTS_SQL + """,
g AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS st
    FROM staged
),
n AS (SELECT *, sum(st) OVER (PARTITION BY visitor_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS k FROM g),
f AS (SELECT visitor_id, k, step_idx, min(epoch_us(ts)) AS first_us FROM n GROUP BY 1, 2, 3),
d AS (
    SELECT a.step_idx, (b.first_us - a.first_us) / 1000000.0 AS seconds
    FROM f a JOIN f b ON a.visitor_id = b.visitor_id AND a.k = b.k AND b.step_idx = a.step_idx + 1
    WHERE b.first_us >= a.first_us
)
SELECT s1.stage AS from_stage, s2.stage AS to_stage, count(*)::BIGINT AS sessions,
       round_even(avg(seconds) * 1000, 0) / 1000 AS mean_seconds,
       round_even(quantile_cont(seconds, 0.5) * 1000, 0) / 1000 AS median_seconds
FROM d JOIN funnel_steps s1 ON s1.step_idx = d.step_idx JOIN funnel_steps s2 ON s2.step_idx = d.step_idx + 1
GROUP BY 1, 2
"""


def stage_transitions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """How visitors move between funnel stages within a session, steps back and exits included: ``moves``
    and their ``share`` of all moves out of ``from_stage``, to see where visits loop or end."""
    stages = ladder(spark, base)
    moves = evo.stage_moves(evo.staged_steps(read_site_events(spark, base), stages), stages, gap_minutes * 60)
    out_of = Window.partitionBy("from_stage")
    return moves.select("*", (F.col("moves") / F.sum("moves").over(out_of)).alias("share"))


STAGE_TRANSITIONS_SQL = "WITH " + _EVENTS_SQL + """,
g AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) > INTERVAL 30 MINUTE, true)::INTEGER AS st
    FROM staged
),
n AS (SELECT *, sum(st) OVER (PARTITION BY visitor_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS k FROM g),
x AS (SELECT step_idx AS a, lead(step_idx) OVER (PARTITION BY visitor_id, k ORDER BY ts, event_id) AS b FROM n),
m AS (SELECT a, b, count(*) AS moves FROM x WHERE b IS DISTINCT FROM a GROUP BY 1, 2)
SELECT f.stage AS from_stage, coalesce(t.stage, 'exit') AS to_stage, moves::BIGINT AS moves, moves / sum(moves) OVER (PARTITION BY a) AS share
FROM m JOIN funnel_steps f ON f.step_idx = a LEFT JOIN funnel_steps t ON t.step_idx = b
"""


def visitor_identities(spark: SparkSession, base: str) -> DataFrame:
    """The person behind every browser cookie: ``visitor_id, person_id, shoppers``, so that people rather
    than browsers can be counted."""
    return people(read_site_events(spark, base))
