"""A/B readouts from the exposure log, and what-if experiments on the session table."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.config import collect_bounded, new_run_dir
from sparkfunnel.operators import experiment as ex
from sparkfunnel.operators import funnel as fn
from sparkfunnel.operators.ranking import keyed_sample_exact
from sparkfunnel.plans.common import CURRENT_SESSIONS_SQL, ladder, sessions
from sparkfunnel.sources import read_ab_exposures, read_back, read_experiments, write_table

WHATIF_EXPERIMENT = 101


_PARAMS: dict = {}


def experiment_params(spark: SparkSession, base: str) -> dict:
    """The experiments table (a small configuration table) keyed by experiment_id, read once
    per Spark application and input folder."""
    key = (spark.sparkContext.applicationId, base)
    if key not in _PARAMS:
        _PARAMS[key] = {r["experiment_id"]: r.asDict() for r in collect_bounded(read_experiments(spark, base))}
    return _PARAMS[key]


def _alpha_of(params: dict):
    pairs = []
    for k, v in params.items():
        pairs += [F.lit(k), F.lit(v["alpha"])]
    if not pairs:
        return F.lit(None).cast("double")
    return F.try_element_at(F.create_map(*pairs), F.col("experiment_id"))


def exposed(spark: SparkSession, base: str) -> DataFrame:
    cur = sessions(spark, base, columns=["device", "converted", "order_value"])
    return ex.exposed_sessions(read_ab_exposures(spark, base), cur)


def arm_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, conversions and unrounded conversion rate per experiment and arm."""
    return (
        exposed(spark, base)
        .groupBy("experiment_id", "ab_group")
        .agg(F.sum("converted").cast("long").alias("conversions"), F.count("*").alias("sessions"))
        .withColumn("conv_rate", F.try_divide(F.col("conversions").cast("double"), F.col("sessions").cast("double")))
    )


def experiment_power(spark: SparkSession, base: str, power: float = 0.8) -> DataFrame:
    """Sessions that each arm needs to detect an experiment's planned recovery at its alpha.

    The planned treatment rate adds the recovered share of the control sessions lost at the target.
    The needed sizes are NULL where they are undefined, as without control sessions or planned gain.
    """
    normal = NormalDist()
    bounds = [F.lit(x) for k, v in experiment_params(spark, base).items() for x in (k, normal.inv_cdf(1 - v["alpha"] / 2))]
    if not bounds:
        return spark.createDataFrame([], "experiment_id int, control_sessions long, treatment_sessions long, control_needed double, treatment_needed double")
    plans = read_experiments(spark, base).select("experiment_id", "target_stage", "target_reason", "control_share", "expected_recovery")
    seen = ex.exposed_sessions(read_ab_exposures(spark, base), sessions(spark, base, columns=["converted", "exit_reason"]))
    control = F.col("ab_group") == "control"
    lost = (F.col("exited_at") == F.col("target_stage")) & (F.col("exit_reason") == F.col("target_reason"))
    totals = seen.join(F.broadcast(plans), "experiment_id").groupBy("experiment_id").agg(
        F.count_if(control).alias("controls"), F.count_if(F.col("ab_group") == "treatment").alias("treatments"),
        F.count_if(control & (F.col("converted") == 1)).alias("won"), F.count_if(control & lost).alias("lost"))
    c, p1, p2, q = (F.col(x) for x in ("control_share", "p1", "p2", "q"))
    spread = F.try_divide(q * (1 - q), c * (1 - c))
    each = F.try_divide(p1 * (1 - p1), c) + F.try_divide(p2 * (1 - p2), 1 - c)
    root = F.try_divide(F.col("z") * F.sqrt(spread) + normal.inv_cdf(power) * F.sqrt(each), p2 - p1)
    rates = (plans.join(totals, "experiment_id", "left")
             .withColumn("p1", F.try_divide("won", "controls"))
             .withColumn("p2", p1 + F.col("expected_recovery") * F.try_divide("lost", "controls"))
             .withColumn("q", c * p1 + (1 - c) * p2).withColumn("z", F.create_map(*bounds)[F.col("experiment_id")])
             .withColumn("needed", F.when(~F.isnan(root), root * root)))
    return rates.select("experiment_id", F.coalesce("controls", F.lit(0)).alias("control_sessions"), F.coalesce("treatments", F.lit(0)).alias("treatment_sessions"),
                        (c * F.col("needed")).alias("control_needed"), ((1 - c) * F.col("needed")).alias("treatment_needed"))


def _tail_sql(z: str) -> str:
    """DuckDB text of the two-sided normal tail at ``z`` (Marsaglia's series, 150 terms)."""
    a = f"abs({z})"
    series = (f"list_sum([exp((2 * k + 1) * ln({a}) - lgamma(2 * k + 2) + k * ln(2) + lgamma(k + 1)) "
              f"FOR k IN range(150)])")
    return (f"(CASE WHEN {z} IS NULL THEN NULL WHEN {a} = 0 THEN 1.0 WHEN {a} > 9 THEN 0.0 ELSE "
            f"greatest(0.0, 1 - 2 * exp(-{a} * {a} / 2) / sqrt(2 * pi()) * {series}) END)")


_EXPOSED_SQL = "WITH " + CURRENT_SESSIONS_SQL + """,
arms AS (
    SELECT DISTINCT experiment_id, session_id, lower(trim(arm)) AS arm FROM ab_exposures WHERE arm IS NOT NULL
),
one_arm AS (
    SELECT experiment_id, session_id, min(arm) AS ab_group FROM arms
    GROUP BY 1, 2 HAVING count(DISTINCT arm) = 1
),
exposed AS (SELECT o.experiment_id, o.ab_group, c.* FROM one_arm o JOIN cur c USING (session_id)),
stats AS (
    SELECT experiment_id,
           count(*) FILTER (WHERE ab_group = 'control')::DOUBLE AS n1,
           coalesce(sum(converted) FILTER (WHERE ab_group = 'control'), 0)::DOUBLE AS x1,
           count(*) FILTER (WHERE ab_group = 'treatment')::DOUBLE AS n2,
           coalesce(sum(converted) FILTER (WHERE ab_group = 'treatment'), 0)::DOUBLE AS x2,
           sum(order_value::DECIMAL(18, 2)) FILTER (WHERE converted = 1) AS vsum,
           count(order_value) FILTER (WHERE converted = 1) AS vcnt
    FROM exposed GROUP BY 1
),
rates AS (
    SELECT *, x1 / nullif(n1, 0) AS p1, x2 / nullif(n2, 0) AS p2,
           sqrt(((x1 + x2) / nullif(n1 + n2, 0)) * (1 - (x1 + x2) / nullif(n1 + n2, 0))
                * (1 / nullif(n1, 0) + 1 / nullif(n2, 0))) AS se
    FROM stats
)"""

ARM_SUMMARY_SQL = _EXPOSED_SQL + """
SELECT experiment_id, ab_group, sum(converted)::BIGINT AS conversions, count(*)::BIGINT AS sessions,
       sum(converted)::DOUBLE / count(*) AS conv_rate
FROM exposed GROUP BY 1, 2
"""


def contingency(spark: SparkSession, base: str) -> DataFrame:
    """Arm-by-outcome counts per experiment, missing cells 0."""
    return (
        exposed(spark, base)
        .groupBy("experiment_id", "ab_group")
        .agg(
            F.count_if(F.col("converted") == F.lit(0)).alias("not_converted"),
            F.count_if(F.col("converted") == F.lit(1)).alias("converted"),
        )
    )


CONTINGENCY_SQL = _EXPOSED_SQL + """
SELECT experiment_id, ab_group, count(*) FILTER (WHERE converted = 0)::BIGINT AS not_converted,
       count(*) FILTER (WHERE converted = 1)::BIGINT AS converted
FROM exposed GROUP BY 1, 2
"""


def _totals(spark: SparkSession, base: str, group_cols=("experiment_id",), value_col=None) -> DataFrame:
    return ex.arm_totals(exposed(spark, base), list(group_cols), value_col=value_col)


_CHI_SQL = """,
chi AS (
    SELECT *, CASE WHEN e11 > 0 AND e12 > 0 AND e21 > 0 AND e22 > 0 THEN
        greatest(abs((n1 - x1) - e11) - 0.5, 0) ** 2 / e11 + greatest(abs(x1 - e12) - 0.5, 0) ** 2 / e12
      + greatest(abs((n2 - x2) - e21) - 0.5, 0) ** 2 / e21 + greatest(abs(x2 - e22) - 0.5, 0) ** 2 / e22 END AS chi2u
    FROM (
        SELECT *, n1 * (n1 + n2 - x1 - x2) / nullif(n1 + n2, 0) AS e11, n1 * (x1 + x2) / nullif(n1 + n2, 0) AS e12,
                  n2 * (n1 + n2 - x1 - x2) / nullif(n1 + n2, 0) AS e21, n2 * (x1 + x2) / nullif(n1 + n2, 0) AS e22
        FROM rates
    )
),
z AS (SELECT *, CASE WHEN se > 0 THEN (p2 - p1) / se END AS zu FROM chi)"""


def chi_square(spark: SparkSession, base: str) -> DataFrame:
    """Yates-corrected chi-square test of arm against conversion per experiment."""
    cols = ex.chi_square_columns()
    return _totals(spark, base).select("experiment_id", cols["chi2"].alias("chi2"), cols["p_chi"].alias("p_chi"))


def z_test(spark: SparkSession, base: str) -> DataFrame:
    """Pooled two-proportion z-test per experiment, significant at the experiment's alpha."""
    params = experiment_params(spark, base)
    cols = ex.z_columns(_alpha_of(params))
    return _totals(spark, base).select(
        "experiment_id", cols["z_stat"].alias("z_stat"), cols["p_value"].alias("p_value"),
        cols["significant"].alias("significant"),
    )


CHI_SQUARE_SQL = _EXPOSED_SQL + _CHI_SQL + f"""
SELECT experiment_id, round_even(chi2u * 10000, 0) / 10000 AS chi2,
       round_even({_tail_sql('sqrt(chi2u)')} * 1000000, 0) / 1000000 AS p_chi
FROM z
"""

Z_TEST_SQL = _EXPOSED_SQL + _CHI_SQL + f"""
SELECT z.experiment_id, round_even(zu * 10000, 0) / 10000 AS z_stat,
       round_even({_tail_sql('zu')} * 1000000, 0) / 1000000 AS p_value,
       {_tail_sql('zu')} < e.alpha AS significant
FROM z LEFT JOIN experiments e USING (experiment_id)
"""


def uplift_interval(spark: SparkSession, base: str) -> DataFrame:
    """Relative uplift and 95% interval of the rate difference per experiment."""
    cols = ex.uplift_columns()
    return _totals(spark, base).select("experiment_id", *[cols[c].alias(c) for c in ("relative_uplift", "ci_lo", "ci_hi")])


UPLIFT_INTERVAL_SQL = _EXPOSED_SQL + """
SELECT experiment_id,
       round_even((p2 - p1) / nullif(p1, 0) * 100 * 100, 0) / 100 AS relative_uplift,
       round_even(((p2 - p1) - 1.96 * se) * 10000, 0) / 10000 AS ci_lo,
       round_even(((p2 - p1) + 1.96 * se) * 10000, 0) / 10000 AS ci_hi
FROM rates
"""


def revenue_impact(spark: SparkSession, base: str) -> DataFrame:
    """Average order value and the revenue implied by extra treatment conversions."""
    cols = ex.revenue_columns()
    return _totals(spark, base, value_col="order_value").select(
        "experiment_id", *[cols[c].alias(c) for c in ("avg_order_value", "extra_conversions", "extra_conversions_adj", "revenue_lift")]
    )


REVENUE_IMPACT_SQL = _EXPOSED_SQL + """
SELECT experiment_id,
       round_even((vsum / nullif(vcnt, 0))::DOUBLE * 100, 0) / 100 AS avg_order_value,
       (x2 - x1)::BIGINT AS extra_conversions,
       round_even((p2 - p1) * n2 * 100, 0) / 100 AS extra_conversions_adj,
       round_even((x2 - x1) * (vsum / nullif(vcnt, 0))::DOUBLE * 100, 0) / 100 AS revenue_lift
FROM rates
"""


def experiment_readout(spark: SparkSession, base: str) -> DataFrame:
    """Full readout per experiment; writes the readout table."""
    params = experiment_params(spark, base)
    cols = {**ex.z_columns(_alpha_of(params)), **ex.chi_square_columns(), **ex.uplift_columns(), **ex.revenue_columns()}
    out = _totals(spark, base, value_col="order_value").select(
        "experiment_id",
        F.col("n1").cast("long").alias("control_sessions"),
        F.col("x1").alias("control_conversions"),
        F.col("n2").cast("long").alias("treatment_sessions"),
        F.col("x2").alias("treatment_conversions"),
        *[cols[c].alias(c) for c in (
            "z_stat", "p_value", "significant", "chi2", "p_chi", "relative_uplift", "ci_lo", "ci_hi",
            "avg_order_value", "extra_conversions", "extra_conversions_adj", "revenue_lift")],
    )
    path = write_table(out.coalesce(1), new_run_dir(spark, "experiment_readout"))
    return read_back(spark, path)


EXPERIMENT_READOUT_SQL = _EXPOSED_SQL + _CHI_SQL + f"""
SELECT z.experiment_id, n1::BIGINT AS control_sessions, x1::BIGINT AS control_conversions,
       n2::BIGINT AS treatment_sessions, x2::BIGINT AS treatment_conversions,
       round_even(zu * 10000, 0) / 10000 AS z_stat,
       round_even({_tail_sql('zu')} * 1000000, 0) / 1000000 AS p_value,
       {_tail_sql('zu')} < e.alpha AS significant,
       round_even(chi2u * 10000, 0) / 10000 AS chi2,
       round_even({_tail_sql('sqrt(chi2u)')} * 1000000, 0) / 1000000 AS p_chi,
       round_even((p2 - p1) / nullif(p1, 0) * 100 * 100, 0) / 100 AS relative_uplift,
       round_even(((p2 - p1) - 1.96 * se) * 10000, 0) / 10000 AS ci_lo,
       round_even(((p2 - p1) + 1.96 * se) * 10000, 0) / 10000 AS ci_hi,
       round_even((vsum / nullif(vcnt, 0))::DOUBLE * 100, 0) / 100 AS avg_order_value,
       (x2 - x1)::BIGINT AS extra_conversions,
       round_even((p2 - p1) * n2 * 100, 0) / 100 AS extra_conversions_adj,
       round_even((x2 - x1) * (vsum / nullif(vcnt, 0))::DOUBLE * 100, 0) / 100 AS revenue_lift
FROM z LEFT JOIN experiments e USING (experiment_id)
"""


def experiment_segment_readout(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment and device: arm totals and the pooled z-test."""
    cols = ex.z_columns()
    df = exposed(spark, base).where(F.col("device").isNotNull())
    return ex.arm_totals(df, ["experiment_id", "device"]).select(
        "experiment_id", "device",
        F.col("n1").cast("long").alias("control_sessions"), F.col("x1").alias("control_conversions"),
        F.col("n2").cast("long").alias("treatment_sessions"), F.col("x2").alias("treatment_conversions"),
        cols["z_stat"].alias("z_stat"), cols["p_value"].alias("p_value"),
    )


EXPERIMENT_SEGMENT_READOUT_SQL = _EXPOSED_SQL.replace(
    "FROM exposed GROUP BY 1\n", "FROM exposed WHERE device IS NOT NULL GROUP BY 1, device\n"
).replace("SELECT experiment_id,\n           count(*) FILTER", "SELECT experiment_id, device,\n           count(*) FILTER") + f"""
SELECT experiment_id, device, n1::BIGINT AS control_sessions, x1::BIGINT AS control_conversions,
       n2::BIGINT AS treatment_sessions, x2::BIGINT AS treatment_conversions,
       round_even(CASE WHEN se > 0 THEN (p2 - p1) / se END * 10000, 0) / 10000 AS z_stat,
       round_even({_tail_sql('CASE WHEN se > 0 THEN (p2 - p1) / se END')} * 1000000, 0) / 1000000 AS p_value
FROM rates
"""


def funnel_by_arm(spark: SparkSession, base: str) -> DataFrame:
    """Funnel reach per experiment arm."""
    stages = ladder(spark, base)
    df = ex.exposed_sessions(read_ab_exposures(spark, base), sessions(spark, base, stages, []))
    reach = fn.funnel_reach(df, stages, ["experiment_id", "ab_group"])
    return reach.select("experiment_id", "ab_group", "stage", "users",
                        fn.pct("users", "group_sessions").alias("overall_conv"))


FUNNEL_BY_ARM_SQL = _EXPOSED_SQL + """,
g AS (SELECT experiment_id, ab_group, count(*) AS n FROM exposed GROUP BY 1, 2)
SELECT g.experiment_id, g.ab_group, f.stage,
       (SELECT count(*) FROM exposed e WHERE e.experiment_id = g.experiment_id AND e.ab_group = g.ab_group
                                          AND e.step_idx >= f.step_idx)::BIGINT AS users,
       round_even((SELECT count(*) FROM exposed e WHERE e.experiment_id = g.experiment_id AND e.ab_group = g.ab_group
                                          AND e.step_idx >= f.step_idx)::DOUBLE / g.n * 10000, 0) / 100 AS overall_conv
FROM g CROSS JOIN funnel_steps f
"""


def assign_arms(spark: SparkSession, base: str) -> DataFrame:
    """A stand-in arm for every current session from a keyed hash, half and half."""
    return ex.assign_arms(sessions(spark, base, columns=[]).select("session_id"), "session_id", 0.5)


ASSIGN_ARMS_SQL = "WITH " + CURRENT_SESSIONS_SQL + """
SELECT session_id,
       CASE WHEN (('0x' || substr(md5('42:ab:' || CAST(session_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE / 4294967296.0 < 0.5
            THEN 'control' ELSE 'treatment' END AS ab_group
FROM cur
"""


def sample_fraction(spark: SparkSession, base: str, stage: str = "product_detail",
                    reason: str = "forced_login", fraction: float = 0.22) -> DataFrame:
    """Exactly ``rint(fraction * m)`` of the ``m`` current sessions lost at ``stage`` for
    ``reason``, chosen by keyed hash without replacement."""
    cur = sessions(spark, base, columns=["exit_reason"])
    match = cur.where((F.col("exited_at") == F.lit(stage)) & (F.col("exit_reason") == F.lit(reason)))
    return keyed_sample_exact(match.select("session_id"), "session_id", "sample", fraction)


SAMPLE_FRACTION_SQL = "WITH " + CURRENT_SESSIONS_SQL + """,
m AS (
    SELECT session_id,
           (('0x' || substr(md5('42:sample:' || CAST(session_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE / 4294967296.0 AS u
    FROM cur WHERE exited_at = 'product_detail' AND exit_reason = 'forced_login'
),
r AS (SELECT session_id, row_number() OVER (ORDER BY u, session_id) AS rn, count(*) OVER () AS n FROM m)
SELECT session_id FROM r WHERE rn <= round_even(0.22 * n, 0)
"""


def _whatif(spark: SparkSession, base: str, experiment_id: int = WHATIF_EXPERIMENT):
    stages = ladder(spark, base)
    params = experiment_params(spark, base)[experiment_id]
    cols = ["exit_reason", "converted", "order_value", "cart_value"]
    cur = ex.assign_arms(sessions(spark, base, stages, cols), "session_id", params["control_share"])
    out = ex.recover_targets(
        cur, params["target_stage"], params["target_reason"], params["expected_recovery"], stages.last_stage
    )
    return out, params


def recovery_whatif(spark: SparkSession, base: str) -> DataFrame:
    """Recover a planned share of the targeted treatment losses and rewrite their outcome."""
    out, _ = _whatif(spark, base)
    return out.select("session_id", "ab_group", "exited_at", "exit_reason", "converted", "order_value", "recovered")


_WHATIF_SQL = "WITH " + CURRENT_SESSIONS_SQL + """,
p AS (SELECT * FROM experiments WHERE experiment_id = 101),
a AS (
    SELECT c.*, CASE WHEN (('0x' || substr(md5('42:ab:' || CAST(session_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE
                          / 4294967296.0 < (SELECT control_share FROM p) THEN 'control' ELSE 'treatment' END AS ab_group,
           (('0x' || substr(md5('42:sample:' || CAST(session_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE / 4294967296.0 AS us
    FROM cur c
),
t AS (
    SELECT session_id, row_number() OVER (ORDER BY us, session_id) AS rn, count(*) OVER () AS m FROM a
    WHERE ab_group = 'treatment' AND exited_at = (SELECT target_stage FROM p) AND exit_reason = (SELECT target_reason FROM p)
),
rec AS (SELECT session_id FROM t WHERE rn <= round_even((SELECT expected_recovery FROM p) * m, 0)),
w AS (
    SELECT a.session_id, a.ab_group,
           CASE WHEN r.session_id IS NOT NULL THEN 'order_confirmed' ELSE a.exited_at END AS exited_at,
           CASE WHEN r.session_id IS NOT NULL THEN NULL ELSE a.exit_reason END AS exit_reason,
           CASE WHEN r.session_id IS NOT NULL THEN 1 ELSE a.converted END AS converted,
           CASE WHEN r.session_id IS NOT NULL THEN a.cart_value ELSE a.order_value END AS order_value,
           r.session_id IS NOT NULL AS recovered
    FROM a LEFT JOIN rec r USING (session_id)
)"""

RECOVERY_WHATIF_SQL = _WHATIF_SQL + """
SELECT session_id, ab_group, exited_at, exit_reason, converted, order_value, recovered FROM w
"""


def ab_simulation_readout(spark: SparkSession, base: str) -> DataFrame:
    """Hash-assigned what-if experiment: recovered sessions, arm totals and the z-test."""
    out, params = _whatif(spark, base)
    cols = ex.z_columns(F.lit(params["alpha"]))
    totals = out.agg(
        F.count_if("recovered").alias("recovered"),
        *[F.count_if(F.col("ab_group") == F.lit(ex.CONTROL)).alias("n1"),
          F.coalesce(F.sum(F.when(F.col("ab_group") == F.lit(ex.CONTROL), F.col("converted"))), F.lit(0)).cast("long").alias("x1"),
          F.count_if(F.col("ab_group") == F.lit(ex.TREATMENT)).alias("n2"),
          F.coalesce(F.sum(F.when(F.col("ab_group") == F.lit(ex.TREATMENT), F.col("converted"))), F.lit(0)).cast("long").alias("x2")],
    )
    return totals.select(
        F.col("recovered").cast("long"),
        F.col("n1").cast("long").alias("control_sessions"), F.col("x1").alias("control_conversions"),
        F.col("n2").cast("long").alias("treatment_sessions"), F.col("x2").alias("treatment_conversions"),
        cols["z_stat"].alias("z_stat"), cols["p_value"].alias("p_value"), cols["significant"].alias("significant"),
    )


AB_SIMULATION_READOUT_SQL = _WHATIF_SQL + f""",
s AS (
    SELECT count(*) FILTER (WHERE recovered) AS rec,
           count(*) FILTER (WHERE ab_group = 'control')::DOUBLE AS n1,
           coalesce(sum(converted) FILTER (WHERE ab_group = 'control'), 0)::DOUBLE AS x1,
           count(*) FILTER (WHERE ab_group = 'treatment')::DOUBLE AS n2,
           coalesce(sum(converted) FILTER (WHERE ab_group = 'treatment'), 0)::DOUBLE AS x2
    FROM w
),
r AS (
    SELECT *, x1 / nullif(n1, 0) AS p1, x2 / nullif(n2, 0) AS p2,
           sqrt(((x1 + x2) / nullif(n1 + n2, 0)) * (1 - (x1 + x2) / nullif(n1 + n2, 0))
                * (1 / nullif(n1, 0) + 1 / nullif(n2, 0))) AS se
    FROM s
),
z AS (SELECT *, CASE WHEN se > 0 THEN (p2 - p1) / se END AS zu FROM r)
SELECT rec::BIGINT AS recovered, n1::BIGINT AS control_sessions, x1::BIGINT AS control_conversions,
       n2::BIGINT AS treatment_sessions, x2::BIGINT AS treatment_conversions,
       round_even(zu * 10000, 0) / 10000 AS z_stat,
       round_even({_tail_sql('zu')} * 1000000, 0) / 1000000 AS p_value,
       {_tail_sql('zu')} < (SELECT alpha FROM p) AS significant
FROM z
"""


def experiment_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running arm totals per experiment by day of first exposure: sessions and conversions
    exposed up to and including each day, and the running conversion rate, to follow a test
    as it fills rather than read it once."""
    from pyspark.sql import Window

    daily = (
        exposed(spark, base)
        .groupBy("experiment_id", "ab_group", F.to_date("first_exposed_at").alias("date"))
        .agg(F.count("*").alias("_n"), F.sum("converted").alias("_x"))
    )
    w = Window.partitionBy("experiment_id", "ab_group").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "experiment_id", "ab_group", "date",
        F.sum("_n").over(w).cast("long").alias("sessions"),
        F.sum("_x").over(w).cast("long").alias("conversions"),
    ).withColumn("conv_rate", F.try_divide(F.col("conversions").cast("double"), F.col("sessions").cast("double")))


EXPERIMENT_DAILY_TOTALS_SQL = _EXPOSED_SQL.replace(
    "SELECT experiment_id, session_id, min(arm) AS ab_group FROM arms",
    "SELECT experiment_id, session_id, min(arm) AS ab_group, min(first_at) AS first_at FROM arms",
).replace(
    "SELECT DISTINCT experiment_id, session_id, lower(trim(arm)) AS arm FROM ab_exposures WHERE arm IS NOT NULL",
    "SELECT experiment_id, session_id, lower(trim(arm)) AS arm, min(exposed_at) AS first_at FROM ab_exposures "
    "WHERE arm IS NOT NULL GROUP BY 1, 2, 3",
).replace(
    "exposed AS (SELECT o.experiment_id, o.ab_group, c.* FROM",
    "exposed AS (SELECT o.experiment_id, o.ab_group, o.first_at, c.* FROM",
) + """,
daily AS (SELECT experiment_id, ab_group, first_at::DATE AS date, count(*) AS n, sum(converted) AS x FROM exposed GROUP BY 1, 2, 3)
SELECT experiment_id, ab_group, date,
       sum(n) OVER w::BIGINT AS sessions, sum(x) OVER w::BIGINT AS conversions,
       (sum(x) OVER w)::DOUBLE / (sum(n) OVER w) AS conv_rate
FROM daily
WINDOW w AS (PARTITION BY experiment_id, ab_group ORDER BY date ROWS UNBOUNDED PRECEDING)
"""


def experiment_sequential_readout(spark: SparkSession, base: str) -> DataFrame:
    """The readout as it would have looked each day: per experiment and day of first exposure,
    cumulative arm totals up to that day and the pooled z-test on them (z to 4 decimals, p to 6).
    Repeated looks inflate false positives, so this is for watching a test, not stopping it."""
    from pyspark.sql import Window

    is1 = F.col("ab_group") == F.lit(ex.CONTROL)
    is2 = F.col("ab_group") == F.lit(ex.TREATMENT)
    daily = (
        exposed(spark, base)
        .groupBy("experiment_id", F.to_date("first_exposed_at").alias("date"))
        .agg(
            F.count_if(is1).alias("_n1"), F.sum(F.when(is1, F.col("converted")).otherwise(F.lit(0))).alias("_x1"),
            F.count_if(is2).alias("_n2"), F.sum(F.when(is2, F.col("converted")).otherwise(F.lit(0))).alias("_x2"),
        )
    )
    w = Window.partitionBy("experiment_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select(
        "experiment_id", "date",
        *[F.sum(f"_{c}").over(w).cast("long").alias(c) for c in ("n1", "x1", "n2", "x2")],
    )
    cols = ex.z_columns()
    return cum.select(
        "experiment_id", "date",
        F.col("n1").alias("control_sessions"), F.col("x1").alias("control_conversions"),
        F.col("n2").alias("treatment_sessions"), F.col("x2").alias("treatment_conversions"),
        cols["z_stat"].alias("z_stat"), cols["p_value"].alias("p_value"),
    )


EXPERIMENT_SEQUENTIAL_READOUT_SQL = EXPERIMENT_DAILY_TOTALS_SQL.split(",\ndaily AS (")[0] + f""",
daily AS (
    SELECT experiment_id, first_at::DATE AS date,
           count(*) FILTER (WHERE ab_group = 'control') AS n1, coalesce(sum(converted) FILTER (WHERE ab_group = 'control'), 0) AS x1,
           count(*) FILTER (WHERE ab_group = 'treatment') AS n2, coalesce(sum(converted) FILTER (WHERE ab_group = 'treatment'), 0) AS x2
    FROM exposed GROUP BY 1, 2
),
cum AS (
    SELECT experiment_id, date, sum(n1) OVER w::DOUBLE AS n1, sum(x1) OVER w::DOUBLE AS x1,
           sum(n2) OVER w::DOUBLE AS n2, sum(x2) OVER w::DOUBLE AS x2
    FROM daily WINDOW w AS (PARTITION BY experiment_id ORDER BY date ROWS UNBOUNDED PRECEDING)
),
r AS (
    SELECT *, x1 / nullif(n1, 0) AS p1, x2 / nullif(n2, 0) AS p2,
           sqrt(((x1 + x2) / nullif(n1 + n2, 0)) * (1 - (x1 + x2) / nullif(n1 + n2, 0))
                * (1 / nullif(n1, 0) + 1 / nullif(n2, 0))) AS se
    FROM cum
),
z AS (SELECT *, CASE WHEN se > 0 THEN (p2 - p1) / se END AS zu FROM r)
SELECT experiment_id, date, n1::BIGINT AS control_sessions, x1::BIGINT AS control_conversions,
       n2::BIGINT AS treatment_sessions, x2::BIGINT AS treatment_conversions,
       round_even(zu * 10000, 0) / 10000 AS z_stat,
       round_even({_tail_sql('zu')} * 1000000, 0) / 1000000 AS p_value
FROM z
"""


def experiment_health(spark: SparkSession, base: str) -> DataFrame:
    """Checks of each experiment's exposure log before its readout is trusted: arm split against plan, sessions in both
    arms, exposures without an arm or outside the experiment's dates."""
    experiment_params(spark, base)  # refuses a table too large to be configuration
    return ex.exposure_health(read_ab_exposures(spark, base), read_experiments(spark, base))


EXPERIMENT_HEALTH_SQL = """
WITH a AS (
    SELECT e.experiment_id, session_id, CASE WHEN lower(trim(arm)) IN ('control', 'treatment') THEN lower(trim(arm)) END AS arm,
           exposed_at::DATE NOT BETWEEN start_date AND end_date AS outside
    FROM ab_exposures x JOIN experiments e ON e.experiment_id = x.experiment_id
),
s AS (SELECT experiment_id, session_id, min(arm) AS lo, max(arm) AS hi FROM a WHERE arm IS NOT NULL GROUP BY 1, 2),
n AS (
    SELECT experiment_id, control_share,
           (SELECT count(*) FROM s WHERE s.experiment_id = e.experiment_id AND hi = 'control') AS control_sessions,
           (SELECT count(*) FROM s WHERE s.experiment_id = e.experiment_id AND lo = 'treatment') AS treatment_sessions,
           (SELECT count(*) FROM s WHERE s.experiment_id = e.experiment_id AND lo <> hi) AS crossed_sessions,
           (SELECT count(*) FROM a WHERE a.experiment_id = e.experiment_id AND arm IS NULL) AS unassigned_exposures,
           (SELECT count(*) FROM a WHERE a.experiment_id = e.experiment_id AND outside) AS outside_exposures
    FROM experiments e
),
x AS (SELECT *, control_share * (control_sessions + treatment_sessions) AS e1, (1 - control_share) * (control_sessions + treatment_sessions) AS e2 FROM n),
c AS (SELECT *, (control_sessions - e1) ** 2 / nullif(e1, 0) + (treatment_sessions - e2) ** 2 / nullif(e2, 0) AS chi FROM x)
SELECT experiment_id, control_sessions, treatment_sessions, crossed_sessions, unassigned_exposures, outside_exposures,
       round_even(chi * 10000, 0) / 10000 AS chi2, round_even(""" + _tail_sql("sqrt(chi)") + """ * 1000000, 0) / 1000000 AS p_value
FROM c
"""
