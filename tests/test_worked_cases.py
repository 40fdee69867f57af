"""Small hand-built inputs with known answers, including empty, tied and NULL cases."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from sparkfunnel.functions.numeric import normal_two_sided_tail, round_half_even
from sparkfunnel.operators import experiment as ex
from sparkfunnel.operators import funnel as fn
from sparkfunnel.operators.cohort import cohort_counts, cohort_retention, entity_months, month_text
from sparkfunnel.operators.ranking import keyed_sample_exact
from sparkfunnel.operators.sessions import current_sessions
from sparkfunnel.operators.stages import Ladder


def test_funnel_summary_on_tiny_ladder(spark):
    stages = Ladder.from_stages(["a", "b", "c", "d"])
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "session_id long, exited_at string")
    df = df.withColumn("step_idx", stages.stage_index(F.col("exited_at")))
    out = fn.funnel_summary(fn.funnel_reach(df, stages)).orderBy("step_idx").collect()
    assert [r.users for r in out] == [3, 1, 0, 0]
    assert [r.drop_off_pct for r in out] == [0.0, 66.67, 100.0, 0.0]
    assert [r.stage_conv_pct for r in out] == [0.0, 33.33, 0.0, 0.0]
    assert [r.overall_conv for r in out] == [100.0, 33.33, 0.0, 0.0]


def test_unknown_and_null_stages_are_not_current(spark):
    stages = Ladder.from_stages(["landing", "browse"])
    rows = [
        (1, "2024-01-01 10:00:00", " Landing "),
        (2, "2024-01-01 10:00:00", "unknown"),
        (3, "2024-01-01 10:00:00", None),
        (3, "2024-01-01 09:00:00", "browse"),  # earlier export of session 3 does not count
    ]
    log = spark.createDataFrame(rows, "session_id long, exported_at string, exited_at string").withColumn(
        "exported_at", F.to_timestamp_ntz("exported_at")
    ).withColumn("device", F.lit(None).cast("string"))
    cur = current_sessions(log, stages).collect()
    assert [(r.session_id, r.exited_at) for r in cur] == [(1, "landing")]


def test_exit_reasons_all_null_gives_no_rows(spark):
    df = spark.createDataFrame([(1, "checkout", None), (2, "checkout", None)], "session_id long, exited_at string, exit_reason string")
    assert fn.exit_reason_counts(df, "checkout").count() == 0


@pytest.mark.parametrize("m,kept", [(0, 0), (2, 0), (3, 1), (25, 6), (75, 16), (100, 22)])
def test_exact_fraction_rounds_half_to_even(spark, m, kept):
    df = spark.range(m).withColumnRenamed("id", "session_id")
    out = keyed_sample_exact(df, "session_id", "sample", 0.22, buckets=4)
    assert out.count() == kept


def _arms(spark, n1, x1, n2, x2, value=100.0):
    rows = [("control", 1 if i < x1 else 0, value if i < x1 else 0.0) for i in range(n1)]
    rows += [("treatment", 1 if i < x2 else 0, value if i < x2 else 0.0) for i in range(n2)]
    df = spark.createDataFrame(rows, "ab_group string, converted int, order_value double").withColumn("g", F.lit(1))
    return ex.arm_totals(df, ["g"], value_col="order_value")


def test_experiment_statistics_worked_example(spark):
    t = _arms(spark, 1000, 50, 1100, 80)
    cols = {**ex.z_columns(F.lit(0.05)), **ex.chi_square_columns(), **ex.uplift_columns(), **ex.revenue_columns()}
    r = t.select(*[c.alias(k) for k, c in cols.items()]).first()
    assert r.chi2 == 4.2759
    assert r.p_chi == 0.038656
    assert r.z_stat == 2.1585
    assert abs(r.p_value - 0.03089) < 5e-6
    assert r.significant is True
    assert r.relative_uplift == 45.45
    assert (r.ci_lo, r.ci_hi) == (0.0021, 0.0434)
    assert r.extra_conversions == 30
    assert r.extra_conversions_adj == 25.0
    assert r.avg_order_value == 100.0
    assert r.revenue_lift == 3000.0


def test_statistics_without_conversions_are_null(spark):
    t = _arms(spark, 10, 0, 12, 0)
    cols = {**ex.z_columns(F.lit(0.05)), **ex.chi_square_columns()}
    r = t.select(*[c.alias(k) for k, c in cols.items()]).first()
    assert r.z_stat is None and r.p_value is None and r.significant is None
    assert r.chi2 is None and r.p_chi is None


def test_normal_tail_matches_erfc(spark):
    zs = [0.0, 0.1, 0.5, 1.0, 1.96, 2.5, 2.999, 3.0, 3.5, 5.0, 8.0, 10.0, -1.5]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select(normal_two_sided_tail("z").alias("p")).collect()]
    for z, p in zip(zs, got):
        want = math.erfc(abs(z) / math.sqrt(2.0))
        assert abs(p - want) <= 1e-13 + 1e-9 * want, (z, p, want)


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-0.125,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 0.14, 2.5, -0.12]


def test_cohort_retention_worked_example(spark):
    rows = [
        ("a", date(2024, 1, 31), 1), ("a", date(2024, 2, 1), 1),
        ("b", date(2024, 1, 10), 0), ("b", date(2024, 2, 10), 1), ("b", date(2024, 2, 11), 1),
        ("c", date(2024, 2, 5), 0), ("c", date(2024, 3, 5), 1),
    ]
    df = spark.createDataFrame(rows, "shopper string, d date, converted int")
    ret = cohort_retention(cohort_counts(entity_months(df, "shopper", "d")))
    got = {(r.m, r.period_number): r.retention for r in ret.select(month_text("cohort_idx").alias("m"), "period_number", "retention").collect()}
    assert got[("2024-01", 0)] == 100.0
    assert got[("2024-01", 1)] == 200.0
    assert got[("2024-02", 1)] is None


def test_category_codes_are_alphabetical(spark):
    from sparkfunnel.ml import features as ft

    rows = [(i, d, 1.0, 1, 0, 0, "mid", 3, 0, 10.0, None, 0) for i, d in enumerate(["mobile", "tablet", "desktop"])]
    df = spark.createDataFrame(rows, "session_id long, device string, load_time_s double, hour int, is_weekend int, "
                               "is_new_user int, price_range string, n_pages_viewed int, has_coupon int, "
                               "cart_value double, utm_source string, converted int")
    coded = ft.apply_codes(df, ft.fit_indexers(df)).orderBy("session_id").collect()
    assert [r.device_code for r in coded] == [1, 2, 0]
    assert [r.utm_source_code for r in coded] == [0, 0, 0]


def test_json_exit_reason(spark):
    from sparkfunnel.functions.text import json_string_member

    # Made-up property texts for the test, including invalid and non-object JSON.
    texts = ['{"exit_reason": "slow_load"}', '{"exit_reason": 5}', '{}', '[1]', 'not json', None,
             '{"coupon": "X", "exit_reason": "high_price"}', '"exit_reason"']
    df = spark.createDataFrame([(t,) for t in texts], "props string")
    got = [r.r for r in df.select(json_string_member("props", "exit_reason").alias("r")).collect()]
    assert got == ["slow_load", None, None, None, None, None, "high_price", None]
