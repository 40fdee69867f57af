"""Model training, saving, scoring and explanation on the smallest tables."""

import os
import threading

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from conftest import sf_dir
from sparkfunnel.ml import features as ft
from sparkfunnel.plans import model_jobs


@pytest.fixture(scope="module")
def base():
    return sf_dir("sf0.001")


@pytest.fixture(scope="module")
def comparison(spark, base):
    return model_jobs.model_comparison(spark, base).collect()


def test_comparison_picks_exactly_one_best(comparison):
    assert sorted(r.model for r in comparison) == ["boosted", "forest", "logistic"]
    assert sum(r.is_best for r in comparison) == 1
    for r in comparison:
        assert 0.0 <= r.test_auc <= 1.0 and 0.0 <= r.cv_auc <= 1.0
    best = max(comparison, key=lambda r: (r.test_auc, -["logistic", "forest", "boosted"].index(r.model)))
    assert best.is_best


def test_test_scores_are_probabilities(spark, base, comparison):
    for job in (model_jobs.train_logistic, model_jobs.train_forest, model_jobs.train_boosted):
        p = job(spark, base).toPandas()
        assert len(p) > 0 and p.p_convert.between(0, 1).all()
    split = model_jobs.stratified_split(spark, base)
    tests = split.where(F.col("split") == "test").count()
    assert model_jobs.train_forest(spark, base).count() == tests


def test_attributions_add_up_to_model_output(spark, base, comparison):
    found, kind = model_jobs._explained_model(spark, base)
    att = model_jobs.tree_attributions(spark, base).toPandas()
    assert set(att.feature) == set(ft.FEATURES)
    sums = att.groupby("session_id").agg(a=("attribution", "sum"), b=("base_value", "first"))
    sample = ft.sample_rows(model_jobs.rows(spark, base), 500)
    col = "probability" if kind == "forest" else "rawPrediction"
    out = PipelineModel.load(found["path"] + "/pipeline").transform(sample)
    y = out.select("session_id", vector_to_array(col)[1].alias("y")).toPandas().set_index("session_id")["y"]
    joined = sums.join(y)
    assert np.abs(joined.a + joined.b - joined.y).max() < 1e-6
    expl = model_jobs.model_explanation(spark, base).orderBy("rank").collect()
    assert [r.rank for r in expl] == list(range(1, 11))
    assert all(expl[i].mean_abs_attribution >= expl[i + 1].mean_abs_attribution for i in range(9))


def test_oversampling_balances_training_rows(spark, base):
    out = model_jobs.oversample_minority(spark, base).toPandas()
    counts = out.groupby("converted").size()
    assert counts.nunique() == 1
    assert not out[~out.synthetic].session_id.duplicated().any()
    assert os.path.isdir(base)


def test_a_second_application_finds_the_saved_models(spark, base, comparison, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("nothing is to be trained")

    for job in ("prepare", "fit_model", "compare"):
        monkeypatch.setattr(model_jobs.training, job, refuse)  # all that is known of the models lies in the shared folder
    assert model_jobs.model_comparison(spark, base + "/").collect() == comparison
    assert model_jobs.batch_scoring(spark, base).count() == model_jobs.rows(spark, base).count()
    check = {r["month"]: r for r in model_jobs.saved_model_check(spark, base).collect()}
    every = check.pop("all")
    assert every["auc"] == next(r.test_auc for r in comparison if r.is_best)
    assert every["sessions"] == sum(r["sessions"] for r in check.values()) and every["conversions"] == sum(r["conversions"] for r in check.values())
    with pytest.raises(AssertionError, match="nothing is to be trained"):
        monkeypatch.setattr(model_jobs, "rows", lambda *a: ft.model_rows(model_jobs.sessions(*a)).limit(50))
        model_jobs.trained(spark, base, "logistic")  # other rows need another model


def test_points_and_reports_of_trained_models(spark, base, comparison):
    points, report = model_jobs.model_roc_points(spark, base).toPandas(), model_jobs.model_class_report(spark, base).toPandas()
    for r in comparison:
        own = points[points.model == r.model].sort_values("threshold", ascending=False, na_position="first")
        assert own.fpr.is_monotonic_increasing and own.tpr.is_monotonic_increasing and own.iloc[-1].fpr == own.iloc[-1].tpr == 1
        assert abs(np.trapezoid(own.tpr, own.fpr) - r.test_auc) <= 0.5001e-4
        rows = report[report.model == r.model].set_index("label")
        assert len(rows) == 5 and rows.f1["accuracy"] == rows.recall["weighted avg"]
    assert (report.groupby("label").support.nunique() == 1).all()


def test_missing_models_are_fitted_side_by_side(spark, base, monkeypatch):
    together = threading.Barrier(3, timeout=20)

    def fit(*args):
        together.wait()
        return 0.5

    monkeypatch.setattr(model_jobs.training, "fit_model", fit)
    monkeypatch.setattr(model_jobs, "_prepared", lambda *a: ("rows made up for this test", "no folder"))
    found, _ = model_jobs.trained(spark, base, "logistic", "forest", "boosted")
    assert {n: r["test_auc"] for n, r in found.items()} == {"logistic": 0.5, "forest": 0.5, "boosted": 0.5}
