"""Model-row jobs: feature coding, splits, folds, standardisation, fixed-score metrics and
the explanation sample."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sparkfunnel.config import new_run_dir
from sparkfunnel.functions.text import normalized
from sparkfunnel.ml import features as ft
from sparkfunnel.ml import metrics as mt
from sparkfunnel.ml import models as md
from sparkfunnel.ml import registry, training
from sparkfunnel.ml.attributions import attributions, load_trees
from sparkfunnel.ml.models import score
from sparkfunnel.ml.odds import odds_ratios
from sparkfunnel.ml.oversample import smote
from sparkfunnel.plans.common import CURRENT_SESSIONS_SQL, sessions
from sparkfunnel.sources.writers import read_back, stored, write_table

FIXED_SCORE = "n_pages_viewed"
FIXED_CUT = 3


def rows(spark: SparkSession, base: str) -> DataFrame:
    """Model rows: current sessions with a known load time."""
    return ft.model_rows(sessions(spark, base, columns=ft.FEATURES + [ft.LABEL]))


def coded_rows(spark: SparkSession, base: str) -> DataFrame:
    r = rows(spark, base)
    return ft.apply_codes(r, ft.fit_indexers(r))


def encode_features(spark: SparkSession, base: str) -> DataFrame:
    """Model rows with categories coded alphabetically and the other features as stored."""
    return coded_rows(spark, base)


_ROWS_SQL = "WITH " + CURRENT_SESSIONS_SQL + """,
mr AS (
    SELECT session_id, coalesce(device, 'nan') AS device, load_time_s, hour, is_weekend, is_new_user,
           coalesce(price_range, 'nan') AS price_range, n_pages_viewed, has_coupon, cart_value,
           coalesce(utm_source, 'nan') AS utm_source, converted
    FROM cur WHERE load_time_s IS NOT NULL
),
coded AS (
    SELECT session_id,
           (dense_rank() OVER (ORDER BY device) - 1)::INTEGER AS device_code, load_time_s, hour, is_weekend,
           is_new_user, (dense_rank() OVER (ORDER BY price_range) - 1)::INTEGER AS price_range_code,
           n_pages_viewed, has_coupon, cart_value,
           (dense_rank() OVER (ORDER BY utm_source) - 1)::INTEGER AS utm_source_code, converted
    FROM mr
)"""


def _u_sql(salt: str) -> str:
    return f"(('0x' || substr(md5('42:{salt}:' || CAST(session_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE / 4294967296.0"


ENCODE_FEATURES_SQL = _ROWS_SQL + "\nSELECT * FROM coded\n"


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """80/20 train/test split of the model rows keeping class shares, by keyed hash."""
    return ft.stratified_split(rows(spark, base).select(ft.KEY, ft.LABEL)).select(ft.KEY, ft.LABEL, "split")


STRATIFIED_SPLIT_SQL = _ROWS_SQL + f""",
n AS (SELECT count(*) AS n, ceil(count(*) * 0.2)::BIGINT AS t FROM mr),
c AS (SELECT converted, count(*) AS nc FROM mr GROUP BY 1),
q0 AS (SELECT converted, nc, (t * nc) // n AS base, (t * nc) % n AS rem, t FROM c, n),
q AS (
    SELECT converted, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, converted)
                                       <= t - (SELECT sum(base) FROM q0) THEN 1 ELSE 0 END AS quota
    FROM q0
),
r AS (SELECT session_id, converted, row_number() OVER (PARTITION BY converted ORDER BY {_u_sql('split')}, session_id) AS rn FROM mr)
SELECT session_id, r.converted, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q USING (converted)
"""


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Five cross-validation folds balanced within each class, by keyed hash."""
    return ft.stratified_folds(rows(spark, base).select(ft.KEY, ft.LABEL)).select(ft.KEY, ft.LABEL, "fold")


STRATIFIED_FOLDS_SQL = _ROWS_SQL + f"""
SELECT session_id, converted,
       ((row_number() OVER (PARTITION BY converted ORDER BY {_u_sql('fold')}, session_id) - 1) % 5)::INTEGER AS fold
FROM mr
"""


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Coded features centred and scaled by their population deviation."""
    return ft.standardize(coded_rows(spark, base), ft.CODED)


STANDARDIZE_FEATURES_SQL = _ROWS_SQL + ",\nst AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in ft.CODED
) + " FROM coded)\nSELECT session_id, " + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c.removesuffix('_code')}_z" for c in ft.CODED
) + "\nFROM coded, st\n"


def _fixed_scored(spark: SparkSession, base: str) -> DataFrame:
    return rows(spark, base).select(
        ft.KEY, ft.LABEL, F.col(FIXED_SCORE).alias("score"),
        (F.col(FIXED_SCORE) >= F.lit(FIXED_CUT)).cast("int").alias("prediction"),
    )


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of the page-count score against conversion."""
    return mt.roc_auc(_fixed_scored(spark, base), "score", ft.LABEL)


ROC_AUC_SQL = _ROWS_SQL + """,
pos AS (SELECT n_pages_viewed AS s FROM mr WHERE converted = 1),
neg AS (SELECT n_pages_viewed AS s FROM mr WHERE converted = 0)
SELECT (SELECT count(*) FROM pos)::BIGINT AS positives, (SELECT count(*) FROM neg)::BIGINT AS negatives,
       round_even((SELECT sum(pk * (nl + 0.5 * ne)) FROM (
            SELECT p.k AS pk,
                   (SELECT count(*) FROM neg WHERE neg.s < p.s) AS nl,
                   (SELECT count(*) FROM neg WHERE neg.s = p.s) AS ne
            FROM (SELECT s, count(*) AS k FROM pos GROUP BY 1) p))
           / nullif((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg), 0) * 10000, 0) / 10000 AS auc
"""


def roc_points(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve points of the page-count score, one per distinct score."""
    return mt.roc_points(_fixed_scored(spark, base), "score", ft.LABEL)


ROC_POINTS_SQL = _ROWS_SQL + """,
t AS (SELECT count(*) FILTER (WHERE converted = 1) AS P, count(*) FILTER (WHERE converted = 0) AS N FROM mr),
d AS (SELECT DISTINCT n_pages_viewed AS s FROM mr)
SELECT s::DOUBLE AS threshold,
       (SELECT count(*) FROM mr WHERE converted = 0 AND n_pages_viewed >= s)::DOUBLE / nullif((SELECT N FROM t), 0) AS fpr,
       (SELECT count(*) FROM mr WHERE converted = 1 AND n_pages_viewed >= s)::DOUBLE / nullif((SELECT P FROM t), 0) AS tpr
FROM d
UNION ALL
SELECT NULL, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM t
"""


def class_report(spark: SparkSession, base: str) -> DataFrame:
    """Classification report of the page-count prediction (3 or more pages: converts)."""
    return mt.class_report(_fixed_scored(spark, base), ft.LABEL, "prediction")


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """Actual-by-predicted counts of the page-count prediction."""
    return mt.confusion_counts(_fixed_scored(spark, base), ft.LABEL, "prediction")


CONFUSION_COUNTS_SQL = _ROWS_SQL + """
SELECT a.a::INTEGER AS actual, p.p::INTEGER AS predicted,
       (SELECT count(*) FROM mr WHERE converted = a.a AND (CASE WHEN n_pages_viewed >= 3 THEN 1 ELSE 0 END) = p.p)::BIGINT AS rows
FROM (VALUES (0), (1)) a(a), (VALUES (0), (1)) p(p)
"""

CLASS_REPORT_SQL = _ROWS_SQL + """,
cm AS (
    SELECT count(*) FILTER (WHERE converted = 0 AND n_pages_viewed < 3)::DOUBLE AS c00,
           count(*) FILTER (WHERE converted = 0 AND n_pages_viewed >= 3)::DOUBLE AS c01,
           count(*) FILTER (WHERE converted = 1 AND n_pages_viewed < 3)::DOUBLE AS c10,
           count(*) FILTER (WHERE converted = 1 AND n_pages_viewed >= 3)::DOUBLE AS c11
    FROM mr
),
m AS (
    SELECT *, coalesce(c00 / nullif(c00 + c10, 0), 0) AS p0, coalesce(c00 / nullif(c00 + c01, 0), 0) AS r0,
              coalesce(c11 / nullif(c11 + c01, 0), 0) AS p1, coalesce(c11 / nullif(c11 + c10, 0), 0) AS r1,
              c00 + c01 AS s0, c10 + c11 AS s1
    FROM cm
),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT '0' AS label, round_even(p0 * 1000, 0) / 1000 AS precision, round_even(r0 * 1000, 0) / 1000 AS recall,
       round_even(f0 * 1000, 0) / 1000 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', round_even(p1 * 1000, 0) / 1000, round_even(r1 * 1000, 0) / 1000, round_even(f1 * 1000, 0) / 1000, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, round_even((c00 + c11) / nullif(s0 + s1, 0) * 1000, 0) / 1000, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'macro avg', round_even((p0 + p1) / 2 * 1000, 0) / 1000, round_even((r0 + r1) / 2 * 1000, 0) / 1000,
                 round_even((f0 + f1) / 2 * 1000, 0) / 1000, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', round_even((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0) * 1000, 0) / 1000,
                 round_even((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0) * 1000, 0) / 1000,
                 round_even((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0) * 1000, 0) / 1000, (s0 + s1)::BIGINT FROM f
"""


def sample_rows(spark: SparkSession, base: str, n: int = 500) -> DataFrame:
    """The fixed sample of model rows to explain, by keyed hash over the whole table."""
    return ft.sample_rows(rows(spark, base).select(ft.KEY), n)


SAMPLE_ROWS_SQL = _ROWS_SQL + f"""
SELECT session_id FROM mr ORDER BY {_u_sql('explain')}, session_id LIMIT 500
"""


def oversample_minority(spark: SparkSession, base: str) -> DataFrame:
    """Training rows grown to balanced classes with synthetic minority rows."""
    coded = coded_rows(spark, base)
    split = ft.stratified_split(coded)
    run = new_run_dir(spark, "oversample_minority")
    train_path = run + "/train"
    split.where(F.col("split") == F.lit("train")).drop("split").write.parquet(train_path)
    train = spark.read.parquet(train_path)
    return smote(train, work_dir=run)


def _folder(base: str) -> str:
    return base.rstrip("/")


def _prepared(spark: SparkSession, base: str) -> tuple[str, str]:
    """Fingerprint of the current model rows and the run folder prepared from them."""
    current = stored(rows(spark, base), "model-rows")
    data = registry.fingerprint(current)
    run = registry.find(spark, _folder(base), "rows", data)
    if run is None:
        folder = new_run_dir(spark, "model_training")
        training.prepare(current, folder)
        run = registry.record(spark, _folder(base), data, "rows", folder)
    return data, run["path"]


def trained(spark: SparkSession, base: str, *names: str) -> tuple[dict[str, Row], str]:
    """The records of the named models for the current model rows: ``path`` (with ``pipeline`` and ``classifier`` below it) and
    ``test_auc``; and the run folder that they were trained from.  Those that no application has fitted yet are fitted side by side."""
    data, run = _prepared(spark, base)
    found = {n: registry.find(spark, _folder(base), n, data) for n in names}
    missing = {n: new_run_dir(spark, f"model_{n}") for n, r in found.items() if r is None}
    for n, auc in (training.fit_models(spark, run, missing) if missing else {}).items():
        found[n] = registry.record(spark, _folder(base), data, n, missing[n], test_auc=auc)
    return found, run


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Train logistic, forest and boosted models, cross-validate, test, save the best, and write the
    comparison table.  Models and comparisons that were saved for the same rows are not made again."""
    data, run = _prepared(spark, base)
    found = registry.find(spark, _folder(base), "comparison", data)
    if found is None:
        saved = {n: registry.find(spark, _folder(base), n, data) for n in md.MODEL_NAMES}
        missing = {n: new_run_dir(spark, f"model_{n}") for n, r in saved.items() if r is None}
        cv, test = training.compare(spark, run, missing)
        for n, auc in test.items():
            saved[n] = registry.record(spark, _folder(base), data, n, missing[n], test_auc=auc)
        r4 = training.rounded
        best = max(md.MODEL_NAMES, key=lambda n: -1.0 if saved[n]["test_auc"] is None else r4(saved[n]["test_auc"]))  # the first of equals
        table = [(n, r4(cv[n]), r4(saved[n]["test_auc"]), n == best) for n in md.MODEL_NAMES]
        path = write_table(spark.createDataFrame(table, "model string, cv_auc double, test_auc double, is_best boolean").coalesce(1),
                           new_run_dir(spark, "model_comparison"))
        registry.record(spark, _folder(base), data, "best", saved[best]["path"], cv[best], saved[best]["test_auc"])
        found = registry.record(spark, _folder(base), data, "comparison", path)
    return read_back(spark, found["path"])


def saved_best(spark: SparkSession, base: str) -> PipelineModel:
    """The scoring pipeline of the latest comparison for this folder, whichever application made it and
    whatever has been added to the data since.  Only if there is none, models are trained."""
    found = registry.find(spark, _folder(base), "best")
    if found is None:
        model_comparison(spark, base)
        found = registry.find(spark, _folder(base), "best")
    return PipelineModel.load(found["path"] + "/pipeline")


def _test_scores(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    models, run = trained(spark, base, *names)
    return [score(PipelineModel.load(models[n]["path"] + "/pipeline"), training.held_out(spark, run)).select(ft.KEY, ft.LABEL, "p_convert") for n in names]


def train_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model on standardised, oversampled training rows: test-row probabilities."""
    return _test_scores(spark, base, "logistic")[0]


def train_forest(spark: SparkSession, base: str) -> DataFrame:
    """Random forest on oversampled training rows: test-row probabilities."""
    return _test_scores(spark, base, "forest")[0]


def train_boosted(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees on oversampled training rows: test-row probabilities."""
    return _test_scores(spark, base, "boosted")[0]


def _of_each_model(spark: SparkSession, base: str, measure) -> DataFrame:
    scored = _test_scores(spark, base, *md.MODEL_NAMES)
    tables = [measure(own).select(F.lit(n).alias("model"), "*") for n, own in zip(md.MODEL_NAMES, scored)]
    return reduce(DataFrame.unionByName, tables)


def model_roc_points(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of the three trained models on the test rows, one per distinct probability."""
    return _of_each_model(spark, base, lambda scored: mt.roc_points(scored, "p_convert", ft.LABEL))


def model_class_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support of the three trained models on the test rows, a probability
    above one half counting as a conversion."""
    def report(scored: DataFrame) -> DataFrame:
        return mt.class_report(scored.withColumn("prediction", (F.col("p_convert") > 0.5).cast("int")), ft.LABEL, "prediction")

    return _of_each_model(spark, base, report)


def batch_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Score every model row with the saved best model; writes the scores table."""
    scored = score(saved_best(spark, base), rows(spark, base)).select(ft.KEY, "prediction", "p_convert", "p_dropoff")
    return stored(scored, "batch_scoring")


def saved_model_check(spark: SparkSession, base: str) -> DataFrame:
    """How well the saved best model ranks the held-out sessions of each month, and of all months: number of
    ``sessions`` and ``conversions``, and ``auc`` (null if one outcome is missing).  A falling
    figure says that it is time to train again."""
    months = sessions(spark, base, columns=["month", *ft.FEATURES, ft.LABEL]).select(ft.KEY, "month")
    current = rows(spark, base)
    tests = ft.stratified_split(current).where(F.col("split") == "test").drop("split")
    scored = score(saved_best(spark, base), tests).join(months, ft.KEY)
    each = scored.select(F.explode(F.array("month", F.lit("all"))).alias("month"), "p_convert", ft.LABEL)
    found = mt.roc_auc(each, "p_convert", ft.LABEL, by=("month",))
    return found.select("month", (F.col("positives") + F.col("negatives")).alias("sessions"), F.col("positives").alias("conversions"), "auc")


def _explained_model(spark: SparkSession, base: str) -> tuple[Row, str]:
    """Of the forest and boosted models, the one with the higher rounded test AUC (forest on a tie)."""
    both, _ = trained(spark, base, "forest", "boosted")
    kind = max(both, key=lambda k: -1.0 if both[k]["test_auc"] is None else training.rounded(both[k]["test_auc"]))
    return both[kind], kind


def tree_attributions(spark: SparkSession, base: str, n: int = 500) -> DataFrame:
    """Exact tree Shapley attributions of the best tree model for the explanation sample."""
    found, kind = _explained_model(spark, base)
    trees = load_trees(spark, found["path"] + "/classifier", kind)
    prep = PipelineModel(stages=PipelineModel.load(found["path"] + "/pipeline").stages[:-1])
    sample = ft.sample_rows(rows(spark, base), n)
    vec = prep.transform(sample).select(ft.KEY, vector_to_array("features").alias("_f"))
    coded = vec.select(ft.KEY, *[F.col("_f")[i].alias(name) for i, name in enumerate(ft.FEATURES)])
    return attributions(coded, ft.KEY, ft.FEATURES, trees)


def model_explanation(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute attribution of each feature over the explanation sample, ranked."""
    att = tree_attributions(spark, base)
    means = att.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    w = Window.orderBy(F.desc("mean_abs_attribution"), F.asc("feature"))
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


#: Seconds of loading beyond which a session counts as slow.
SLOW_LOAD = 4
_FLAGS = ["is_new_user", "has_coupon", "is_weekend"]


def dropoff_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How much device, traffic source, price range, slow loading and the session's flags each raise the odds that a
    session ends without an order, the others held equal, to decide what to fix first."""
    level = lambda c: F.coalesce(c, F.lit(ft.MISSING)).alias
    factors = rows(spark, base).select(
        level(normalized("device"))("device"), level(normalized("utm_source"))("utm_source"), level(F.col("price_range"))("price_range"),
        *(level(F.col(c).cast("string"))(c) for c in _FLAGS), (F.col("load_time_s") > SLOW_LOAD).cast("int").cast("string").alias("slow_load"),
        (1 - F.col(ft.LABEL)).alias("dropped"))
    return odds_ratios(factors, [c for c in factors.columns if c != "dropped"], "dropped")
