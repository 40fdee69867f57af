"""Exact Shapley attributions for tree ensembles (path-dependent TreeSHAP).

Absent features are handled as in Lundberg, Erion and Lee (2018): at a split on an absent
feature, both branches are followed and weighted by their share of the training rows (the
node covers).  For one leaf with the set U of distinct features on its path (d of them), let
``z_j`` be the product of cover shares along the path at splits on ``j`` and ``o_j(x)`` 1 when
``x`` follows the path at every split on ``j``.  The leaf value ``v`` then adds to feature i

    v * (o_i - z_i) * sum_s  s! (d - 1 - s)! / d!  *  [t^s] prod_{j in U, j != i} (z_j + o_j t)

which is the Shapley value of the leaf's game.  Per tree, all leaves and all rows of a batch
are processed at once as numpy arrays (leaves x path slots x rows): the polynomial product is
built slot by slot and each factor divided out again.

Trees come from the saved MLlib model files (``data/`` holds ``treeID`` and ``nodeData``;
boosted models also ``treesMetadata/`` with tree weights).  The explained output is the
forest's probability of converting (mean of per-tree class shares) or the boosted model's
margin (weighted sum of leaf values).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_trees(spark: SparkSession, path: str, kind: str) -> list:
    """Trees of a saved forest (``kind='forest'``) or boosted (``'boosted'``) classifier as
    plain dicts: per tree, node arrays and the tree's weight in the output."""
    nodes = spark.read.parquet(path + "/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold",
    ).toPandas()
    weights = {}
    if kind == "boosted":
        meta = spark.read.parquet(path + "/treesMetadata").toPandas()
        weights = dict(zip(meta.iloc[:, 0].astype(int), meta.iloc[:, 2].astype(float)))
    trees = []
    for tid, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        n = int(g["id"].max()) + 1
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        feat = np.full(n, -1, dtype=np.int64)
        thr = np.zeros(n)
        cover = np.zeros(n)
        value = np.zeros(n)
        for r in g.itertuples(index=False):
            i = int(r.id)
            stats = np.asarray(r.impurityStats, dtype=float)
            left[i], right[i] = int(r.leftChild), int(r.rightChild)
            if left[i] >= 0:
                feat[i] = int(r.featureIndex)
                thr[i] = float(r.leftCategoriesOrThreshold[0])
            if kind == "forest":
                cover[i] = stats.sum()
                value[i] = stats[1] / stats.sum() if stats.sum() > 0 else 0.0
            else:
                cover[i] = stats[0]
                value[i] = float(r.prediction)
        w = weights.get(int(tid), 1.0)
        trees.append({"left": left, "right": right, "feat": feat, "thr": thr, "cover": cover,
                      "value": value, "weight": w})
    if kind == "forest":
        for t in trees:
            t["weight"] = 1.0 / len(trees)
    return trees


def _leaf_paths(tree: dict):
    """Per leaf: value, and per distinct path feature (feature, lower, upper, zero fraction)."""
    left, right, feat, thr, cover = tree["left"], tree["right"], tree["feat"], tree["thr"], tree["cover"]
    out = []
    stack = [(0, {})]
    while stack:
        node, conds = stack.pop()
        if left[node] < 0:
            out.append((tree["value"][node] * tree["weight"], conds))
            continue
        f = int(feat[node])
        for child, is_left in ((left[node], True), (right[node], False)):
            lo, hi, z = conds.get(f, (-np.inf, np.inf, 1.0))
            if is_left:
                hi = min(hi, thr[node])
            else:
                lo = max(lo, thr[node])
            share = cover[child] / cover[node] if cover[node] > 0 else 0.0
            new = dict(conds)
            new[f] = (lo, hi, z * share)
            stack.append((int(child), new))
    return out


def base_value(trees: list) -> float:
    """Expected output over the training distribution encoded by the covers."""
    total = 0.0
    for t in trees:
        root = t["cover"][0]
        leaves = t["left"] < 0
        total += float((t["value"][leaves] * t["cover"][leaves]).sum() / root) * t["weight"]
    return total


def prepare(trees: list) -> list:
    """Per tree, padded leaf arrays: values (L), features, bounds and zero fractions (L, D),
    slot masks and Shapley weights (L, D)."""
    prepared = []
    for t in trees:
        paths = _leaf_paths(t)
        depth = max(1, max(len(c) for _, c in paths))
        n = len(paths)
        vals = np.zeros(n)
        feats = np.zeros((n, depth), dtype=np.int64)
        lo = np.full((n, depth), -np.inf)
        hi = np.full((n, depth), np.inf)
        z = np.ones((n, depth))
        real = np.zeros((n, depth), dtype=bool)
        wts = np.zeros((n, depth))
        for li, (v, conds) in enumerate(paths):
            vals[li] = v
            d = len(conds)
            for k, (f, (a, b, zz)) in enumerate(sorted(conds.items())):
                feats[li, k], lo[li, k], hi[li, k], z[li, k], real[li, k] = f, a, b, zz, True
            for s in range(d):
                wts[li, s] = math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d)
        prepared.append((vals, feats, lo, hi, z, real, wts))
    return prepared


def shap_values(prepared: list, x: np.ndarray) -> np.ndarray:
    """Attributions (rows x features) for the rows ``x`` (rows x features)."""
    rows, nfeat = x.shape
    phi = np.zeros((rows, nfeat))
    for vals, feats, lo, hi, z, real, wts in prepared:
        n, depth = feats.shape
        xv = x[:, feats.reshape(-1)].T.reshape(n, depth, rows)
        o = ((xv > lo[:, :, None]) & (xv <= hi[:, :, None])).astype(float)
        o = np.where(real[:, :, None], o, 0.0)
        zz = np.where(real, z, 1.0)[:, :, None]
        # P(t) = prod_k (z_k + o_k t), coefficients (n, depth + 1, rows)
        poly = np.zeros((n, depth + 1, rows))
        poly[:, 0, :] = 1.0
        for k in range(depth):
            ok = o[:, k, :]
            shifted = np.zeros_like(poly)
            shifted[:, 1:, :] = poly[:, :-1, :] * ok[:, None, :]
            poly = poly * zz[:, k, :][:, None, :] + shifted
        for k in range(depth):
            ok = o[:, k, :]
            zk = zz[:, k, :]
            # Divide out (z_k + o_k t): top-down when o_k = 1, by z_k when o_k = 0.
            g_one = np.zeros((n, depth, rows))
            carry = np.zeros((n, rows))
            for s in range(depth, 0, -1):
                carry = poly[:, s, :] - (zk * carry if s < depth else 0.0)
                g_one[:, s - 1, :] = carry
            g_zero = poly[:, :depth, :] / zk[:, None, :]
            g = np.where(ok[:, None, :] > 0, g_one, g_zero)
            total = (g * wts[:, :, None]).sum(axis=1)
            contrib = vals[:, None] * (ok - zk) * total
            contrib = np.where(real[:, k][:, None], contrib, 0.0)
            np.add.at(phi.T, feats[:, k], contrib)
    return phi


def predict(trees: list, x: np.ndarray) -> np.ndarray:
    """Model output (forest probability or boosted margin) from the tree arrays."""
    out = np.zeros(len(x))
    for t in trees:
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            inner = t["left"][node] >= 0
            if not inner.any():
                break
            f = t["feat"][node]
            go_left = x[np.arange(len(x)), np.where(inner, f, 0)] <= t["thr"][node]
            node = np.where(inner, np.where(go_left, t["left"][node], t["right"][node]), node)
        out += t["value"][node] * t["weight"]
    return out


def attributions(rows: DataFrame, key: str, feature_cols, trees: list) -> DataFrame:
    """Long table ``(key, feature, attribution, base_value)`` for every row of ``rows``.

    The tree arrays (bounded by the model size) travel with the task closure; the rows are
    processed in Arrow batches by ``mapInPandas``.
    """
    names = list(feature_cols)
    prepared = prepare(trees)
    base = base_value(trees)
    key_type = [f.dataType for f in rows.schema.fields if f.name == key][0]
    schema = T.StructType(
        [T.StructField(key, key_type), T.StructField("feature", T.StringType()),
         T.StructField("attribution", T.DoubleType()), T.StructField("base_value", T.DoubleType())]
    )

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype="float64")
            phi = shap_values(prepared, x)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                "attribution": phi.reshape(-1),
                "base_value": base,
            })

    return rows.select(key, *[F.col(c).cast("double").alias(c) for c in names]).mapInPandas(run, schema)
