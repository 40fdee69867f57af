"""Logistic regression on categories, with the uncertainty of every effect.

Rows with the same levels of all factors count alike, so they are first added up to cells.  What is left
grows with the combinations of levels, not with the rows.  Newton's method then needs one small Spark
job per step: tasks add up the slope and the curvature of the loss over their cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfunnel.config import collect_bounded
from sparkfunnel.sources.writers import stored

#: Levels of all factors together; text with more different values is no category.
MAX_LEVELS = 1000
_STEPS = 50
_CLOSE = 1e-8


class Effects(NamedTuple):
    """A fitted regression.  ``weights`` and ``errors`` (standard errors) start with the intercept and go on
    with ``terms``, the levels other than each factor's baseline.  ``errors`` is None if all outcomes
    are equal, as no effect can be told then."""

    rows: dict[tuple[str, str], int]
    baseline: dict[str, str]
    terms: list[tuple[str, str]]
    weights: np.ndarray
    errors: np.ndarray | None

    def probability(self) -> Column:
        """The probability of the outcome for a row with the factors as text columns.  A level that the
        regression has not seen counts as the baseline."""
        total = F.lit(float(self.weights[0]))
        for factor in self.baseline:
            known = [(level, float(w)) for (f, level), w in zip(self.terms, self.weights[1:]) if f == factor]
            if known:
                total = total + F.coalesce(F.create_map(*(F.lit(x) for pair in known for x in pair))[F.col(factor)], F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _sums(cells: DataFrame, places: dict[str, dict[str, int]], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss over all cells, its slope and its curvature at ``weights``."""
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, curve = 0.0, np.zeros(size + 1), np.zeros((size + 1) ** 2)
        padded = np.append(weights, 0.0)  # the last place is that of all baselines
        for batch in batches:
            at = [np.zeros(batch.num_rows, np.int64)]
            at += [np.array([place.get(level, size) for level in batch.column(f).to_pylist()], np.int64) for f, place in places.items()]
            n, hits = (batch.column(c).to_numpy().astype(np.float64) for c in ("n", "hits"))
            score = sum(padded[a] for a in at)
            p = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
            loss += float((n * np.logaddexp(0, score) - hits * score).sum())
            for a in at:
                slope += np.bincount(a, n * p - hits, size + 1)
                for b in at:
                    curve += np.bincount(a * (size + 1) + b, n * p * (1 - p), (size + 1) ** 2)
        values = np.concatenate([[loss], slope[:-1], curve.reshape(size + 1, -1)[:-1, :-1].ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    parts = cells.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = parts.toArrow().sort_by("place").column("value").to_numpy()
    return values[0], values[1:size + 1], values[size + 1:].reshape(size, size)


def fit_effects(rows: DataFrame, factors: list[str], outcome: str, ridge: float = 1.0) -> Effects:
    """Fit ``outcome`` (0 or 1) on the text columns ``factors``, none of them null.

    A factor's baseline is its most frequent level, the alphabetically first of equals.  The weights minimise
    the summed log loss plus ``ridge / 2`` times their squares, intercept exempt.
    """
    cells = stored(rows.groupBy(*factors).agg(F.count("*").alias("n"), F.sum(F.col(outcome).cast("long")).alias("hits")), "effect-cells")
    each = F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in factors))
    levels = cells.select("n", "hits", F.inline(each)).groupBy("factor", "level").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    found = sorted(collect_bounded(levels, MAX_LEVELS), key=lambda r: (factors.index(r["factor"]), -r["n"], r["level"]))
    counts = {(r["factor"], r["level"]): r["n"] for r in found}
    baseline: dict[str, str] = {}
    for factor, level in counts:
        baseline.setdefault(factor, level)
    terms = [(factor, level) for factor, level in counts if baseline[factor] != level]
    total, hits = (sum(r[c] for r in found if r["factor"] == factors[0]) for c in ("n", "hits"))
    weights = np.zeros(1 + len(terms))
    if hits in (0, total):
        weights[0] = np.log((hits + 0.5) / (total - hits + 0.5))
        return Effects(counts, baseline, terms, weights, None)

    places: dict[str, dict[str, int]] = {f: {} for f in factors}
    for k, (factor, level) in enumerate(terms, 1):
        places[factor][level] = k
    penalty = np.append(0.0, np.full(len(terms), ridge))

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = _sums(cells, places, w)
        return loss + (penalty * w * w).sum() / 2, slope + penalty * w, curve + np.diag(penalty)

    weights[0] = np.log(hits / (total - hits))
    loss, slope, curve = at(weights)
    for _ in range(_STEPS):
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < _CLOSE:
            weights = weights - step
            break
        trial = at(weights - step)
        while trial[0] > loss + 1e-9 * abs(loss):  # too far: the loss is convex, so a shorter step lowers it
            step = step / 2
            trial = at(weights - step)
        weights, (loss, slope, curve) = weights - step, trial
    return Effects(counts, baseline, terms, weights, np.sqrt(np.diag(np.linalg.inv(curve))))


def odds_ratios(rows: DataFrame, factors: list[str], outcome: str) -> DataFrame:
    """How much each level of a factor multiplies the odds of ``outcome`` against the factor's baseline, the other
    factors held equal: ``factor, level, baseline, sessions, odds_ratio`` and its 95% interval ``ci_lo, ci_hi``."""
    found = fit_effects(rows, factors, outcome)
    table = []
    for k, (factor, level) in enumerate(found.terms, 1):
        w, e = float(found.weights[k]), None if found.errors is None else float(found.errors[k])
        ratios = (None, None, None) if e is None else tuple(float(np.exp(w + z * e)) for z in (0.0, -1.96, 1.96))
        table.append((factor, level, found.baseline[factor], found.rows[factor, level], *ratios))
    return rows.sparkSession.createDataFrame(
        table, "factor string, level string, baseline string, sessions long, odds_ratio double, ci_lo double, ci_hi double")
