"""Rounding, safe division and normal-distribution tails as Spark column expressions.

Spark SQL has no ``erf``; the normal tail is computed with two classical expansions through
Spark's higher-order ``aggregate`` over a fixed ``sequence``, so it stays inside the JVM:

* for |z| < 3, the Taylor series of Marsaglia (2004), ``Phi(z) = 1/2 + phi(z) * S(z)`` with
  ``S(z) = z + z^3/3 + z^5/(3*5) + ...``;
* for |z| >= 3, Laplace's continued fraction for the Mills ratio,
  ``Q(z) = phi(z) / (z + 1/(z + 2/(z + 3/(z + ...))))``, which keeps relative accuracy for
  very small tail probabilities.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SERIES_TERMS = 120
_FRACTION_DEPTH = 120
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Scale by 10^digits, round half to even, scale back (the rounding pandas and NumPy use)."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_div(num, den) -> Column:
    """``num / den`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def _upper_tail_series(z: Column) -> Column:
    # S = sum_k z^(2k+1) / (1*3*...*(2k+1)); terms built from the previous one.
    acc = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.struct(z.alias("term"), z.alias("total")),
        lambda a, k: F.struct(
            (a["term"] * z * z / (F.lit(2.0) * k + F.lit(1.0))).alias("term"),
            (a["total"] + a["term"] * z * z / (F.lit(2.0) * k + F.lit(1.0))).alias("total"),
        ),
    )["total"]
    phi = F.exp(-z * z / F.lit(2.0)) * F.lit(_INV_SQRT_2PI)
    return F.greatest(F.lit(0.0), F.lit(0.5) - phi * acc)


def _upper_tail_fraction(z: Column) -> Column:
    # t = z + 1/(z + 2/(z + ... + N/z)), evaluated from the innermost level outwards.
    t = F.aggregate(
        F.sequence(F.lit(_FRACTION_DEPTH), F.lit(1), F.lit(-1)),
        z,
        lambda acc, k: z + k.cast("double") / acc,
    )
    phi = F.exp(-z * z / F.lit(2.0)) * F.lit(_INV_SQRT_2PI)
    return phi / t


def normal_upper_tail(z) -> Column:
    """P(Z > z) for a standard normal Z, for z >= 0 (NULL stays NULL)."""
    z = _col(z).cast("double")
    return F.when(z.isNull(), F.lit(None).cast("double")).when(
        z < F.lit(3.0), _upper_tail_series(z)
    ).otherwise(_upper_tail_fraction(z))


def normal_two_sided_tail(z) -> Column:
    """P(|Z| > |z|): the two-sided p-value of a z statistic."""
    return F.lit(2.0) * normal_upper_tail(F.abs(_col(z).cast("double")))


def chi2_1df_upper_tail(x) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom at ``x``."""
    return normal_two_sided_tail(F.sqrt(_col(x).cast("double")))
