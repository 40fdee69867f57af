"""Keyed pseudo-random numbers that do not depend on partitioning or row order.

``u(key, salt)`` is the first 8 hex digits of the MD5 of the text ``'<seed>:<salt>:<key>'``
read as an unsigned integer and divided by 2^32.  Unlike ``rand()``, the value of a row is a
pure function of its key, so arm assignment, sampling, splits and folds are reproducible on
any cluster and survive task retries.  Different salts give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def keyed_uniform(key, salt: str, seed: int = DEFAULT_SEED) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long").cast("double") / F.lit(4294967296.0)
