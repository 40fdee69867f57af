"""Which models were trained on which data, kept as a table in the shared folder.

Every application that uses the folder finds the models of earlier ones.  A record names the input folder,
a fingerprint of the model rows and the settings that the model was trained with, so changed data or
settings never pass for an earlier run.  Records are only appended; of equal ones the latest counts.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.config import shared_root
from sparkfunnel.sources.writers import read_if_written

_SCHEMA = "source string, data string, settings string, name string, path string, cv_auc double, test_auc double, saved_at timestamp"


def fingerprint(rows: DataFrame) -> str:
    """Equal for tables with the same rows in any order."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    found = rows.agg(F.count("*").alias("n"), total.alias("h")).first()
    return f"{found['n']}:{found['h'] or 0}"


def _path(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/sparkfunnel/model-registry"
