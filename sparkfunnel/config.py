"""Where jobs write their tables, and small helpers shared by every job.

Written tables go below one shared root folder.  On a cluster that is the folder named by
``spark.checkpoint.dir`` (a shared file system that every executor and the driver can reach);
it must be set there.  In local mode Spark's warehouse folder is used when it is unset.
Each run writes into a fresh sub-folder, so a job never overwrites or removes earlier output.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Safety bound for the small configuration tables (funnel steps, experiments) that are read
# to the driver as parameters.  Anything larger is not configuration and is refused.
MAX_CONFIG_ROWS = 10_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, or the warehouse folder."""
    conf = spark.conf
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = conf.get("spark.sql.warehouse.dir", None)  # one machine, so any folder is shared
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/sparkfunnel/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def collect_bounded(df: DataFrame, max_rows: int = MAX_CONFIG_ROWS) -> list:
    """Collect a small table to the driver, refusing one that is not provably small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of configuration, got more")
    return rows
