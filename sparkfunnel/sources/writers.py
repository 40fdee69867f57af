"""Writing result tables.

A job writes its result as Parquet into a fresh run folder and hands back a DataFrame that
reads the written files.  Reading back cuts the lineage: later steps and retries start from
the stored table instead of recomputing the whole plan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sparkfunnel.config import new_run_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> str:
    """Write ``df`` to a new ``path`` (which must not exist yet); returns the path."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        # keep padded text exactly as stored
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_back(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", True).option("mode", "FAILFAST")
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    return reader.load(path)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was ever written there.  Any other
    fault, such as a damaged file or a folder that has lost its files, is an error."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into a fresh run folder of ``job`` and return the written table, so that later
    steps neither repeat the work nor depend on the executors that did it."""
    spark = df.sparkSession
    return read_back(spark, write_table(df, new_run_dir(spark, job)), df.schema)
