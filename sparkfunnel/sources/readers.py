"""Parquet readers for the shop's tables, each with its declared schema.

``base`` is the folder that holds one ``<table>.parquet`` file or folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfunnel.sources import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; the shop's own tables get their declared schema."""
    reader = spark.read
    schema = schemas.SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_site_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "site_events")


def read_session_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "session_log")


def read_shop_orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def read_ab_exposures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ab_exposures")


def read_experiments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "experiments")


def read_funnel_steps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "funnel_steps")


def read_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A session export saved as CSV with a header row, read into the declared session
    schema; an empty field is NULL and a malformed row fails the read."""
    return (
        spark.read.schema(schemas.SESSION_LOG)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
