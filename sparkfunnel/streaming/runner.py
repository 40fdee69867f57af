"""Running a streaming aggregation to a replay-safe table.

Every micro-batch of an ``update`` (or ``complete``) mode aggregation is appended to a
Parquet table together with its batch id.  The checkpoint folder holds the source offsets
and the aggregation state, so a stopped query resumes where it left off; a batch replayed
after a failure appends the same rows under the same batch id again, which the readers
below ignore by keeping, per key, the rows of the latest batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfunnel.sources.writers import read_if_written

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed incrementally) unless a
    state store was chosen explicitly; the default keeps all state on the JVM heap."""
    current = spark.conf.get(_PROVIDER_KEY, _DEFAULT_PROVIDER)
    if current == _DEFAULT_PROVIDER:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB)


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path`` (a folder or a glob pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def table_stream_path(base: str, name: str) -> str:
    """Glob for the table ``name`` below ``base``: matches a single file or a folder."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def run_to_table(df: DataFrame, mode: str, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Run ``df`` over everything available now, appending each micro-batch (with its
    ``batch_id``) to ``sink``; returns once the available input is processed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The rows that a stream has written; none if it has not written yet."""
    return read_if_written(spark, sink, schema)


def latest_per_key(rows: DataFrame, keys) -> DataFrame:
    """Rows of the latest batch for each key (replayed copies collapse to one)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == F.lit(1)).drop("_rn", "batch_id")


def last_snapshot(rows: DataFrame, keys) -> DataFrame:
    """Rows of the last complete-mode batch (replayed copies collapse to one)."""
    last = rows.agg(F.max("batch_id").alias("_last"))
    return rows.join(F.broadcast(last), rows["batch_id"] == last["_last"]).drop("_last", "batch_id").dropDuplicates(list(keys))
