"""First and last touch at or before an event: an as-of join that splits busy entities.

A window over a whole shopper would put one with very many rows into a single task.  Here rows are ordered
only inside time chunks of a shopper; a summary with one row per chunk carries the first and the
last touch of all earlier chunks forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfunnel.operators.events import epoch_micros


def with_touches(events: DataFrame, touches: DataFrame, entity: str, event_time: str, touch_time: str, touch_key: str,
                 value: str, chunk_seconds: int = 86_400) -> DataFrame:
    """``events`` with ``first_touch`` and ``last_touch``: ``value`` of the entity's earliest and latest touch
    up to and including the event's time, null if there is none.  Of touches at one time, that with
    the smaller ``touch_key`` is earlier.  Touches without entity, time or value don't count."""
    chunk = lambda us: F.floor(F.col(us) / (chunk_seconds * 1_000_000)).alias("_chunk")
    both = [entity, "_us", "_key", "_touch", "_row"]
    rows = events.select(F.col(entity), epoch_micros(event_time).alias("_us"), F.lit(None).cast("long").alias("_key"),
                         F.lit(None).cast(touches.schema[value].dataType).alias("_touch"), F.struct(*events.columns).alias("_row"))
    marks = touches.where(F.col(entity).isNotNull() & F.col(touch_time).isNotNull() & F.col(value).isNotNull()).select(
        F.col(entity), epoch_micros(touch_time).alias("_us"), F.col(touch_key).cast("long").alias("_key"), F.col(value).alias("_touch"),
        F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"))
    timeline = rows.select(*both).union(marks.select(*both)).select("*", chunk("_us"))
    order = [F.col("_us"), F.col("_row").isNotNull(), F.col("_key")]  # touches come before events of the same time
    so_far = Window.partitionBy(entity, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("_first", F.first("_touch", True).over(so_far)).withColumn("_last", F.last("_touch", True).over(so_far))
    place = F.struct("_us", "_key")
    chunks = marks.select("*", chunk("_us")).groupBy(entity, "_chunk").agg(F.min_by("_touch", place).alias("_f"), F.max_by("_touch", place).alias("_l"))
    # chunks that hold events only have to look back as well
    chunks = chunks.unionByName(rows.select(entity, chunk("_us")).distinct(), allowMissingColumns=True).groupBy(entity, "_chunk").agg(
        F.max("_f").alias("_f"), F.max("_l").alias("_l"))
    earlier = Window.partitionBy(entity).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(F.col(entity).alias("_entity"), F.col("_chunk").alias("_of"), F.first("_f", True).over(earlier).alias("_earlier_first"),
                           F.last("_l", True).over(earlier).alias("_earlier_last"))
    joined = found.where("_row IS NOT NULL").join(chunks, F.col(entity).eqNullSafe(F.col("_entity")) & F.col("_chunk").eqNullSafe(F.col("_of")), "left")
    return joined.select("_row.*", F.coalesce("_earlier_first", "_first").alias("first_touch"), F.coalesce("_last", "_earlier_last").alias("last_touch"))
