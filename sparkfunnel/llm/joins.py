"""Joins of whole texts with short lists of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that may be sent to every task (8 bytes each); more are joined through a shuffle.
BROADCAST_IDS = 1_000_000


def few_ids(ids: DataFrame) -> DataFrame:
    """Let ``ids`` be broadcast in a join if a count shows that they are few enough.  ``ids`` should
    read a stored table, as it is run for the count."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
