"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes.  In the first, every node links its larger neighbours to
the smallest node it knows; in the second, every node links itself and its smaller neighbours to the
smallest of them.  The number of edges never grows, and the graph ends as one star per component.
Each step is an aggregate and a join, so a node with very many edges is split like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfunnel.sources.writers import stored


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``node, component`` for every node of the edges (their first two columns, whole numbers); the
    component is its smallest node.  Loops and repeated edges do no harm, rows with a null are ignored."""
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    now = stored(edges.select(a.alias("a"), b.alias("b")).dropna().select(high, low).distinct(), job)
    loops = now.where("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    now, before = now.where("high <> low"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = now.union(now.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        spread = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = spread.groupBy("high").agg(F.min("low").alias("least"))
        joined = spread.join(least, "high")
        now = stored(joined.select("high", "least").union(joined.where("low <> least").select("low", "least"))
                     .toDF("high", "low").distinct(), job)
    stars = now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select("component", "component")).union(loops).groupBy("node").agg(F.min("component").alias("component"))
