"""People behind browser cookies, joined through shared logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfunnel.operators.components import connected_components
from sparkfunnel.sources.writers import stored


def people(events: DataFrame, visitor: str = "visitor_id", login: str = "shopper_id") -> DataFrame:
    """One row per visitor: ``person_id``, the smallest visitor that any chain of shared logins reaches, and
    ``shoppers``, the number of logins of that person.  Rows with a null on either side link nothing.

    Visitors and logins are the two sides of one graph.  Logins are numbered above all visitors, so the
    smallest node of a component is a visitor.  A login used in very many browsers is a node with
    many edges, which the component search splits like any busy key.
    """
    seen = stored(events.select(F.col(visitor).cast("long").alias("v"), F.col(login).cast("long").alias("s")).where("v IS NOT NULL").distinct(), "visitor-logins")
    shift = seen.agg(F.max("v") - F.min("s") + 1).first()[0] or 0
    nodes = connected_components(seen.where("s IS NOT NULL").select("v", (F.col("s") + shift).alias("s")), "visitor-components")
    nodes = stored(nodes, "visitor-people")
    logins = seen.where("s IS NOT NULL").select((F.col("s") + shift).alias("node")).distinct()
    counts = nodes.join(logins, "node").groupBy("component").agg(F.count("*").alias("shoppers"))
    known = nodes.join(counts, "component").withColumnRenamed("node", "v")
    return seen.select("v").distinct().join(known, "v", "left").select(
        F.col("v").alias(visitor), F.coalesce("component", "v").alias("person_id"), F.coalesce("shoppers", F.lit(0)).cast("long").alias("shoppers"))
