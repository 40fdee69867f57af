"""Conversion analytics on Spark.

Composable DataFrame operators that turn a shop's clickstream, session export, order log and
experiment exposures into funnels and exit-reason breakdowns, A/B readouts, cohort retention,
RFM segments and conversion models.  Everything runs on Spark's DataFrame, SQL, Structured
Streaming and MLlib APIs, so the work stays distributed.
"""

__version__ = "0.1.0"
