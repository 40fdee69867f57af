"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring one) pins column types, so a changed
export fails loudly, and lets Spark prune columns and push filters into the Parquet scan.
Event and export times are wall-clock times without a time zone (``timestamp_ntz``), so no
session time zone can move a row to another day.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, typ, True) for name, typ in fields])


SITE_EVENTS = _schema(
    ("event_id", LongType()),
    ("visitor_id", LongType()),
    ("shopper_id", LongType()),
    ("ts", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("event_type", StringType()),
    ("page_url", StringType()),
    ("device", StringType()),
    ("utm_source", StringType()),
    ("load_ms", IntegerType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

SESSION_LOG = _schema(
    ("session_id", LongType()),
    ("shopper_id", LongType()),
    ("date", DateType()),
    ("month", StringType()),
    ("device", StringType()),
    ("load_time_s", DoubleType()),
    ("hour", IntegerType()),
    ("is_weekend", IntegerType()),
    ("is_new_user", IntegerType()),
    ("price_range", StringType()),
    ("n_pages_viewed", IntegerType()),
    ("has_coupon", IntegerType()),
    ("cart_value", DoubleType()),
    ("utm_source", StringType()),
    ("exited_at", StringType()),
    ("exit_reason", StringType()),
    ("converted", IntegerType()),
    ("order_value", DoubleType()),
    ("exported_at", TimestampNTZType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("shopper_id", LongType()),
    ("session_id", LongType()),
    ("order_ts", TimestampNTZType()),
    ("status", StringType()),
    ("order_total", DoubleType()),
    ("item_count", IntegerType()),
    ("coupon_code", StringType()),
)

AB_EXPOSURES = _schema(
    ("exposure_id", LongType()),
    ("experiment_id", IntegerType()),
    ("session_id", LongType()),
    ("arm", StringType()),
    ("exposed_at", TimestampNTZType()),
)

EXPERIMENTS = _schema(
    ("experiment_id", IntegerType()),
    ("name", StringType()),
    ("description", StringType()),
    ("target_stage", StringType()),
    ("target_reason", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("control_share", DoubleType()),
    ("expected_recovery", DoubleType()),
    ("alpha", DoubleType()),
)

FUNNEL_STEPS = _schema(
    ("step_idx", IntegerType()),
    ("stage", StringType()),
    ("event_types", ArrayType(StringType())),
    ("exit_reasons", ArrayType(StringType())),
)

SCHEMAS = {
    "site_events": SITE_EVENTS,
    "session_log": SESSION_LOG,
    "shop_orders": SHOP_ORDERS,
    "ab_exposures": AB_EXPOSURES,
    "experiments": EXPERIMENTS,
    "funnel_steps": FUNNEL_STEPS,
}
