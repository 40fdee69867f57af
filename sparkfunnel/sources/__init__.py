"""Readers with explicit schemas for the shop's tables, and writers for result tables."""

from sparkfunnel.sources.readers import (
    read_ab_exposures,
    read_experiments,
    read_funnel_steps,
    read_session_log,
    read_sessions_csv,
    read_shop_orders,
    read_site_events,
    read_table,
    table_path,
)
from sparkfunnel.sources.writers import read_back, write_table

__all__ = [
    "read_ab_exposures",
    "read_back",
    "read_experiments",
    "read_funnel_steps",
    "read_session_log",
    "read_sessions_csv",
    "read_shop_orders",
    "read_site_events",
    "read_table",
    "table_path",
    "write_table",
]
