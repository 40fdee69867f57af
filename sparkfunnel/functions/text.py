"""Normalisation of free-text category values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(c) -> Column:
    """Trim surrounding spaces and lower-case; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def json_string_member(c, member: str) -> Column:
    """The string member ``member`` of a JSON object held as text, else NULL.

    Text that is not valid JSON, is not an object, lacks the member, or holds a non-string
    value under it gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_parse_json(c)
    field = F.try_variant_get(parsed, f"$.{member}", "variant")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    is_string = F.schema_of_variant(field) == F.lit("STRING")
    return F.when(is_object & is_string, F.try_variant_get(field, "$", "string"))
