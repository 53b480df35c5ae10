"""Strict JSON field access on semi-structured text.

Payloads are parsed once into a variant; fields are then read with their JSON type checked, so a
number sent as text or a truncated record is recognised instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_object(text) -> Column:
    """Variant of a JSON object; null for malformed text and for JSON that is not an object."""
    v = F.try_parse_json(_c(text))
    return F.when(F.ltrim(_c(text)).startswith("{"), v)


def json_type(v, path: str) -> Column:
    """JSON type name of the value at ``path`` (``STRING``, ``BIGINT``, ``DECIMAL(4,2)``, ``NULL``...)."""
    return F.schema_of_variant(F.try_variant_get(_c(v), path, "variant"))


def is_json_string(v, path: str) -> Column:
    return json_type(v, path) == F.lit("STRING")


def is_json_number(v, path: str) -> Column:
    t = json_type(v, path)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def get(v, path: str, type_: str) -> Column:
    """Value at ``path`` cast to ``type_``; null when absent or not castable."""
    return F.try_variant_get(_c(v), path, type_)
