"""Decoding of raw payment payloads from the live feed.

A payload is one JSON object with the transaction fields, times as ``yyyy-MM-dd HH:mm:ss`` text
(UTC wall-clock) and amounts as JSON numbers. Types are checked strictly: an amount sent as text,
a truncated object or an unparsable date makes the row unloadable instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import jsonfields as J
from ledgerflow.functions.timefields import parse_utc_text

# Payload fields and the types they are read as; times are text parsed separately.
FEED_FIELDS = (
    ("transaction_id", "string"),
    ("account_id", "string"),
    ("counterparty_account_id", "string"),
    ("transaction_type", "string"),
    ("amount", "decimal(18,2)"),
    ("currency", "string"),
    ("channel", "string"),
    ("purpose", "string"),
    ("country_origin", "string"),
    ("country_destination", "string"),
    ("is_cross_border", "boolean"),
    ("is_suspicious", "boolean"),
    ("scenario_type", "string"),
)
TIME_FIELDS = ("transaction_date", "booking_date")


def parse_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed payload fields and ``loadable``: an object with string ids, a numeric amount
    and a well-formed transaction date."""
    v = J.parse_object(payload)
    out = df.withColumn("_v", v)
    cols = [J.get(F.col("_v"), f"$.{name}", t).alias(name) for name, t in FEED_FIELDS]
    for name in TIME_FIELDS:
        cols.append(parse_utc_text(J.get(F.col("_v"), f"$.{name}", "string")).alias(name))
    out = out.select("*", *cols)
    loadable: Column = (
        F.col("_v").isNotNull()
        & J.is_json_string(F.col("_v"), "$.transaction_id")
        & J.is_json_string(F.col("_v"), "$.account_id")
        & J.is_json_number(F.col("_v"), "$.amount")
        & J.is_json_string(F.col("_v"), "$.transaction_date")
        & F.col("transaction_date").isNotNull()
    )
    return out.withColumn("loadable", F.coalesce(loadable, F.lit(False))).drop("_v")
