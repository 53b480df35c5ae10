"""Time-range frames per key that stay balanced when one key holds a large share of the rows.

A window ``partitionBy(key)`` sends every row of a key to one task. For frames of bounded length
``L`` the rows are instead cut into time buckets of width ``L``; each row is also copied, as a
non-anchor, into the neighbouring bucket that may need it. A frame around an anchor row then lies
inside its own bucket, so the window runs per ``(key, bucket)`` and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_overlap(df: DataFrame, ts: str, width: int, copy_offset: int) -> DataFrame:
    us = F.unix_micros(F.col(ts))
    bucket = F.floor(us / F.lit(width))
    copies = F.array(
        F.struct(bucket.alias("_bucket"), F.lit(True).alias("_anchor")),
        F.struct((bucket + F.lit(copy_offset)).alias("_bucket"), F.lit(False).alias("_anchor")),
    )
    return df.withColumn("_us", us).withColumn("_copy", F.explode(copies)).select("*", "_copy.*").drop("_copy")


def trailing_frame_counts(df: DataFrame, key: str, ts: str, length_micros: int) -> DataFrame:
    """Add ``window_count``: rows of the same key with time in ``[t - L, t]`` (ties at ``t`` included)."""
    spread = _with_overlap(df, ts, length_micros, copy_offset=1)
    w = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(-length_micros, 0)
    return (
        spread.withColumn("window_count", F.count(F.lit(1)).over(w))
        .where(F.col("_anchor"))
        .drop("_bucket", "_anchor", "_us")
    )


def forward_frame(df: DataFrame, key: str, ts: str, length_micros: int, aggs: dict[str, Column]) -> DataFrame:
    """Add one column per entry of ``aggs``, each aggregated over rows of the key in ``[t, t + L]``.

    Ties at ``t`` are inside the frame. ``aggs`` maps output names to aggregate expressions.
    """
    spread = _with_overlap(df, ts, length_micros, copy_offset=-1)
    w = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(0, length_micros)
    out = spread
    for name, expr in aggs.items():
        out = out.withColumn(name, expr.over(w))
    return out.where(F.col("_anchor")).drop("_bucket", "_anchor", "_us")
