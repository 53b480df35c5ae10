"""Exact medians of many values per group, without bringing a group into one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(df: DataFrame, keys: list[str], value: str, width: float = 1.0) -> DataFrame:
    """``keys`` and the ``median`` of ``value``; null values do not count, and keys may be null.

    Values are first counted in steps of ``width``. Only the steps that hold the middle of a group are
    ranked value by value. The median of an even number of values is the mean of the middle two.
    """
    step = F.floor(F.col(value) / width).alias("_step")
    valued = df.where(F.col(value).isNotNull()).select(*keys, step, F.col(value).alias("_value"))
    along = Window.partitionBy(*keys).orderBy("_step")
    steps = valued.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_n"))
    placed = steps.select(
        *keys, "_step", "_n", F.sum("_n").over(along).alias("_end"), F.sum("_n").over(Window.partitionBy(*keys)).alias("_all")
    )
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = placed.where((F.col("_end") >= low) & (F.col("_end") - F.col("_n") < high)).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_step").alias("_at"), (F.col("_end") - F.col("_n")).alias("_before"),
        low.alias("_low"), high.alias("_high"),
    )
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_step") == F.col("_at"))
    counted = valued.join(middle, same).groupBy(*keys, "_step", "_before", "_low", "_high", "_value").agg(F.count(F.lit(1)).alias("_n"))
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_step").orderBy("_value"))
    ranked = counted.withColumn("_end", end)
    holds = [(F.col("_end") >= F.col(r)) & (F.col("_end") - F.col("_n") < F.col(r)) for r in ("_low", "_high")]
    picked = [F.max(F.when(h, F.col("_value"))) for h in holds]
    return ranked.groupBy(*keys).agg(((picked[0] + picked[1]) / 2).alias("median"))
