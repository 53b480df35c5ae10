"""Connected components of a graph of any size, by repeated joins on tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is linked with, for each end of an edge (``a``, ``b``).

    Ids are of any type that has an order. Each round links every node's larger neighbours, then its
    smaller ones, to the smallest neighbour, so that components shrink to stars within about
    log(size) rounds. Missing ids and edges from a node to itself are ignored.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")
    edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{root}/0")
    number, before = 0, None
    while True:
        links = spark.read.parquet(f"{root}/{number}")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large.write.parquet(f"{root}/{number}-large")
        large = spark.read.parquet(f"{root}/{number}-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct()
        number += 1
        small.write.parquet(f"{root}/{number}")
