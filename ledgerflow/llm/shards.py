"""A random order for a corpus of any size: scatter rows into buckets that fit in memory, then shuffle each bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def shuffle_rows(docs: DataFrame, seed: int = 17, bucket_bytes: int = 16 << 20, text: str = "text") -> DataFrame:
    """All rows as ``row`` (a struct of all columns) with ``place``, their place in a random order, from 0.

    The first pass deals rows to buckets by a seeded hash of their content, so that each bucket holds
    about ``bucket_bytes`` of text. The second puts the rows of a bucket into an array and shuffles it
    (Fisher-Yates, seeded). A bucket's places follow those of the buckets before it.
    Missing values are hashed like others. Rows that are equal in all columns share a bucket.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text)).alias("bytes"), F.count("*").alias("rows")).first()
    # Enough buckets for the memory of a task, and for every task to have several.
    buckets = max(-(-(size["bytes"] or 0) // bucket_bytes), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns]), F.lit(buckets))
    rows = docs.select(bucket.alias("bucket"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    path = work_dir(spark, "bucket_bases")
    # A row for each bucket: the prefix sums are over a short table.
    rows.groupBy("bucket").agg(F.count("*").alias("rows")).select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base")).write.parquet(path)
    filled = rows.repartition("bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    placed = filled.join(spark.read.parquet(path), "bucket").select("base", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))
    return placed.select((F.col("base") + F.col("at")).alias("place"), "row")


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 17, bucket_bytes: int = 16 << 20, text: str = "text") -> DataFrame:
    """Write all rows in random order to ``shards`` Parquet folders ``shard=0`` onwards, whose row counts differ by one at most.

    Returns what was written: the columns of ``docs`` with ``shard`` and ``slot``, the row's place in
    its shard, from 0 without gaps. A column of ``docs`` with one of these names is left out. An empty table makes no shard.
    """
    total = docs.count()
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = shuffle_rows(docs.select(*[F.col(f"`{c}`") for c in own]), seed, bucket_bytes, text)
    # Shard s has the places from ceil(s * total / shards) on, so a bucket goes to one or two shards.
    shard = F.expr(f"int(place * {shards} div {max(total, 1)})")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    rows = placed.withColumn("shard", shard).select(F.col("row.*"), (F.col("place") - first).alias("slot"), "shard")
    rows.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)
