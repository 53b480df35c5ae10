"""What can be reached from many accounts at once: distances to a watchlist, and where its money may have gone.

Both searches go level by level from all starting points together. Every level is written to the
shared folder under its number, so a lost executor repeats one level only, and the levels
together are the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timefields import MICROS_PER_HOUR
from ledgerflow.session import work_dir


def watchlist_hops(transfers: DataFrame, listed: DataFrame) -> DataFrame:
    """``account_id``, ``sent_hops`` and ``received_hops``: the fewest transfers that lead from the
    account to a listed one, and from a listed one to the account.

    ``transfers`` has ``account_id`` and ``counterparty_account_id``; ``listed`` has ``account_id``.
    Accounts that no path connects with the list are left out.
    """
    spark = transfers.sparkSession
    root = work_dir(spark, "watchlist_hops")
    pairs = transfers.where("account_id <> counterparty_account_id").select(
        F.col("account_id").alias("src"), F.col("counterparty_account_id").alias("dst")
    ).distinct()
    # Money received is followed along the transfers, money sent against them.
    ways = F.explode(F.array(
        F.struct(F.lit("received").alias("way"), F.col("src").alias("at"), F.col("dst").alias("next")),
        F.struct(F.lit("sent").alias("way"), F.col("dst").alias("at"), F.col("src").alias("next")),
    )).alias("step")
    pairs.select(ways).select("step.*").write.parquet(f"{root}/steps")
    steps = spark.read.parquet(f"{root}/steps")

    starts = listed.select("account_id").where("account_id is not null").distinct()
    starts.select(F.explode(F.array(F.lit("sent"), F.lit("received"))).alias("way"), "account_id").write.parquet(f"{root}/levels/hops=0")
    schema, hops = "way string, account_id string, hops int", 0
    while True:
        reached = spark.read.schema(schema).parquet(f"{root}/levels")
        last = spark.read.parquet(f"{root}/levels/hops={hops}")
        if last.isEmpty():
            break
        onward = last.withColumnRenamed("account_id", "at").join(steps, ["way", "at"])
        fresh = onward.select("way", F.col("next").alias("account_id")).distinct().join(reached, ["way", "account_id"], "left_anti")
        hops += 1
        fresh.write.parquet(f"{root}/levels/hops={hops}")
    fewest = [F.min(F.when(F.col("way") == way, F.col("hops"))).alias(f"{way}_hops") for way in ("sent", "received")]
    return reached.groupBy("account_id").agg(*fewest)


def trace_funds(transfers: DataFrame, listed: DataFrame, hours: float = 48) -> DataFrame:
    """Every transfer that may pass on money of a listed account, with ``hops``, its place in the shortest chain.

    A transfer passes money on if its account is listed, or received a traced transfer strictly
    before it and at most ``hours`` earlier. Receipts and payments of an account meet in stretches of
    that length, so that an account with very many transfers is spread over many tasks.
    """
    spark = transfers.sparkSession
    root, reach = work_dir(spark, "trace_funds"), int(hours * MICROS_PER_HOUR)
    columns = ["transaction_id", "account_id", "counterparty_account_id", "amount", "transaction_date"]
    transfers.select(*columns).write.parquet(f"{root}/transfers")
    moved = spark.read.parquet(f"{root}/transfers").withColumn("us", F.unix_micros("transaction_date"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in moved.schema)

    moved.join(listed.select("account_id").distinct(), "account_id", "left_semi").select(*moved.columns).write.parquet(f"{root}/traced/hops=1")
    hops = 1
    stretch = F.floor(F.col("us") / reach)
    # Earlier receipts within reach lie in the same stretch or in the one before.
    frame = Window.partitionBy("account_id", "stretch").orderBy("us").rangeBetween(-reach, -1)
    while True:
        traced = spark.read.schema(f"{schema}, hops int").parquet(f"{root}/traced")
        last = spark.read.schema(schema).parquet(f"{root}/traced/hops={hops}")
        if last.isEmpty():
            return traced.drop("us")
        receipts = last.select(F.col("counterparty_account_id").alias("account_id"), "us").distinct()
        both = F.explode(F.array(stretch, stretch + 1)).alias("stretch")
        paid_in = receipts.select("account_id", "us", both, F.lit(1).alias("paid_in"))
        left = moved.join(receipts.select("account_id").distinct(), "account_id", "left_semi").join(traced, "transaction_id", "left_anti")
        events = left.withColumn("stretch", stretch).unionByName(paid_in, allowMissingColumns=True)
        found = events.withColumn("fed", F.max("paid_in").over(frame)).where("fed = 1 and transaction_id is not null")
        hops += 1
        found.select(*moved.columns).write.parquet(f"{root}/traced/hops={hops}")
