"""Investigation jobs: networks of alerted accounts, distance to the watchlist, and where listed money went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import predicates as P
from ledgerflow.functions.timefields import utc_hour
from ledgerflow.operators import reach
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.prepare import transfers, valid_transactions
from ledgerflow.plans.common import clean_set, clean_where
from ledgerflow.plans.monitoring import HIGH_RISK_SQL, UTC_HOUR_SQL, WHOLE_CLEAN_SQL
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import read_table


def _offshore(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist").where(F.col("list_name") == "OFFSHORE")


def alert_networks_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerted transfers merged into networks of connected accounts, so that each is reviewed once.

    The network of every account is written beside the result, as ``accounts``.
    """
    alerted = (
        (F.col("amount") > P.LARGE_AMOUNT)
        | P.is_near_threshold("amount")
        | ((utc_hour("transaction_date") <= P.NIGHT_LAST_HOUR) & (F.col("amount") > P.NIGHT_AMOUNT))
        | P.is_high_risk_destination("country_destination")
    )
    out = work_dir(spark, "alert_networks_job")
    transfers(clean_where(spark, root, alerted & F.col("counterparty_account_id").isNotNull())).write.parquet(f"{out}/transfers")
    moved = spark.read.parquet(f"{out}/transfers")
    ends = moved.select(F.col("account_id").alias("a"), F.col("counterparty_account_id").alias("b"))
    linked = connected_components(ends).select(F.col("id").alias("account_id"), F.col("component").alias("network_id"))
    # An account that only pays itself has no link and is a network of its own.
    alone = ends.where("a = b").select(F.col("a").alias("account_id")).distinct().join(linked, "account_id", "left_anti")
    linked.union(alone.select("account_id", "account_id")).write.parquet(f"{out}/accounts")
    accounts = spark.read.parquet(f"{out}/accounts")
    sizes = accounts.groupBy("network_id").agg(F.count(F.lit(1)).alias("account_count"))
    # Sums by account first, so that one large network is not one large group.
    sent = moved.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"),
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"),
    )
    networks = sent.join(accounts, "account_id").groupBy("network_id").agg(
        F.sum("n").alias("transfer_count"), F.sum("total").cast("decimal(28,2)").alias("total_amount"),
        F.min("first").alias("first_transfer"), F.max("last").alias("last_transfer"),
    )
    return sizes.join(networks, "network_id")


ALERT_NETWORKS_SQL = WHOLE_CLEAN_SQL.replace("WITH clean", "WITH RECURSIVE clean", 1) + f"""
, tr AS (
  SELECT * FROM clean WHERE counterparty_account_id IS NOT NULL
   AND (amount > 500000 OR amount >= 45000 AND amount < 50000 OR {UTC_HOUR_SQL} <= 5 AND amount > 100000
        OR country_destination IN {HIGH_RISK_SQL})),
pairs AS (SELECT account_id AS a, counterparty_account_id AS b FROM tr UNION SELECT counterparty_account_id, account_id FROM tr),
linked(a, b) AS (SELECT a, a FROM pairs UNION SELECT linked.a, pairs.b FROM linked JOIN pairs ON pairs.a = linked.b),
net AS (SELECT a, min(b) AS network_id FROM linked GROUP BY a)
SELECT network_id, any_value(n) AS account_count, count(*) AS transfer_count, sum(amount) AS total_amount,
       min(transaction_date) AS first_transfer, max(transaction_date) AS last_transfer
FROM tr JOIN net ON net.a = tr.account_id JOIN (SELECT network_id, count(*) AS n FROM net GROUP BY 1) USING (network_id)
GROUP BY network_id
"""


def watchlist_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """How few transfers separate each account from an offshore-listed one, for money sent and received."""
    links = transfers(valid_transactions(read_table(spark, root, "transactions")))
    return reach.watchlist_hops(links, _offshore(spark, root))


WATCHLIST_EXPOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT account_id AS s, counterparty_account_id AS d FROM transactions
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND counterparty_account_id IS NOT NULL AND amount > 0),
listed AS (SELECT DISTINCT account_id FROM watchlist WHERE list_name = 'OFFSHORE'),
sent(a, h) AS (SELECT account_id, 0 FROM listed UNION SELECT e.s, h + 1 FROM sent JOIN e ON e.d = sent.a WHERE h < 12),
received(a, h) AS (SELECT account_id, 0 FROM listed UNION SELECT e.d, h + 1 FROM received JOIN e ON e.s = received.a WHERE h < 12)
SELECT account_id, sent_hops, received_hops
FROM (SELECT a AS account_id, min(h) AS sent_hops FROM sent GROUP BY a)
FULL JOIN (SELECT a AS account_id, min(h) AS received_hops FROM received GROUP BY a) USING (account_id)
"""


def fund_tracing_job(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer that may pass on funds of an offshore-listed account, hop by hop within 48 hours."""
    return reach.trace_funds(transfers(clean_set(spark, root)), _offshore(spark, root), 48)
