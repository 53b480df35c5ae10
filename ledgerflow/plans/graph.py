"""Graph jobs over the transfer graph of clean payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import graph as G
from ledgerflow.operators.prepare import transfers
from ledgerflow.plans.common import clean_set, clean_where
from ledgerflow.plans.monitoring import CLEAN_SQL
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import read_table

TRANSFERS_SQL = CLEAN_SQL + """
, tr AS (SELECT * FROM clean WHERE counterparty_account_id IS NOT NULL)
"""


def _transfers(spark: SparkSession, root: str) -> DataFrame:
    cols = ["counterparty_account_id", "transaction_date", "is_suspicious"]
    return transfers(clean_set(spark, root, cols))


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_edges(_transfers(spark, root))


def graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """One directed edge per transfer with amount, time and suspicion label."""
    return _edges(spark, root)


GRAPH_EDGES_SQL = TRANSFERS_SQL + """
SELECT account_id AS src, counterparty_account_id AS dst, transaction_id, amount, transaction_date,
       coalesce(is_suspicious, false) AS is_suspicious FROM tr
"""


def weighted_edges(spark: SparkSession, root: str) -> DataFrame:
    """Total amount and number of transfers per ordered pair of accounts."""
    return G.weighted_edges(_edges(spark, root))


WEIGHTED_EDGES_SQL = TRANSFERS_SQL + """
SELECT account_id AS src, counterparty_account_id AS dst, sum(amount) AS total_amount, count(*) AS tx_count
FROM tr GROUP BY 1, 2
"""


def account_universe(spark: SparkSession, root: str) -> DataFrame:
    """The distinct accounts that send or receive transfers."""
    return G.account_universe(_transfers(spark, root))


ACCOUNT_UNIVERSE_SQL = TRANSFERS_SQL + """
SELECT account_id FROM tr UNION SELECT counterparty_account_id FROM tr
"""


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every account in the transfer graph, with name and risk level for accounts that send."""
    return G.graph_vertices(_transfers(spark, root), read_table(spark, root, "accounts"), read_table(spark, root, "customers"))


GRAPH_VERTICES_SQL = TRANSFERS_SQL + """
, v AS (SELECT account_id FROM tr UNION SELECT counterparty_account_id FROM tr),
s AS (SELECT DISTINCT account_id FROM tr),
named AS (SELECT s.account_id, c.customer_name, c.risk_level FROM s JOIN accounts a USING (account_id)
          JOIN customers c ON c.customer_id = a.customer_id)
SELECT v.account_id, named.customer_name, named.risk_level FROM v LEFT JOIN named USING (account_id)
"""


def top_ranked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The ten accounts with the highest amount-weighted PageRank."""
    pairs = f"{work_dir(spark, 'top_ranked_accounts')}/weighted_edges"
    G.weighted_edges(_edges(spark, root)).write.parquet(pairs)
    ranks = G.pagerank(spark, spark.read.parquet(pairs))
    return G.top_by(ranks, "pagerank", "account_id", 10).select("rank", "account_id", "pagerank")


def graph_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the transfer graph (edges, vertices and weighted pairs are written) and rank every account.

    The edges are written once; vertices, weighted pairs and ranks are all derived from that
    written table, so the payments are cleaned and shuffled only once.
    """
    out = work_dir(spark, "graph_analysis_job")
    G.graph_edges(_transfers(spark, root)).write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    G.vertices_from_edges(edges, read_table(spark, root, "accounts"), read_table(spark, root, "customers")).write.parquet(
        f"{out}/vertices"
    )
    G.weighted_edges(edges).write.parquet(f"{out}/weighted_edges")
    ranks = G.pagerank(spark, spark.read.parquet(f"{out}/weighted_edges"))
    ranks.write.parquet(f"{out}/pagerank")
    return spark.read.parquet(f"{out}/pagerank")


def top_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The twenty money loops of three to six transfers above 10,000 with the highest total."""
    return G.find_cycles(spark, _edges(spark, root), 3, 6, 10_000, 20)


def timed_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Money loops of three to six transfers in time order, closed within 48 hours."""
    return G.timed_cycles(spark, _edges(spark, root), 3, 6, 48)


TIMED_CYCLES_SQL = TRANSFERS_SQL + """
, e AS (SELECT transaction_id AS id, account_id AS src, counterparty_account_id AS dst, amount, transaction_date AS ts FROM tr),
p AS (
  WITH RECURSIVE q(origin, cur, start_ts, last_ts, total, ids, srcs, hops) AS (
    SELECT src, dst, ts, ts, CAST(amount AS DECIMAL(28,2)), [id], [src], 1 FROM e
    UNION ALL
    SELECT q.origin, e.dst, q.start_ts, e.ts, CAST(q.total + e.amount AS DECIMAL(28,2)), list_append(q.ids, e.id),
           list_append(q.srcs, e.src), q.hops + 1
    FROM q JOIN e ON e.src = q.cur AND e.ts > q.last_ts AND e.ts <= q.start_ts + INTERVAL 48 HOUR
    WHERE q.hops < 6)
  SELECT * FROM q)
SELECT ids AS transaction_ids, list_append(srcs, srcs[1]) AS accounts, hops::INT AS hops, total AS total_amount,
       start_ts AS start_time, last_ts AS end_time
FROM p WHERE hops >= 3 AND cur = origin
"""


def layering_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of four time-ordered transfers of at least 50,000 through distinct accounts within 24 hours."""
    large = F.col("counterparty_account_id").isNotNull() & (F.col("amount") >= F.lit(50_000))
    edges = G.graph_edges(clean_where(spark, root, large, ["counterparty_account_id", "transaction_date", "is_suspicious"]))
    return G.layering_chains(spark, edges, 4, 24, 50_000)


LAYERING_CHAINS_SQL = TRANSFERS_SQL + """
, e AS (SELECT account_id AS src, counterparty_account_id AS dst, amount, transaction_date AS ts FROM tr
        WHERE amount >= 50000),
p AS (
  WITH RECURSIVE q(origin, cur, start_ts, last_ts, first_amount, seen, hops) AS (
    SELECT src, dst, ts, ts, amount, [src, dst], 1 FROM e WHERE src <> dst
    UNION ALL
    SELECT q.origin, e.dst, q.start_ts, e.ts, q.first_amount, list_append(q.seen, e.dst), q.hops + 1
    FROM q JOIN e ON e.src = q.cur AND e.ts > q.last_ts AND e.ts <= q.start_ts + INTERVAL 24 HOUR
    WHERE q.hops < 4 AND NOT list_contains(q.seen, e.dst))
  SELECT * FROM q)
SELECT origin, cur AS destination, count(*) AS chain_count, CAST(sum(first_amount) AS DECIMAL(28,2)) AS total_amount
FROM p WHERE hops = 4 GROUP BY 1, 2
"""
