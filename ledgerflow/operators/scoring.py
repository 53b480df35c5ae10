"""Fused risk scoring: rule, watchlist and feature scores, alert levels and customer roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import predicates as P
from ledgerflow.functions.timefields import utc_hour

# Alert levels by the unrounded fused score: lower bounds, highest first.
ALERT_LEVELS = ((80, "CRITICAL"), (60, "HIGH"), (40, "MEDIUM"))
# Watchlist scores per list name, and the default weights of the three fused scores.
WATCHLIST_SCORES = (("OFFSHORE", 40), ("HIGH_VOLUME", 20))
FUSION_WEIGHTS = (0.4, 0.3, 0.3)


def rule_score(amount="amount", ts="transaction_date", cross="is_cross_border", dest="country_destination"):
    """Additive rule score per payment, capped at 100."""
    a = F.col(amount)
    parts = [
        F.when(a > 500_000, 40).when(a > 100_000, 20).otherwise(0),
        F.when(P.is_near_threshold(amount), 30).otherwise(0),
        F.when((utc_hour(ts) <= 5) & (a > 100_000), 25).otherwise(0),
        F.when(F.col(cross) == F.lit(True), 20).otherwise(0),
        F.when(P.is_high_risk_destination(dest, P.SCORING_HIGH_RISK_COUNTRIES), 30).otherwise(0),
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.least(total, F.lit(100)).cast("int")


def watchlist_scores(watchlist: DataFrame, scores=WATCHLIST_SCORES) -> DataFrame:
    """One row per listed account with its watchlist score (the highest list it is on)."""
    expr = None
    for name, score in scores:
        cond = F.col("list_name") == F.lit(name)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return watchlist.groupBy("account_id").agg(F.max(expr.otherwise(F.lit(0))).alias("graph_score"))


def feature_score(features: DataFrame) -> DataFrame:
    """Score per featured account from four behavioural thresholds."""
    s = (
        F.when(F.col("cross_border_ratio") > 0.3, 30).otherwise(0)
        + F.when(F.col("night_tx_ratio") > 0.2, 25).otherwise(0)
        + F.when(F.col("avg_daily_tx") > 10, 20).otherwise(0)
        + F.when(F.col("counterparty_count") > 20, 15).otherwise(0)
    )
    return features.select("account_id", s.cast("int").alias("ml_score"))


def alert_level(score) -> F.Column:
    expr = None
    for bound, name in ALERT_LEVELS:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("LOW"))


def hybrid_score(tx: DataFrame, watchlist: DataFrame, features: DataFrame | None, weights=FUSION_WEIGHTS) -> DataFrame:
    """Rule, watchlist and feature scores fused into ``final_score`` and an alert level.

    Both lookups are one row per account. The watchlist is broadcast after a row-count check;
    the feature table is left to adaptive execution, which broadcasts it when its measured size is
    small and otherwise uses a shuffle join that splits skewed accounts.
    """
    scored = tx.select("transaction_id", "account_id", "amount", rule_score().alias("rule_score"))
    scored = scored.join(watchlist_scores(watchlist), "account_id", "left")
    if features is not None:
        scored = scored.join(feature_score(features).withColumn("_f", F.lit(True)), "account_id", "left")
        ml = F.when(F.col("_f").isNull(), F.lit(50)).otherwise(F.col("ml_score"))
    else:
        ml = F.lit(50)
    scored = scored.withColumn("graph_score", F.coalesce("graph_score", F.lit(0)).cast("int")).withColumn(
        "ml_score", ml.cast("int")
    )
    w_rule, w_graph, w_ml = (F.lit(w).cast("decimal(4,2)") for w in weights)
    raw = w_rule * F.col("rule_score") + w_graph * F.col("graph_score") + w_ml * F.col("ml_score")
    return scored.select(
        "transaction_id",
        "account_id",
        "amount",
        "rule_score",
        "graph_score",
        "ml_score",
        F.round(raw, 2).cast("double").alias("final_score"),
        alert_level(raw).alias("alert_level"),
    )


def top_alerts(scored: DataFrame, threshold=60, k=20) -> DataFrame:
    """The ``k`` highest fused scores at or above ``threshold``, ranked 1..k (a distributed top-k)."""
    top = (
        scored.where(F.col("final_score") >= F.lit(threshold))
        .orderBy(F.col("final_score").desc(), F.col("transaction_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("final_score").desc(), F.col("transaction_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "transaction_id",
        "account_id",
        "amount",
        "final_score",
        "alert_level",
    )


def score_distribution(scored: DataFrame, measures=("rule_score", "graph_score", "ml_score"), bins: int = 20) -> DataFrame:
    """Payments per equal-width bin of each integer score, and per alert level, from one pass over the scores.

    The scores are whole numbers from 0 to 100, so the values of a measure and their counts fit in one row.
    """
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value"), F.lit(None).cast("string").alias("level")) for m in measures]
    pairs.append(F.struct(F.lit("alert_level").alias("measure"), F.lit(None).cast("long").alias("value"), F.col("alert_level").alias("level")))
    combined = scored.groupBy(*measures, "alert_level").agg(F.count(F.lit(1)).alias("n"))
    counts = combined.select(F.explode(F.array(*pairs)).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).select("pair.*", "n")
    held = counts.where("value is not null").groupBy("measure").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.collect_list(F.struct("value", "n")).alias("held")
    )
    # Whole numbers keep a score on a bin's edge in the upper bin.
    bucket = f"least({bins - 1}, if(high = low, 0, (x.value - low) * {bins} div (high - low)))"
    count = F.expr(f"aggregate(filter(held, x -> {bucket} = bin), 0L, (sum, x) -> sum + x.n)")
    width = (F.col("high") - F.col("low")) / bins
    binned = held.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))).select(
        "measure", F.col("bin").cast("string").alias("bucket"), (F.col("low") + F.col("bin") * width).alias("lower"),
        (F.col("low") + (F.col("bin") + 1) * width).alias("upper"), count.alias("tx_count"),
    )
    nothing = F.lit(None).cast("double")
    levels = counts.where("measure = 'alert_level'").select("measure", F.col("level").alias("bucket"), nothing.alias("lower"), nothing.alias("upper"), F.col("n").alias("tx_count"))
    return binned.union(levels)


def customer_risk_scores(scored: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer: the highest of each score and the share of payments at MEDIUM or above."""
    owners = accounts.select("account_id", "customer_id").join(customers.select("customer_id"), "customer_id", "left_semi")
    per_account = scored.groupBy("account_id").agg(
        F.max("final_score").alias("final_score"),
        F.max("rule_score").alias("rule_score"),
        F.max("ml_score").alias("ml_score"),
        F.max("graph_score").alias("graph_score"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("alert_level").isin("MEDIUM", "HIGH", "CRITICAL")).alias("_elevated"),
    )
    per_customer = per_account.join(owners, "account_id").groupBy("customer_id").agg(
        F.max("final_score").alias("overall_score"),
        F.max("rule_score").alias("rule_score"),
        F.max("ml_score").alias("ml_score"),
        F.max("graph_score").alias("graph_score"),
        F.sum("_n").alias("_n"),
        F.sum("_elevated").alias("_elevated"),
    )
    share = F.round(F.lit(100).cast("decimal(10,0)") * F.col("_elevated") / F.col("_n"), 2)
    return per_customer.select(
        "customer_id",
        F.col("overall_score").cast("decimal(5,2)").alias("overall_score"),
        F.col("rule_score").cast("decimal(5,2)").alias("rule_score"),
        F.col("ml_score").cast("decimal(5,2)").alias("ml_score"),
        F.col("graph_score").cast("decimal(5,2)").alias("graph_score"),
        share.cast("decimal(5,2)").alias("behavior_score"),
    )
