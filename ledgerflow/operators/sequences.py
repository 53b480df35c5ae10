"""Sequence rules over each account's payments in time order, and daily series anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timefields import MICROS_PER_HOUR, utc_date, utc_day_number
from ledgerflow.operators.windowing import forward_frame


def detect_structuring(tx: DataFrame, threshold=50_000, window_hours=24, min_count=3, low_share=0.8) -> DataFrame:
    """Each account's earliest burst of payments just under ``threshold``.

    Candidates have ``low_share * threshold <= amount < threshold``. A candidate at time ``t``
    opens ``[t, t + window]`` (both ends closed, ties included); the window qualifies with at least
    ``min_count`` candidates summing to at least ``threshold``. Frames are computed per account and
    time bucket, and the earliest window per account is an aggregate with partial aggregation.
    """
    length = int(window_hours * MICROS_PER_HOUR)
    cand = tx.where((F.col("amount") >= F.lit(low_share * threshold)) & (F.col("amount") < F.lit(threshold)))
    framed = forward_frame(
        cand.select("account_id", "transaction_id", "transaction_date", "amount"),
        key="account_id",
        ts="transaction_date",
        length_micros=length,
        aggs={
            "tx_count": F.count(F.lit(1)),
            "total_amount": F.sum("amount"),
            "end_time": F.max("transaction_date"),
        },
    )
    qualified = framed.where((F.col("tx_count") >= F.lit(min_count)) & (F.col("total_amount") >= F.lit(threshold)))
    first = qualified.groupBy("account_id").agg(
        F.min_by(
            F.struct("tx_count", "total_amount", "end_time", "transaction_id"),
            F.struct("transaction_date", "transaction_id"),
        ).alias("b"),
        F.min("transaction_date").alias("start_time"),
    )
    return first.select(
        "account_id",
        F.lit("STRUCTURING").alias("rule_name"),
        F.col("b.tx_count").alias("tx_count"),
        F.col("b.total_amount").alias("total_amount"),
        F.least(F.lit(100), F.lit(20) * F.col("b.tx_count")).cast("int").alias("risk_score"),
        "start_time",
        F.col("b.end_time").alias("end_time"),
        F.col("b.transaction_id").alias("first_transaction_id"),
    )


def ratio_half_up(num: str, den: str, places: int):
    """``num / den`` rounded half-up to ``places`` decimals by integer division (positive inputs).

    Dividing decimals first would round the quotient to a fixed scale and could round twice.
    """
    scale = 10**places
    n = f"(CAST({num} AS DECIMAL(38,2)) * 100)"
    d = f"(CAST({den} AS DECIMAL(38,2)) * 100)"
    q = F.expr(f"({2 * scale} * {n} + {d}) div (2 * {d})")
    return q.cast("double") / F.lit(float(scale))


def detect_rapid_flow(tx: DataFrame, window_hours=2, ratio=0.85, min_amount=100_000, tx_type="TRANSFER") -> DataFrame:
    """A large transfer followed, as the account's very next transfer, by a comparable one soon after.

    Rows are ordered by time then id per account. The next row is found per account and UTC day;
    the last row of a day is paired with the first row of the next day through an equi-join, which
    is exact because a gap over a whole day can never qualify (``window_hours < 24``).
    """
    assert window_hours < 24
    t = tx.where(F.col("transaction_type") == F.lit(tx_type)).select(
        "account_id", "transaction_id", "transaction_date", "amount", utc_day_number("transaction_date").alias("_day")
    )
    w = Window.partitionBy("account_id", "_day").orderBy("transaction_date", "transaction_id")
    nxt = (
        t.withColumn("_next_id", F.lead("transaction_id").over(w))
        .withColumn("_next_ts", F.lead("transaction_date").over(w))
        .withColumn("_next_amount", F.lead("amount").over(w))
    )
    firsts = t.groupBy("account_id", "_day").agg(
        F.min_by(F.struct("transaction_id", "transaction_date", "amount"), F.struct("transaction_date", "transaction_id")).alias(
            "f"
        )
    ).select(
        "account_id",
        (F.col("_day") - 1).alias("_day"),
        F.col("f.transaction_id").alias("_f_id"),
        F.col("f.transaction_date").alias("_f_ts"),
        F.col("f.amount").alias("_f_amount"),
    )
    large = F.col("amount") > F.lit(min_amount)
    inside = nxt.where(large & F.col("_next_id").isNotNull())
    edge = (
        nxt.where(large & F.col("_next_id").isNull())
        .join(firsts, ["account_id", "_day"])
        .select(
            "account_id",
            "transaction_id",
            "transaction_date",
            "amount",
            F.col("_f_id").alias("_next_id"),
            F.col("_f_ts").alias("_next_ts"),
            F.col("_f_amount").alias("_next_amount"),
        )
    )
    pairs = inside.select(edge.columns).unionByName(edge)
    pairs = pairs.withColumn("_gap_us", F.unix_micros("_next_ts") - F.unix_micros("transaction_date"))
    gap_us = F.col("_gap_us")
    exact_ratio = F.col("_next_amount") / F.col("amount")
    ratio_cut = F.lit(str(ratio)).cast("decimal(20,10)")
    return (
        pairs.where(gap_us <= F.lit(int(window_hours * MICROS_PER_HOUR)))
        .where(F.col("_next_amount") >= F.col("amount") * ratio_cut)
        .select(
            "account_id",
            F.col("transaction_id").alias("first_transaction_id"),
            F.col("_next_id").alias("second_transaction_id"),
            F.lit("RAPID_FLOW").alias("rule_name"),
            F.col("amount").alias("in_amount"),
            F.col("_next_amount").alias("out_amount"),
            ratio_half_up("_next_amount", "amount", 3).alias("flow_ratio"),
            ratio_half_up("_gap_us", str(MICROS_PER_HOUR), 2).alias("time_gap_hours"),
            F.least(F.lit(100.0), F.lit(100.0) * exact_ratio.cast("double")).alias("risk_score"),
            F.col("transaction_date").alias("first_time"),
        )
    )


def series_anomalies(tx: DataFrame, days=7, z=3.0) -> DataFrame:
    """Account-days whose total is more than ``z`` trailing deviations from the trailing mean.

    Each account's daily series runs from its first to its last active UTC date, with zeros on
    days without payments. Payments are summed per account-day first, so the window runs over at
    most one row per calendar day of an account.
    """
    daily = tx.groupBy("account_id", utc_date("transaction_date").alias("day")).agg(
        F.sum("amount").alias("daily_total")
    )
    spans = daily.groupBy("account_id").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    calendar = spans.select("account_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    series = calendar.join(daily, ["account_id", "day"], "left").withColumn(
        "daily_total", F.coalesce("daily_total", F.lit(0).cast(daily.schema["daily_total"].dataType))
    )
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(-days, -1)
    stats = (
        series.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("trailing_mean", F.avg(F.col("daily_total").cast("double")).over(w))
        .withColumn("trailing_std", F.stddev_samp(F.col("daily_total").cast("double")).over(w))
    )
    return (
        stats.where((F.col("_n") == days) & (F.col("trailing_std") > 0))
        .withColumn(
            "z_score", (F.col("daily_total").cast("double") - F.col("trailing_mean")) / F.col("trailing_std")
        )
        .where(F.abs("z_score") > F.lit(z))
        .select("account_id", "day", "daily_total", "trailing_mean", "trailing_std", "z_score")
    )
