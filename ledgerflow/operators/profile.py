"""Profiles of payments: per-account statistics, windows, distributions and label counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions import predicates as P
from ledgerflow.functions.timefields import utc_date, utc_hour
from ledgerflow.operators.prepare import with_distinct_counts


def account_stats(clean: DataFrame, countries=P.HIGH_RISK_COUNTRIES) -> DataFrame:
    """Volume, spread, cross-border and night activity, counterparties and active days per account."""
    stats = clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").cast("double").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
        F.count_if(F.col("is_cross_border")).alias("cross_border_count"),
        F.count_if(P.is_night("transaction_date")).alias("night_tx_count"),
        F.count_if(P.is_near_threshold("amount")).alias("structuring_candidates"),
        F.count_if(P.is_high_risk_destination("country_destination", countries)).alias("high_risk_country_count"),
    )
    stats = with_distinct_counts(
        stats, clean, "account_id", {"counterparty_diversity": F.col("counterparty_account_id"), "active_days": utc_date("transaction_date")}
    )
    front = stats.columns[: stats.columns.index("structuring_candidates")]
    return (
        stats.select(*front, "counterparty_diversity", "active_days", "structuring_candidates", "high_risk_country_count")
        .withColumn("cross_border_ratio", F.col("cross_border_count") / F.col("tx_count"))
        .withColumn("night_tx_ratio", F.col("night_tx_count") / F.col("tx_count"))
        .withColumn("avg_daily_tx", F.try_divide(F.col("tx_count"), F.col("active_days")).cast("double"))
    )


def account_windows(clean: DataFrame, size: str = "24 hours", slide: str | None = None) -> DataFrame:
    """Payment count, total and distinct counterparties per account and time window (UTC aligned)."""
    win = F.window("transaction_date", size, slide) if slide else F.window("transaction_date", size)
    return (
        clean.groupBy("account_id", win.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("window_tx_count"),
            F.sum("amount").alias("window_total_amount"),
            F.count_distinct("counterparty_account_id").alias("window_counterparty_count"),
        )
        .select(
            "account_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "window_tx_count",
            "window_total_amount",
            "window_counterparty_count",
        )
    )


@contextmanager
def _value_ranges(df: DataFrame, col: str, ranges: int = 64) -> Iterator[DataFrame]:
    """How often each non-null value of ``col`` occurs (``_n``), in sorted ranges numbered by ``_range``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(ranges, col).withColumn("_range", F.spark_partition_id()).persist()
    try:
        yield ranged
    finally:
        ranged.unpersist()


def _range_quantiles(ranged: DataFrame, col: str, probs) -> list[float | None]:
    per_range = sorted(tuple(r) for r in ranged.groupBy("_range").agg(F.sum("_n")).collect())
    total = sum(n for _, n in per_range)
    if not total:
        return [None for _ in probs]
    starts, acc = {}, 0
    for rng, n in per_range:
        starts[rng] = (acc, acc + n)
        acc += n
    targets = {}
    for p in probs:
        pos = (total - 1) * p
        for rank in {math.floor(pos), math.ceil(pos)}:
            for rng, (lo, hi) in starts.items():
                if lo <= rank < hi:
                    targets[rank] = rng
    keep = sorted(set(targets.values()))
    w = Window.partitionBy("_range").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        ranged.where(F.col("_range").isin(keep))
        .withColumn("_hi", F.sum("_n").over(w))
        .withColumn("_lo", F.col("_hi") - F.col("_n"))
    )
    local = F.lit(False)
    for rank, rng in targets.items():
        r = rank - starts[rng][0]
        local = local | ((F.col("_range") == rng) & (F.col("_lo") <= r) & (F.lit(r) < F.col("_hi")))
    hits = ranked.where(local).select("_range", col, "_lo", "_hi").collect()
    values = {}
    for rank, rng in targets.items():
        r = rank - starts[rng][0]
        for h in hits:
            if h["_range"] == rng and h["_lo"] <= r < h["_hi"]:
                values[rank] = h[col]
    out = []
    for p in probs:
        pos = (total - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = float(values[lo]), float(values[hi])
        out.append(a + (b - a) * (pos - lo))
    return out


def exact_quantiles(df: DataFrame, col: str, probs, ranges: int = 64) -> list[float | None]:
    """Exact linearly interpolated quantiles (position ``(n - 1) * p``), computed without one big task.

    Values are counted per distinct value and range-partitioned into ``ranges`` sorted ranges.
    Only the per-range counts (``ranges`` scalars) reach the driver, which finds the ranges that
    hold the wanted ranks; only those ranges are ranked, each within its own task.
    """
    with _value_ranges(df, col, ranges) as ranged:
        return _range_quantiles(ranged, col, probs)


def describe_amounts(spark: SparkSession, clean: DataFrame, col: str = "amount") -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles of one column.

    All figures come from the counts per distinct value, so ``clean`` is computed once. Without a
    value ``n`` is 0 and the rest is null; the deviation of a single value is null.
    """
    value = F.col(col).cast("double")
    with _value_ranges(clean.select(col), col) as ranged:
        n, mean, low, high = ranged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)), F.sum(value * F.col("_n")) / F.sum("_n"), F.min(col), F.max(col)
        ).first()
        squares = ranged.agg(F.sum((value - F.lit(mean)) ** 2 * F.col("_n"))).first()[0] if n > 1 else None
        quartiles = _range_quantiles(ranged, col, [0.25, 0.5, 0.75])
    std = math.sqrt(squares / (n - 1)) if squares is not None else None
    kind = clean.schema[col].dataType.simpleString()
    return spark.createDataFrame(
        [(n, mean, std, low, *quartiles, high)],
        f"n bigint, mean double, std double, min {kind}, p25 double, p50 double, p75 double, max {kind}",
    )


def describe_columns(spark: SparkSession, df: DataFrame, cols) -> DataFrame:
    """``describe_amounts`` for several numeric columns, one row per column (``column`` first)."""
    out = None
    for c in cols:
        one = describe_amounts(spark, df.select(F.col(c).cast("double").alias(c)), c).select(
            F.lit(c).alias("column"), "*"
        )
        out = one if out is None else out.unionByName(one)
    return out


def alert_summary(alerts: DataFrame, rule_col: str = "rule_name", names=None) -> DataFrame:
    """Alerts and distinct accounts per rule; with ``names`` every listed rule has a row (zeros)."""
    counts = alerts.groupBy(rule_col).agg(
        F.count(F.lit(1)).alias("alert_count"), F.count_distinct("account_id").alias("account_count")
    )
    if names is None:
        return counts
    spark = alerts.sparkSession
    listed = spark.createDataFrame([(n,) for n in names], f"{rule_col} string")
    return listed.join(counts, rule_col, "left").select(
        rule_col,
        F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"),
        F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
    )


def pipeline_counts(raw: DataFrame, clean: DataFrame, enriched: DataFrame, alerts: DataFrame) -> DataFrame:
    """Rows read, cleaned and enriched, and alerts raised, as one row (four counting passes)."""
    spark = raw.sparkSession
    row = (raw.count(), clean.count(), enriched.count(), alerts.count())
    return spark.createDataFrame([row], "rows_read long, rows_cleaned long, rows_enriched long, alerts long")


def histogram(spark: SparkSession, df: DataFrame, col: str = "amount", bins: int = 50, where=None) -> DataFrame:
    """Equal-width histogram from min to max; the last bin also holds the maximum; every bin present.

    Values are counted once and put into bins from those counts. Bin numbers of decimals are exact, so a
    value on a bin edge always lands in the upper bin. Only the extremes and the bins reach the driver.
    """
    with _value_ranges(df.where(where) if where is not None else df, col) as ranged:
        lo, hi = ranged.agg(F.min(col), F.max(col)).first()
        if lo is None or lo == hi:
            place = F.lit(0)
        elif isinstance(df.schema[col].dataType, DecimalType):
            place = F.call_function("div", (F.col(col) - F.lit(lo)) * F.lit(bins), F.lit(hi - lo))
        else:
            place = F.floor((F.col(col).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo)) * bins)
        found = dict(ranged.groupBy(F.least(place, F.lit(bins - 1)).cast("int")).agg(F.sum("_n")).collect())
    start, width = float(lo or 0), (float(hi or 0) - float(lo or 0)) / bins
    rows = [(i, start + i * width, start + (i + 1) * width, found.get(i, 0)) for i in range(bins)]
    return spark.createDataFrame(rows, "bin int, lower double, upper double, count bigint")


def time_profile(clean: DataFrame, by: str = "hour") -> DataFrame:
    """Payments and their total per UTC hour of day (or per weekday name with ``by="weekday"``)."""
    key = utc_hour("transaction_date").alias("hour") if by == "hour" else F.date_format(
        utc_date("transaction_date"), "EEEE"
    ).alias("weekday")
    return clean.groupBy(key).agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Count and percentage share of every non-null value of ``col``.

    The total is a scalar subquery over the same counts; Spark shuffles ``df`` once for both.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("tx_count"))
    total = counts.agg(F.sum("tx_count").cast("double")).scalar()
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("tx_count") / total)


def threshold_bunching(clean: DataFrame, near=(45_000, 50_000), below=(40_000, 45_000), factor=1.5) -> DataFrame:
    """Counts just below the reporting line and in the band under it, in one pass."""
    agg = clean.agg(
        F.count_if(P.is_near_threshold("amount", *near)).alias("near_count"),
        F.count_if(P.is_near_threshold("amount", *below)).alias("below_count"),
    )
    return agg.select(
        "near_count",
        "below_count",
        (F.col("near_count") / F.greatest(F.col("below_count"), F.lit(1))).cast("double").alias("ratio"),
        (F.col("near_count") > F.lit(factor) * F.col("below_count")).alias("is_bunching"),
    )


def label_summary(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """TOTAL, NORMAL, SUSPICIOUS and per-scenario counts from one scan."""
    labels = F.array_compact(
        F.array(
            F.lit("TOTAL"),
            F.when(F.col("is_suspicious") == F.lit(False), F.lit("NORMAL")),
            F.when(F.col("is_suspicious") == F.lit(True), F.lit("SUSPICIOUS")),
            F.col("scenario_type"),
        )
    )
    counted = clean.select(F.explode(labels).alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("tx_count"))
    total_row = spark.createDataFrame([("TOTAL", 0)], "label string, tx_count bigint")
    return counted.unionByName(total_row).groupBy("label").agg(F.sum("tx_count").cast("long").alias("tx_count"))


def approx_counterparty_counts(clean: DataFrame, log_size: int = 13) -> DataFrame:
    """Distinct counterparties per account from one mergeable sketch of at most ``2 ** log_size`` bytes.

    A sketch keeps the hashes themselves while they are few, so small counts are exact; the relative
    standard error of large ones is about 1 %. An account without a counterparty has 0.
    """
    sketch = F.hll_sketch_agg("counterparty_account_id", log_size)
    return clean.groupBy("account_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_counterparties"))


def approx_quartiles(clean: DataFrame, col: str = "amount", accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch in one pass; each is a value of the input."""
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return clean.agg(q.alias("q")).select(
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, precision, recall, F1 and support for each class of a boolean label."""
    lab, pred = F.col(label), F.col(prediction)
    agg = df.agg(
        F.count_if(pred & lab).alias("tt"),
        F.count_if(pred & ~lab).alias("ft"),
        F.count_if(~pred & lab).alias("tf"),
        F.count_if(~pred & ~lab).alias("ff"),
    )

    def cls(value: bool, tp: str, fp: str, fn: str, support):
        return F.struct(
            F.lit(value).alias("class"),
            F.col(tp).alias("tp"),
            F.col(fp).alias("fp"),
            F.col(fn).alias("fn"),
            support.alias("support"),
        )

    rows = agg.select(
        F.explode(
            F.array(
                cls(False, "ff", "tf", "ft", F.col("ff") + F.col("ft")),
                cls(True, "tt", "ft", "tf", F.col("tt") + F.col("tf")),
            )
        ).alias("r")
    ).select("r.*")
    precision = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    return (
        rows.withColumn("precision", F.when(F.col("tp") + F.col("fp") > 0, precision))
        .withColumn("recall", F.when(F.col("tp") + F.col("fn") > 0, recall))
        .withColumn(
            "f1",
            F.when(
                F.col("precision").isNotNull()
                & F.col("recall").isNotNull()
                & (F.col("precision") + F.col("recall") > 0),
                F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
            ),
        )
        .select("class", "tp", "fp", "fn", "precision", "recall", "f1", "support")
    )
