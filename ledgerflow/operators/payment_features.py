"""Features of each payment from what its account did strictly before it, for models that must not see the future.

Every feature is a running sum over the moments of an account: a payment counts from its own time on, and
stops counting when a day or a week is over. So a payment costs the same however many others lie in its
week. The moments of an account with a large share of all payments are split by day, and each day starts
from the sums of the days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timefields import MICROS_PER_DAY, MICROS_PER_HOUR
from ledgerflow.session import work_dir

DAY, WEEK = MICROS_PER_DAY, 7 * MICROS_PER_DAY
#: What a moment adds to the payments and amounts of all time, of a day and of a week, and to the counterparties of a week.
COUNTS = ("past_n", "count_24h", "count_7d", "counterparties_7d")
AMOUNTS = ("past_sum", "amount_24h", "amount_7d")


def _with_parties(clean: DataFrame) -> DataFrame:
    """Add when the counterparty of a payment stops counting (it is paid again, or a week is over) and whether it is new."""
    party = F.col("counterparty_account_id")
    # Payments without a counterparty have nothing to compare and need not meet in one task.
    line = Window.partitionBy("account_id", party, F.when(party.isNull(), F.col("transaction_id"))).orderBy("us")
    week_over = F.col("us") + WEEK
    return clean.withColumn("us", F.unix_micros("transaction_date")).where("us is not null").select(
        "transaction_id", "account_id", "amount", "us", "is_suspicious",
        F.when(party.isNotNull(), F.least(F.lead("us").over(line), week_over)).alias("party_end"),
        F.when(party.isNotNull(), F.col("us") == F.min("us").over(line)).alias("is_new_counterparty"),
    )


def _moment(at, **added):
    """A time and what is added then; ``paid_us`` is the time of a payment made then."""
    sums = [added.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS] + [added.get(c, F.lit(0)).cast("decimal(28,2)").alias(c) for c in AMOUNTS]
    return F.struct(at.alias("at"), added.get("paid_us", F.lit(None)).cast("long").alias("paid_us"), *sums)


def _moments(rows: DataFrame) -> DataFrame:
    """The payments, and for each the times at which it stops counting, as rows without an id."""
    one, amount, us, end = F.lit(1), F.col("amount"), F.col("us"), F.col("party_end")
    party, whole_week = F.when(end.isNotNull(), 1).otherwise(0), F.coalesce(end == us + WEEK, F.lit(False))
    paid = _moment(us, paid_us=us, past_n=one, count_24h=one, count_7d=one, counterparties_7d=party, past_sum=amount, amount_24h=amount, amount_7d=amount)
    stops = F.array(
        _moment(us + DAY, count_24h=-one, amount_24h=-amount),
        _moment(us + WEEK, count_7d=-one, amount_7d=-amount, counterparties_7d=F.when(whole_week, -1).otherwise(0)),
        F.when(end.isNotNull() & ~whole_week, _moment(end, counterparties_7d=-one)),
    )
    return rows.withColumn("m", paid).unionByName(
        rows.select("account_id", "busy", F.explode(stops).alias("m")).where("m is not null"), allowMissingColumns=True
    ).select(*rows.columns, "m.*")


def payment_features(clean: DataFrame, busy: int = 200_000) -> DataFrame:
    """One row per clean payment with the activity of its account before it (see the module).

    The moments of an account with more than ``busy`` payments are split by day.
    """
    spark = clean.sparkSession
    path = work_dir(spark, "payment_features")
    _with_parties(clean).write.parquet(path)
    rows = spark.read.parquet(path)
    # One row for every ``busy`` payments at most. Shuffled by account, the payments of a busy one would meet in one task.
    large = F.broadcast(
        rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy).select("account_id", F.lit(True).alias("busy"))
    )
    day = F.when(F.col("busy"), F.floor(F.col("at") / DAY)).otherwise(0).alias("day")
    moments = _moments(rows.join(large, "account_id", "left")).select("*", day)

    sums = [*COUNTS, *AMOUNTS]
    by_day = _moments(rows.join(large, "account_id")).select("*", day).groupBy("account_id", "day").agg(
        F.max("paid_us").alias("paid_us"), *[F.sum(c).alias(c) for c in sums]
    )
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.select(
        "account_id", "day", (F.col("day") * DAY - 1).alias("at"), F.max("paid_us").over(earlier).alias("paid_us"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("long" if c in COUNTS else "decimal(28,2)").alias(c) for c in sums],
    )
    before = Window.partitionBy("account_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = moments.unionByName(carried, allowMissingColumns=True).select(
        "transaction_id", "account_id", "amount", "us", "is_new_counterparty", "is_suspicious", F.max("paid_us").over(before).alias("past_us"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums],
    ).where("transaction_id is not null")
    return found.select(
        "transaction_id", "account_id", "amount", "count_24h", F.col("amount_24h").cast("decimal(28,2)").alias("amount_24h"),
        "count_7d", F.col("amount_7d").cast("decimal(28,2)").alias("amount_7d"), "counterparties_7d",
        ((F.col("us") - F.col("past_us")) / MICROS_PER_HOUR).alias("hours_since_last"),
        F.when(F.col("past_n") > 0, F.col("amount").cast("double") * F.col("past_n") / F.col("past_sum").cast("double")).alias("amount_ratio"),
        "is_new_counterparty", "is_suspicious",
    )
