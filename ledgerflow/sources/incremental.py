"""Loading new payments month by month into a store by day, with a daily summary that follows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.timefields import utc_date
from ledgerflow.operators.prepare import valid_transactions
from ledgerflow.sources.partitions import PartitionStore, State

PAYMENTS = "transaction_id string, account_id string, amount decimal(18,2), tx_day date"
SUMMARY = "tx_day date, tx_count bigint, total_amount decimal(28,2), account_count bigint, last_run string"


def next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def months(source: DataFrame) -> Iterator[str]:
    """Every UTC month from the first to the last load time of ``source``, as ``yyyy-MM``."""
    day, last = source.agg(F.min(utc_date("created_at")), F.max(utc_date("created_at"))).first()
    while day is not None and (day.year, day.month) <= (last.year, last.month):
        yield f"{day:%Y-%m}"
        day = next_month(day)


def load_month(store: PartitionStore, source: DataFrame, month: str) -> State:
    """Store the payments of ``source`` that were loaded between the saved cursor and the end of ``month``.

    A payment is stored once, whatever copies follow: of the copies of one run, the earliest load
    time wins, then the lowest amount, the earliest payment time and the smallest account. Only
    days with new payments get a new summary. The payments, the summary and the cursor become
    visible together. Repeating the newest month does it anew; earlier months are left alone.
    """
    if store.state().run > month:
        return store.state()
    before = store.state(before=month)
    end = next_month(dt.date.fromisoformat(f"{month}-01"))

    def midnight(day) -> F.Column:
        return F.timestamp_seconds(F.lit(int(dt.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp())))

    fresh = valid_transactions(source).where(F.col("created_at") < midnight(end))
    if before.cursor:
        fresh = fresh.where(F.col("created_at") >= midnight(before.cursor))
    first = F.min(F.struct("created_at", "amount", "transaction_date", "account_id")).alias("first")
    fresh = fresh.groupBy("transaction_id").agg(first).select(
        "transaction_id", "first.account_id", "first.amount", utc_date("first.transaction_date").alias("tx_day")
    )
    known = store.read(before, "payments", PAYMENTS).select("transaction_id")
    added = store.write(fresh.join(known, "transaction_id", "left_anti"), F.col("tx_day"))

    payments = {**before.tables.get("payments", {})}
    for day, folder in added.items():
        payments[day] = [*payments.get(day, []), folder]
    after = State(month, str(end), {"payments": payments, "summary": {**before.tables.get("summary", {})}})
    if added:
        by_account = store.read(after, "payments", PAYMENTS, added).groupBy("tx_day", "account_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")
        )
        days = by_account.groupBy("tx_day").agg(
            F.sum("n").alias("tx_count"), F.sum("total").cast("decimal(28,2)").alias("total_amount"),
            F.count(F.lit(1)).alias("account_count"), F.lit(month).alias("last_run"),
        )
        after.tables["summary"].update({day: [folder] for day, folder in store.write(days, F.col("tx_day")).items()})
    store.commit(after)
    return after


def load_all(store: PartitionStore, source: DataFrame) -> DataFrame:
    """Run every month of ``source`` in order and return the daily summary."""
    for month in months(source):
        load_month(store, source, month)
    return store.read(store.state(), "summary", SUMMARY)
