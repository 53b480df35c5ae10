"""Cleaning and enrichment of booked transactions.

The clean set keeps rows with a transaction id, an account id and a positive amount, and one row
per transaction id: the copy loaded first (earliest ``created_at``), then the lowest amount. Later
redeliveries of an id therefore never replace what was booked first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import predicates as P
from ledgerflow.functions.timefields import utc_date, utc_hour, utc_month_text


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Rows with a transaction id, an account id and ``amount > 0`` (a null amount drops)."""
    return tx.where(
        F.col("transaction_id").isNotNull() & F.col("account_id").isNotNull() & (F.col("amount") > 0)
    )


def dedupe_transactions(tx: DataFrame, keep_order=("created_at", "amount"), nulls_first: bool = False) -> DataFrame:
    """One row per ``transaction_id``: the first by ``keep_order``, remaining columns break ties.

    ``row_number() = 1`` over a window on the id lets Spark insert a map-side group limit before
    the shuffle, so copies are dropped before they are exchanged; ids are near-unique, so the
    hash partitioning on the id spreads evenly even when one account is very busy.
    """
    rest = [c for c in tx.columns if c not in ("transaction_id", *keep_order)]
    order = [F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last() for c in (*keep_order, *rest)]
    w = Window.partitionBy("transaction_id").orderBy(*order)
    return tx.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_transactions(tx: DataFrame, columns=None) -> DataFrame:
    """The clean set: valid rows, deduplicated by transaction id.

    Copies that tie on load time and amount are ordered by their other columns from left to right,
    a missing value before any other. With ``columns`` only those columns (plus the id, load time and amount that pick the
    surviving copy) are read and shuffled, so narrow reports scan a fraction of the table. Copies
    that tie on load time and amount are then ordered by the kept columns only, missing values last.
    """
    whole = columns is None
    if not whole:
        keep = ["transaction_id", "account_id", "created_at", "amount"]
        keep += [c for c in tx.columns if c in columns and c not in keep]
        tx = tx.select(*[c for c in tx.columns if c in keep])
    return dedupe_transactions(valid_transactions(tx), nulls_first=whole)


def clean_matching(tx: DataFrame, predicate, columns=None) -> DataFrame:
    """Clean rows that satisfy ``predicate``, without deduplicating the whole table.

    The surviving copy of an id is chosen among all its copies, so the predicate cannot simply be
    applied before deduplication. Instead the ids with at least one matching valid copy are found
    first (a filtered scan), only the copies of those ids are deduplicated, and the predicate is
    applied to the survivors. For a selective rule the full table is scanned but only the
    candidates are shuffled: the id set is broadcast or turned into a runtime filter when small.
    ``predicate`` must depend on the row's own columns only; ties go as in ``clean_transactions``.
    """
    whole = columns is None
    if not whole:
        keep = ["transaction_id", "account_id", "created_at", "amount"]
        keep += [c for c in tx.columns if c in columns and c not in keep]
        tx = tx.select(*[c for c in tx.columns if c in keep])
    valid = valid_transactions(tx)
    ids = valid.where(predicate).select("transaction_id").distinct()
    copies = valid.join(ids, "transaction_id", "left_semi").select(*tx.columns)
    return dedupe_transactions(copies, nulls_first=whole).where(predicate)


def add_time_fields(tx: DataFrame, ts: str = "transaction_date") -> DataFrame:
    """UTC hour, date, ``yyyy-MM`` month and the night flag (hours 0-5)."""
    return (
        tx.withColumn("transaction_hour", utc_hour(ts))
        .withColumn("transaction_day", utc_date(ts))
        .withColumn("transaction_month", utc_month_text(ts))
        .withColumn("is_night_time", F.col("transaction_hour") <= F.lit(P.NIGHT_LAST_HOUR))
    )


def add_amount_bucket(tx: DataFrame) -> DataFrame:
    return tx.withColumn("amount_bucket", P.amount_bucket("amount"))


def add_risk_flags(tx: DataFrame, countries=P.HIGH_RISK_COUNTRIES) -> DataFrame:
    return tx.withColumn(
        "is_high_risk_country", P.is_high_risk_destination("country_destination", countries)
    ).withColumn("is_structuring_candidate", P.is_near_threshold("amount"))


def enrich_transactions(clean: DataFrame) -> DataFrame:
    """Time fields, amount bucket and risk flags on the clean set."""
    return add_risk_flags(add_amount_bucket(add_time_fields(clean)))


def with_distinct_counts(totals: DataFrame, rows: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """``totals`` (one row per ``key`` of ``rows``) with the exact number of distinct values of each of ``values``.

    The distinct values are found in rows that hold nothing else. Counted beside other aggregates, each
    of them would carry the buffers of all these, which fills the memory of a task.
    """
    one_each = rows.select(key, *[v.alias(name) for name, v in values.items()], F.explode(F.lit([*range(len(values))])).alias("_i"))
    distinct = one_each.select(F.col(key).alias("_key"), *[F.when(F.col("_i") == i, F.col(name)).alias(name) for i, name in enumerate(values)]).distinct()
    counts = distinct.groupBy("_key").agg(*[F.count(name).alias(name) for name in values])
    return totals.join(counts, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def transfers(clean: DataFrame) -> DataFrame:
    """Clean payments that name a counterparty: the edges of the transfer graph."""
    return clean.where(F.col("counterparty_account_id").isNotNull())
