"""Customer context joins and the behavioural features per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import predicates as P
from ledgerflow.functions.timefields import utc_date

FEATURE_COLUMNS = [
    "tx_count",
    "total_amount",
    "avg_amount",
    "max_amount",
    "stddev_amount",
    "cross_border_count",
    "night_tx_count",
    "counterparty_count",
    "active_days",
    "cross_border_ratio",
    "night_tx_ratio",
    "avg_daily_tx",
    "amount_cv",
]


def account_owners(accounts: DataFrame, customers: DataFrame, customer_cols=("risk_level",)) -> DataFrame:
    """Accounts whose customer exists, with selected customer columns (account and customer ids are keys)."""
    return accounts.join(customers.select("customer_id", *customer_cols), "customer_id")


def join_customer_context(tx: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every payment with its account type, customer id, customer risk level and annual income."""
    owners = account_owners(accounts, customers, ("risk_level", "annual_income")).select(
        "account_id", "account_type", "customer_id", F.col("risk_level").alias("customer_risk"), "annual_income"
    )
    return tx.join(owners, "account_id").select(
        "transaction_id",
        "account_id",
        "amount",
        "transaction_date",
        "account_type",
        "customer_id",
        "customer_risk",
        "annual_income",
    )


def transfer_context(tx: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments with a counterparty, with the sending customer's name and risk level."""
    owners = account_owners(accounts, customers, ("customer_name", "risk_level")).select(
        "account_id", "customer_name", "risk_level"
    )
    return (
        tx.where(F.col("counterparty_account_id").isNotNull())
        .join(owners, "account_id")
        .select(
            "transaction_id",
            "account_id",
            "counterparty_account_id",
            "amount",
            "transaction_date",
            "customer_name",
            "risk_level",
        )
    )


def account_features(tx: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """The thirteen model features per account over payments whose account and customer exist.

    The inner join to accounts and customers keeps or drops all of an account's payments together,
    so payments are aggregated per account first and only the per-account rows are joined.
    """
    per_account = tx.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast("double").alias("total_amount"),
        F.avg("amount").cast("double").alias("avg_amount"),
        F.max("amount").cast("double").alias("max_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
        F.count_if(F.col("is_cross_border")).alias("cross_border_count"),
        F.count_if(P.is_night("transaction_date")).alias("night_tx_count"),
        F.count_distinct("counterparty_account_id").alias("counterparty_count"),
        F.count_distinct(utc_date("transaction_date")).alias("active_days"),
    )
    owned = account_owners(accounts, customers, ()).select("account_id")
    feats = per_account.join(owned, "account_id")
    zero = F.lit(0.0)
    return feats.select(
        "account_id",
        "tx_count",
        F.coalesce("total_amount", zero).alias("total_amount"),
        F.coalesce("avg_amount", zero).alias("avg_amount"),
        F.coalesce("max_amount", zero).alias("max_amount"),
        F.coalesce("stddev_amount", zero).alias("stddev_amount"),
        "cross_border_count",
        "night_tx_count",
        "counterparty_count",
        "active_days",
        (F.col("cross_border_count") / F.col("tx_count")).alias("cross_border_ratio"),
        (F.col("night_tx_count") / F.col("tx_count")).alias("night_tx_ratio"),
        (F.col("tx_count") / F.greatest(F.col("active_days"), F.lit(1))).cast("double").alias("avg_daily_tx"),
        (
            F.coalesce("stddev_amount", zero) / F.greatest(F.coalesce("avg_amount", zero), F.lit(1.0))
        ).alias("amount_cv"),
    )


def lookup_features(tx: DataFrame, features: DataFrame) -> DataFrame:
    """Attach account features to payments, keeping payments of unknown accounts (``has_features`` false)."""
    return tx.join(features.withColumn("has_features", F.lit(True)), "account_id", "left").withColumn(
        "has_features", F.coalesce("has_features", F.lit(False))
    )
