"""Batch jobs over files: the monitoring run on raw feed JSON and the CSV export of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import profile, rules
from ledgerflow.operators.feed import parse_payloads
from ledgerflow.operators.prepare import enrich_transactions
from ledgerflow.session import work_dir
from ledgerflow.sources import files, versioned
from ledgerflow.sources.tables import SCHEMAS, read_table

# Layout of the raw feed archive: one JSON record per received payload, by arrival day and batch.
RAW_FEED_SCHEMA = "batch_no bigint, received_at timestamp, payload string, day string, batch bigint"


def monitoring_batch_run(spark: SparkSession, raw_root: str, out: str) -> DataFrame:
    """The batch monitoring run over a raw feed archive.

    Reads the JSON with an explicit schema, keeps usable payloads (string ids, a numeric amount
    above zero, a well-formed date), keeps one copy per id (smallest batch, earliest arrival,
    smallest payload text), enriches, writes the clean transactions, per-account statistics and
    24-hour window statistics, and writes the four rule alerts as JSON. Each output is a versioned
    table, so a rerun into the same ``out`` replaces the previous run for its readers.
    Row counts per stage are written to ``out/stage_counts``. Returns the alerts read back.
    """
    raw = files.read_json(spark, raw_root, RAW_FEED_SCHEMA)
    parsed = parse_payloads(raw).where(F.col("loadable") & (F.col("amount") > 0))
    w = Window.partitionBy("transaction_id").orderBy("batch_no", "received_at", "payload")
    clean = parsed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "loadable")
    enriched = enrich_transactions(clean)
    versioned.write_version(enriched, f"{out}/enriched")
    enriched = versioned.read_current(spark, f"{out}/enriched")
    versioned.write_version(profile.account_stats(enriched), f"{out}/account_stats")
    versioned.write_version(profile.account_windows(enriched), f"{out}/account_windows")
    alerts = rules.rule_alerts(enriched)
    versioned.write_version(alerts, f"{out}/alerts", "json")
    alerts = versioned.read_current(
        spark, f"{out}/alerts", "json",
        "transaction_id string, account_id string, amount decimal(18,2), scenario_type string, "
        "detection_method string, alert_level string",
    )
    versioned.write_version(profile.pipeline_counts(raw, enriched, enriched, alerts).coalesce(1), f"{out}/stage_counts", "json")
    return alerts


def export_transactions_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole transaction table as CSV with a header and read it back with its schema."""
    out = work_dir(spark, "export_transactions_csv")
    tx = read_table(spark, root, "transactions")
    files.write_csv(tx, out)
    return files.read_csv(spark, out, SCHEMAS["transactions"])


EXPORT_TRANSACTIONS_CSV_SQL = """
SELECT transaction_id, account_id, counterparty_account_id, transaction_type, amount, currency, transaction_date,
       booking_date, channel, nullif(purpose, '') AS purpose, country_origin, country_destination, is_cross_border,
       created_at, is_suspicious, scenario_type
FROM transactions
"""
