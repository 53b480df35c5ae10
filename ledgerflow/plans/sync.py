"""Batch synchronisation jobs of the ERP inventory table: full copy, cursor append, dedup history."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import work_dir
from ledgerflow.sources import incremental, sync, versioned
from ledgerflow.sources.partitions import PartitionStore
from ledgerflow.sources.tables import SCHEMAS, read_table


def save_cursor(spark: SparkSession, state_root: str, cursor_col: str, value) -> None:
    """Persist the cursor for the next run as a new version of a one-row table."""
    if isinstance(value, dt.datetime):
        value = value.astimezone(dt.timezone.utc)  # with its offset, so that any session reads the same instant
    text = value.isoformat() if isinstance(value, dt.date) else value
    df = spark.createDataFrame([(cursor_col, json.dumps(text))], "cursor string, value string").coalesce(1)
    versioned.write_version(df, f"{state_root}/cursor", "json")


def load_cursor(spark: SparkSession, state_root: str, column_type):
    """The cursor that the last run saved, as a value of ``column_type``."""
    saved = versioned.read_current(spark, f"{state_root}/cursor", "json", "cursor string, value string").first()
    text = str(json.loads(saved["value"]))
    return spark.range(1).select(F.lit(text).cast(column_type)).first()[0]


def full_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the target with a full copy of inventory; readers switch only to a complete copy."""
    target = work_dir(spark, "full_sync_job")
    sync.sync_full(read_table(spark, root, "inventory"), target)
    return versioned.read_current(spark, target, schema=SCHEMAS["inventory"])


def append_sync_run(spark: SparkSession, source: DataFrame, target_root: str, cursor: str, since,
                    state_root: str) -> DataFrame:
    """Append rows changed since the cursor to the target table and save the new cursor.

    The target is a folder of load batches (``batch=...``); each run adds one batch folder. Without
    ``since`` the run continues from the cursor that the last one saved under ``state_root``.

    Returns the appended rows (read back from the batch written to the target).
    """
    if since is None:
        since = load_cursor(spark, state_root, source.schema[cursor].dataType)
    target = spark.read.parquet(target_root).select(*source.columns)
    appended, new_cursor = sync.sync_append(source, target, cursor, since)
    batch_dir = f"{target_root}/batch={versioned.new_version_id()}"
    appended.write.mode("errorifexists").parquet(batch_dir)
    save_cursor(spark, state_root, cursor, new_cursor)
    return spark.read.schema(source.schema).parquet(batch_dir)


def dedup_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """Append every inventory row to a history table and expose the latest row per id.

    Ties on ``updated_at`` go to the row the source returned later.
    """
    base = work_dir(spark, "dedup_sync_job")
    source = read_table(spark, root, "inventory")
    load_id = "L" + versioned.new_version_id()
    sync.append_history(spark, source, f"{base}/history", load_id)
    history = spark.read.parquet(f"{base}/history")
    new_cursor = history.where(history["load"] == load_id).agg({"updated_at": "max"}).collect()[0][0]
    save_cursor(spark, f"{base}/state", "updated_at", new_cursor)
    current = sync.dedup_current(history, ["id"], "updated_at")
    return current.select(*source.columns)


FULL_SYNC_SQL = "SELECT * FROM inventory"


def incremental_load_job(spark: SparkSession, root: str) -> DataFrame:
    """New payments loaded month by month from a saved cursor, and the daily summary that they leave."""
    store = PartitionStore(spark, work_dir(spark, "incremental_load_job"))
    return incremental.load_all(store, read_table(spark, root, "transactions"))


INCREMENTAL_LOAD_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, amount, transaction_date, account_id) AS rn
    FROM transactions WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0)
  WHERE rn = 1)
SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS tx_day, count(*) AS tx_count, sum(amount) AS total_amount,
       count(DISTINCT account_id) AS account_count, max(strftime(timezone('UTC', created_at), '%Y-%m')) AS last_run
FROM f GROUP BY 1
"""
