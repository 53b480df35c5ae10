"""Feed ingest: load the live payment feed into the transaction table batch by batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.feed import parse_payloads
from ledgerflow.sources.archive import archive_raw
from ledgerflow.sources.sinks import LOAD_LOG_SCHEMA
from ledgerflow.streaming.sources import epochs_before, keys_present, merge_epochs, read_epoch, write_epoch

INSERTED_SCHEMA = (
    "transaction_id string, account_id string, counterparty_account_id string, transaction_type string, "
    "amount decimal(18,2), currency string, transaction_date timestamp, booking_date timestamp, channel string, "
    "purpose string, country_origin string, country_destination string, is_cross_border boolean, "
    "is_suspicious boolean, scenario_type string, batch_no bigint"
)
def feed_ingest(stream: DataFrame, target: DataFrame, out_root: str, checkpoint: str, source: str = "tx_feed",
                table: str = "transactions", available_now: bool = True, every: str = "60 seconds") -> StreamingQuery:
    """Insert unseen payments from each feed batch; log every load; archive every raw batch.

    A payload is loadable when it is a JSON object with string ids, a numeric amount and a
    ``yyyy-MM-dd HH:mm:ss`` transaction date. Per id the copy from the smallest ``batch_no`` wins
    (then the smallest payload text); ids already in ``target`` or inserted by an earlier batch are
    skipped, and stored rows are never changed. Inserted rows are merged into larger folders sorted
    by id as the stream grows older, so that a batch opens few of them. Each feed batch gets one load-log row; a failure
    logs FAILED for the batches of the micro-batch under ``failed_loads`` and stops the stream, so
    that the retry logs its own result.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        start = dt.datetime.now(dt.timezone.utc)
        batch = batch.persist()
        chosen = None
        try:
            merge_epochs(spark, f"{out_root}/inserted", epoch, INSERTED_SCHEMA, lambda rows: rows.sort("transaction_id"))
            archive_raw(batch.select("batch_no", "received_at", "payload"), f"{out_root}/raw", epoch)
            parsed = parse_payloads(batch).where(F.col("loadable"))
            fields = [c.split()[0] for c in INSERTED_SCHEMA.split(", ")]
            chosen = parsed.groupBy("transaction_id").agg(
                F.min_by(F.struct(*[c for c in fields if c != "transaction_id"]), F.struct("batch_no", "payload")).alias("_r")
            ).select("transaction_id", "_r.*").persist()
            ids = chosen.select("transaction_id")
            earlier = epochs_before(spark, f"{out_root}/inserted", epoch, INSERTED_SCHEMA).select("transaction_id")
            known = keys_present(target, "transaction_id", ids).unionByName(
                keys_present(earlier, "transaction_id", ids)
            )
            inserted = chosen.join(known, "transaction_id", "left_anti").select(
                *[c.split()[0] for c in INSERTED_SCHEMA.split(", ")]
            )
            write_epoch(inserted.sortWithinPartitions("transaction_id"), f"{out_root}/inserted", epoch)
            done = read_epoch(spark, f"{out_root}/inserted", epoch, INSERTED_SCHEMA)
            per_batch = batch.select("batch_no").distinct().join(
                done.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows")), "batch_no", "left"
            )
            end = dt.datetime.now(dt.timezone.utc)
            log = per_batch.select(
                F.format_string("%d-%d", F.lit(epoch), F.col("batch_no")).alias("log_id"),
                F.lit(source).alias("source_system"),
                F.lit(table).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("records_loaded"),
                F.lit("SUCCESS").alias("load_status"),
                F.lit(start).alias("start_time"),
                F.lit(end).alias("end_time"),
                F.lit(None).cast("string").alias("error_message"),
            )
            write_epoch(log, f"{out_root}/load_log", epoch)
        except Exception as exc:
            end = dt.datetime.now(dt.timezone.utc)
            failed = batch.select("batch_no").distinct().select(
                F.format_string("%d-%d", F.lit(epoch), F.col("batch_no")).alias("log_id"),
                F.lit(source).alias("source_system"),
                F.lit(table).alias("table_name"),
                F.lit(0).cast("long").alias("records_loaded"),
                F.lit("FAILED").alias("load_status"),
                F.lit(start).alias("start_time"),
                F.lit(end).alias("end_time"),
                F.lit(str(exc)).alias("error_message"),
            )
            failed.select(*[c.split()[0] for c in LOAD_LOG_SCHEMA.split(", ")]).write.mode("append").parquet(f"{out_root}/failed_loads")
            raise
        finally:
            if chosen is not None:
                chosen.unpersist()
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
