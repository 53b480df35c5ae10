"""Replication of the change stream into current-state tables.

Each micro-batch quarantines records that cannot be decoded, keeps per routed table and key only
the highest-offset change of the batch (delete markers included, tagged with their source
application) and writes those winners to a folder named for the batch id. The current table is
the highest-offset change per key over all batches, without deleted keys; a replayed batch
rewrites its own folder, so restarts neither lose nor repeat changes. Older batches are merged to
their latest change per key, so a reader of the table does not go through the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import cdc
from ledgerflow.streaming.sources import merge_epochs, read_epochs, write_epoch

CHANGE_SCHEMA = (
    "topic string, key string, value string, partition int, offset bigint, timestamp timestamp, "
    "target_table string, source_app string"
)
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, reason string, value string"


def apply_batch(batch: DataFrame, root: str, epoch: int, sources=("shop", "erp")) -> None:
    """Quarantine bad records and store the batch's latest change per routed table and key."""
    merge_epochs(batch.sparkSession, f"{root}/changes", epoch, CHANGE_SCHEMA,
                 lambda rows: cdc.latest_by_key(rows, ["topic", "key"], "offset").select(*rows.columns))
    records = batch.select("topic", "key", "value", "partition", "offset", "timestamp")
    bad, good = cdc.dead_letters(records)
    write_epoch(bad, f"{root}/quarantine", epoch)
    routed = good.where(F.col("value").isNotNull()).withColumn(
        "target_table", cdc.route_table("topic", sources, "ods_", "")
    ).where(F.col("target_table").isNotNull())
    latest = cdc.latest_by_key(routed, ["topic", "key"], "offset")
    tagged = latest.withColumn("source_app", F.split("topic", r"\.")[0])
    write_epoch(tagged.select(*[c.split()[0] for c in CHANGE_SCHEMA.split(", ")]), f"{root}/changes", epoch)


def stored_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/changes", CHANGE_SCHEMA)


def replicated_table(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Current rows of one replicated table with ``source_app`` and ``_version`` (winning offset)."""
    changes = stored_changes(spark, root).where(F.col("topic") == topic)
    state = cdc.current_state(changes.drop("target_table", "source_app"), topic)
    return state.withColumn("source_app", F.lit(topic.split(".")[0]))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def stream_replicate(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                     every: str = "60 seconds") -> StreamingQuery:
    """Keep every routed table in step with the change stream (see the module docstring)."""
    writer = stream.writeStream.foreachBatch(lambda b, e: apply_batch(b, root, e)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
