"""Continuous transaction alerts: clean the stream, suppress redelivered ids, raise the row rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.prepare import valid_transactions
from ledgerflow.operators.rules import rule_alerts
from ledgerflow.streaming.sources import start_with_disk_state, write_epoch

ALERT_SCHEMA = (
    "transaction_id string, account_id string, amount decimal(18,2), scenario_type string, "
    "detection_method string, alert_level string"
)
RULE_COLUMNS = ("account_id", "amount", "transaction_date", "country_destination")


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Per transaction id its first valid row in stream order, and the first and latest micro-batch with that id.

    The state store keeps one such row per id. Within a micro-batch, files count by age and rows by position.
    """
    valid = valid_transactions(stream).withColumn("_batch_time", F.current_timestamp())
    return valid.groupBy("transaction_id").agg(
        F.min_by(F.struct(*RULE_COLUMNS), F.struct("_file_time", "_file", "_row")).alias("_first"),
        F.min("_batch_time").alias("_since"),
        F.max("_batch_time").alias("_latest"),
    )


def stream_alerts(stream: DataFrame, sink_root: str, checkpoint: str, available_now: bool = True,
                  every: str = "60 seconds") -> StreamingQuery:
    """Alert on the first valid row of every transaction id, in stream order, across restarts.

    The ids seen so far are the state of the streaming query, so the cost of a micro-batch depends on
    its own ids and not on the age of the stream. Ids are remembered for good, as a redelivery may come
    at any time. The alerts of a micro-batch are written to a folder named for its batch id.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        fresh = batch.where(F.col("_since") == F.col("_latest")).select("transaction_id", "_first.*")
        raised = rule_alerts(fresh)
        if not write_epoch(raised, f"{sink_root}/alerts", epoch):
            # A replayed batch must still be read to its end, for the state store to take in its ids.
            raised.write.format("noop").mode("overwrite").save()

    writer = first_deliveries(stream).writeStream.outputMode("update").foreachBatch(process).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return start_with_disk_state(stream.sparkSession, writer)
