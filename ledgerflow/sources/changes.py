"""Change records in the message-bus column layout: ``(topic, key, value, partition, offset, timestamp)``.

Change logs are read from files that keep the bus layout (Parquet or JSON lines), as a batch or
as a stream, or from a Kafka cluster when the Kafka connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import SCHEMAS

CHANGE_SCHEMA = SCHEMAS["change_log"]


def read_changes(spark: SparkSession, path: str | None = None, streaming: bool = False, fmt: str = "parquet",
                 kafka: dict | None = None, topics=None, max_files: int = 1) -> DataFrame:
    """Change records from files at ``path`` (``fmt`` parquet or json) or from Kafka (``kafka`` options).

    ``topics`` keeps only the listed topics; the filter is pushed into the file scan.
    """
    if kafka is not None:
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**kafka).load()
        df = df.select(
            "topic",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "partition",
            "offset",
            "timestamp",
        )
    else:
        if path is None:
            raise ValueError("a path or Kafka options are required")
        if streaming:
            df = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", max_files).format(fmt).load(path)
        else:
            df = spark.read.schema(CHANGE_SCHEMA).format(fmt).load(path)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df
