"""Time-partitioned archives of raw records and their compaction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timefields import local_wallclock, utc_date
from ledgerflow.sources import versioned
from ledgerflow.sources.files import TIMESTAMP_FORMAT


def archive_raw(batch: DataFrame, root: str, delivery: int | str, received_at: str = "received_at", batch_col: str = "batch_no") -> None:
    """Keep raw feed rows as JSON under ``day=yyyy-MM-dd/batch=N/delivery=D/attempt=A``, by their arrival (UTC).

    A delivery is one hand-over of rows, such as a stream's micro-batch; a feed batch may come in
    several. It belongs to the archive once a small file names the attempt that wrote it completely:
    a replay of it adds nothing, and what an attempt left behind that broke off is never read (see ``read_raw``).
    """
    spark = batch.sparkSession
    marker = versioned._path(spark, f"{root}/_deliveries/{delivery}")
    fs, _ = versioned._fs(spark, root)
    if fs.exists(marker):
        return
    attempt = uuid.uuid4().hex
    (
        batch.withColumn("day", F.date_format(utc_date(received_at), "yyyy-MM-dd"))
        .withColumn("batch", F.col(batch_col))
        .withColumn("delivery", F.lit(delivery))
        .withColumn("attempt", F.lit(attempt))
        # The rows of a feed batch come together, so that it has one file and not one from every task.
        .hint("rebalance", "day", "batch")
        .write.mode("append")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .partitionBy("day", "batch", "delivery", "attempt")
        .json(root)
    )
    draft = versioned._path(spark, f"{root}/_deliveries/_{attempt}")
    out = fs.create(draft, True)
    out.write(bytearray(attempt.encode()))
    out.close()
    if not fs.rename(draft, marker):
        raise RuntimeError(f"delivery {delivery} could not be committed under {root}")


def read_raw(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all complete deliveries of a raw archive, with ``day``, ``batch`` and ``delivery``."""
    rows = spark.read.schema(f"{schema}, day string, batch bigint, delivery string, attempt string").json(root)
    complete = spark.read.text(f"{root}/_deliveries").select(F.col("value").alias("attempt"))
    return rows.join(complete, "attempt", "left_semi").drop("attempt")


def _by_partition(df: DataFrame, cols) -> DataFrame:
    """Rows of one archive partition together, so that it gets few files; a large one is split over several tasks."""
    return df.hint("rebalance", *map(F.col, cols))


def archive_hourly(changes: DataFrame, root: str, tz: str = "Asia/Shanghai", max_records: int = 10_000,
                   mode: str = "errorifexists") -> None:
    """Archive records as JSON by topic, local date and local hour, at most ``max_records`` per file."""
    local = local_wallclock("timestamp", tz)
    out = changes.withColumn("dt", F.date_format(local, "yyyy-MM-dd")).withColumn("hour", F.date_format(local, "HH"))
    (
        _by_partition(out, ["topic", "dt", "hour"])
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .partitionBy("topic", "dt", "hour")
        .json(root)
    )


def read_hourly_archive(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read an hourly archive back with string ``dt`` and ``hour`` partition values."""
    return (
        spark.read.schema(f"{schema}, dt string, hour string")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .json(root)
    )


def add_utc_day_parts(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    d = utc_date(ts)
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("day", F.dayofmonth(d))


def archive_parquet(df: DataFrame, root: str, layout=("topic", "year", "month", "day"), ts: str = "timestamp",
                    max_records: int | None = None, versioned: bool = False) -> None:
    """Archive as Parquet partitioned by ``layout`` (UTC year, month and day are derived from ``ts``).

    With ``versioned`` each run writes a complete new version under ``root`` and switches readers
    to it (``ledgerflow.sources.versioned.read_current``), so a rerun replaces the archive for its
    readers and never doubles it, without deleting the earlier copy.
    """
    out = _by_partition(add_utc_day_parts(df, ts) if {"year", "month", "day"} & set(layout) else df, layout)
    if versioned:
        from ledgerflow.sources import versioned as V

        V.write_version(out, root, "parquet", list(layout), max_records)
        return
    w = out.write.partitionBy(*layout)
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    w.parquet(root)


def compact_files(spark: SparkSession, source: str, target: str, partition_cols, rows_per_file: int) -> None:
    """Rewrite an archive into ``target`` with ``ceil(rows / rows_per_file)`` files per partition.

    Rows are numbered within each partition without gathering a partition into one task: a running
    sum over the row counts of a partition's files gives every file its starting offset, and a
    row's chunk is ``(offset + position in file) div rows_per_file``. Each chunk then goes to one task and becomes one file, so large partitions
    are written in parallel.
    """
    from pyspark.sql import Window

    cols = list(partition_cols)
    src = spark.read.parquet(source)
    data_cols = [c for c in src.columns if c not in cols]
    indexed = src.withColumn("_file", F.col("_metadata.file_path")).withColumn("_pos", F.col("_metadata.row_index"))
    per_file = indexed.groupBy(*cols, "_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*cols).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    chunked = indexed.join(offsets, "_file").withColumn(
        "_chunk", F.floor((F.col("_start") + F.col("_pos")) / F.lit(rows_per_file))
    )
    (
        chunked.repartition(*cols, "_chunk")
        .select(*data_cols, *cols)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*cols)
        .parquet(target)
    )


def files_per_partition(spark: SparkSession, root: str, partition_cols) -> DataFrame:
    """Rows and distinct data files per partition of a Parquet archive."""
    df = spark.read.parquet(root).select("*", F.col("_metadata.file_path").alias("_file"))
    return df.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("_file").alias("file_count")
    )
