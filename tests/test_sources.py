"""Sinks and storage helpers: insert-if-absent, load log, versioned tables, replayed raw archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.sources import archive
from ledgerflow.sources.tables import read_table


def test_raw_archive_replay_adds_nothing(spark, sf01, tmp_path):
    feed = read_table(spark, sf01, "tx_feed")
    root = str(tmp_path / "raw")
    first = feed.where(F.col("batch_no") < 20)
    archive.archive_raw(first, root, 1)
    archive.archive_raw(feed.where(F.col("batch_no") >= 20), root, 2)
    archive.archive_raw(feed.where(F.col("batch_no") >= 20), root, 2)
    back = spark.read.schema("batch_no bigint, received_at timestamp, payload string, day string, batch bigint, delivery bigint").json(root)
    assert back.count() == feed.count()
    assert back.select("batch_no", "received_at", "payload").exceptAll(feed).count() == 0
    archive.archive_raw(first, root, 3)  # a batch in a second delivery is kept whole
    assert spark.read.schema("batch_no bigint").json(root).count() == feed.count() + first.count()


def test_a_delivery_that_broke_off_is_completed_on_retry(spark, sf001, tmp_path):
    feed, root = read_table(spark, sf001, "tx_feed"), str(tmp_path / "raw")
    archive.archive_raw(feed.where("batch_no < 5"), root, 1)
    # What an attempt leaves behind that ends before its delivery is complete.
    part = feed.where("batch_no >= 5").limit(7).selectExpr("*", "'2025-06-24' as day", "batch_no as batch", "2 as delivery", "'broken' as attempt")
    part.write.mode("append").partitionBy("day", "batch", "delivery", "attempt").json(root)
    archive.archive_raw(feed.where("batch_no >= 5"), root, 2)
    back = archive.read_raw(spark, root, "batch_no bigint, received_at timestamp, payload string").select(*feed.columns)
    assert back.exceptAll(feed).isEmpty() and feed.exceptAll(back).isEmpty()


def test_a_feed_batch_is_archived_in_one_file(spark, tmp_path):
    import datetime as dt

    at = dt.datetime(2025, 1, 1, 12)
    feed = spark.createDataFrame([(i % 5, at, f"{i}") for i in range(400)], "batch_no long, received_at timestamp, payload string").repartition(8)
    archive.archive_raw(feed, str(tmp_path / "raw"), 1)
    files = [p.parts for p in (tmp_path / "raw").rglob("*.json")]
    assert len(files) == 5
    assert archive.read_raw(spark, str(tmp_path / "raw"), "batch_no bigint, received_at timestamp, payload string").count() == 400
