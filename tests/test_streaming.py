"""Streams equal their batch results, across restarts and for any split of the input into files."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import replication as R
from ledgerflow.streaming import alerts, replicate
from ledgerflow.streaming.sources import (
    DISK_STATE, epochs_before, merge_epochs, read_epoch, read_epochs, stream_files, stream_table, write_epoch,
)
from ledgerflow.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck_over


def duck_over_folder(sf):
    return duck_over(data_dir(sf))


def _split(table: pa.Table, parts: int, folder: str, start: int = 0):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{start + i:04d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        os.utime(p, (time.time() + start + i, time.time() + start + i))
        paths.append(p)
    return paths


def test_replication_survives_restart_and_replay(spark, tmp_path):
    log = pq.read_table(os.path.join(data_dir("sf0.01"), "change_log.parquet"))
    src = str(tmp_path / "src")
    half = log.num_rows // 2
    _split(log.slice(0, half), 3, src, 0)
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    q = replicate.stream_replicate(stream_files(spark, src, SCHEMAS["change_log"]), state, ck)
    q.awaitTermination()
    # A replay of already-delivered records arrives as a new file, then the rest of the log.
    _split(log.slice(half - 50, 100), 1, src, 10)
    _split(log.slice(half), 2, src, 20)
    q = replicate.stream_replicate(stream_files(spark, src, SCHEMAS["change_log"]), state, ck)
    q.awaitTermination()
    for topic in ["shop.store.orders", "shop.store.products", "erp.public.purchase_orders"]:
        got = replicate.replicated_table(spark, state, topic).drop("source_app")
        want = R._state(spark, data_dir("sf0.01"), topic)
        assert got.exceptAll(want.select(got.columns)).count() == 0
        assert want.select(got.columns).exceptAll(got).count() == 0


def test_stream_alerts_restart_equals_first_occurrence(spark, tmp_path):
    folder = data_dir("odd")
    table = pq.read_table(os.path.join(folder, "transactions.parquet"))
    src = str(tmp_path / "src")
    n = table.num_rows
    _split(table.slice(0, n // 3), 2, src, 0)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    alerts.stream_alerts(stream_files(spark, src, SCHEMAS["transactions"]), sink, ck).awaitTermination()
    _split(table.slice(n // 3), 3, src, 10)
    alerts.stream_alerts(stream_files(spark, src, SCHEMAS["transactions"]), sink, ck).awaitTermination()
    got = spark_rows(read_epochs(spark, f"{sink}/alerts", alerts.ALERT_SCHEMA))

    seen, want = set(), []
    risky = {"VG", "KY", "PA", "AE", "SC", "BZ", "CY"}
    for r in table.to_pylist():
        tid, acc, amt = r["transaction_id"], r["account_id"], r["amount"]
        if tid is None or acc is None or amt is None or amt <= 0 or tid in seen:
            continue
        seen.add(tid)
        hour = r["transaction_date"].astimezone(dt.timezone.utc).hour
        rules = []
        if amt > 500000:
            rules.append(("LARGE_AMOUNT", "HIGH"))
        if decimal.Decimal(45000) <= amt < 50000:
            rules.append(("STRUCTURING", "HIGH"))
        if hour <= 5 and amt > 100000:
            rules.append(("NIGHT_TIME", "MEDIUM"))
        if r["country_destination"] in risky:
            rules.append(("CROSS_BORDER", "HIGH"))
        want += [(tid, acc, float(amt), s, "RULE", lvl) for s, lvl in rules]
    assert_same_rows(got, want)


def test_stream_alerts_repeats_nothing_when_its_last_batch_is_replayed(spark, tmp_path):
    table = pq.read_table(os.path.join(data_dir("odd"), "transactions.parquet"))
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")

    def run():
        alerts.stream_alerts(stream_files(spark, src, SCHEMAS["transactions"]), sink, ck).awaitTermination()
        return read_epochs(spark, f"{sink}/alerts", alerts.ALERT_SCHEMA)

    _split(table, 2, src, 0)
    before = spark_rows(run())
    # The alerts were written, but the stream stopped before it noted that the batch was done.
    for name in ("1", ".1.crc"):
        path = os.path.join(ck, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    _split(table, 1, src, 10)
    after = run()
    assert len(before) > 0
    assert_same_rows(spark_rows(after), before)


def test_merged_batches_read_like_single_ones(spark, tmp_path):
    root, schema = str(tmp_path / "store"), "id bigint, version bigint"

    def latest(rows):
        return rows.groupBy("id").agg(F.max("version").alias("version"))

    for epoch in range(9):
        merge_epochs(spark, root, epoch, schema, latest, fan=2)
        merge_epochs(spark, root, epoch, schema, latest, fan=2)  # a replayed batch merges nothing again
        seen = epochs_before(spark, root, epoch, schema)
        assert {tuple(r) for r in latest(seen).collect()} == (
            {(-1, epoch - 1)} | {(i, i) for i in range(epoch)} if epoch else set()
        )
        write_epoch(spark.createDataFrame([(-1, epoch), (epoch, epoch)], schema), root, epoch)
    assert sorted(tuple(r) for r in read_epoch(spark, root, 3, schema).collect()) == [(-1, 3), (3, 3)]
    # Eight batches were merged into one folder, so the shared id is there once, and once more in the ninth.
    assert read_epochs(spark, root, schema).where("id = -1").count() == 2
    folders = {os.path.dirname(f) for f in read_epochs(spark, root, schema).inputFiles()}
    assert len(folders) == 2


def _backlog(spark, folder, name: str, rows: list[dict]) -> str:
    """A folder with table ``name``, one file for each row. The rows are made up."""
    columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    for row in rows:
        one = spark.createDataFrame([tuple(row.get(c) for c in columns)], SCHEMAS[name])
        one.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _payments(spark, folder) -> str:
    days = [dt.datetime(2025, 3, 1 + n, 12, tzinfo=dt.timezone.utc) for n in range(4)]
    return _backlog(spark, folder, "transactions", [
        {"transaction_id": f"T{n}", "account_id": "A", "amount": decimal.Decimal(600_000), "transaction_date": day, "created_at": day}
        for n, day in enumerate(days)
    ])


def test_alerts_take_a_backlog_of_small_files_in_one_batch(spark, tmp_path):
    stream = stream_table(spark, _payments(spark, tmp_path), "transactions")
    query = alerts.stream_alerts(stream, str(tmp_path / "sink"), str(tmp_path / "ck"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [4]
    assert read_epochs(spark, f"{tmp_path}/sink/alerts", alerts.ALERT_SCHEMA).count() == 4


def test_alert_state_is_saved_as_changes(spark, tmp_path):
    stream = stream_table(spark, _payments(spark, tmp_path), "transactions")
    settings = {name: spark.conf.get(name, None) for name in DISK_STATE}
    alerts.stream_alerts(stream, str(tmp_path / "sink"), str(tmp_path / "ck")).awaitTermination()
    assert list((tmp_path / "ck" / "state").rglob("*.changelog"))
    assert {name: spark.conf.get(name, None) for name in DISK_STATE} == settings
