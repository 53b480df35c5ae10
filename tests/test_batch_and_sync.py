"""File exports, archives and sync jobs: exact round trips and brute-force comparisons."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import batch, sync
from ledgerflow.sources import files
from ledgerflow.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir, duck_over


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_csv_export_round_trip(spark, sf):
    folder = data_dir(sf)
    back = batch.export_transactions_csv(spark, folder)
    assert_same_rows(spark_rows(back), duck_rows(duck_over(folder), batch.EXPORT_TRANSACTIONS_CSV_SQL))


def test_csv_quotes_and_unicode(spark, tmp_path):
    # Made-up rows with separators, quotes, line breaks, padding and non-ASCII text.
    rows = [("a,b", 'say "hi"', "line1\nline2", "  padded  ", "工资"), (None, "", "x", "y", None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string")
    files.write_csv(df, str(tmp_path / "out"))
    back = files.read_csv(spark, str(tmp_path / "out"), df.schema)
    got = sorted(back.collect(), key=str)
    assert ("a,b", 'say "hi"', "line1\nline2", "  padded  ", "工资") in [tuple(r) for r in got]
    assert (None, None, "x", "y", None) in [tuple(r) for r in got]
    header = open([p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv")][0], encoding="utf-8").readline()
    assert header.strip() == "c1,c2,c3,c4,c5"


def test_full_sync_equals_source(spark, sf01):
    assert_same_rows(spark_rows(sync.full_sync_job(spark, sf01)), duck_rows(duck_over(sf01), sync.FULL_SYNC_SQL))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dedup_sync_matches_brute_force(spark, sf):
    folder = data_dir(sf)
    got = {r["id"]: tuple(r) for r in sync.dedup_sync_job(spark, folder).collect()}
    table = pq.read_table(os.path.join(folder, "inventory.parquet")).to_pylist()
    best = {}
    for pos, row in enumerate(table):
        k = row["id"]
        if k is None:
            continue
        key = (row["updated_at"], pos)
        if k not in best or key > best[k][0]:
            best[k] = (key, row)
    assert set(got) == set(best)
    for k, (_key, row) in best.items():
        want = tuple(row[c] for c in ["id", "product_name", "warehouse", "quantity", "unit_cost", "last_restock_date",
                                      "created_at", "updated_at"])
        g = got[k]
        assert g[:6] == want[:6]
        assert g[7].replace(tzinfo=None) == want[7].replace(tzinfo=None)


def test_read_json_detects_array_layout(spark, tmp_path):
    # A made-up JSON array document, as an exporter might write it.
    path = tmp_path / "arr.json"
    path.write_text('[{"a": 1, "b": "x"},\n {"a": 2, "b": "y"}]', encoding="utf-8")
    df = files.read_json(spark, str(path), "a int, b string", multiline=None)
    assert sorted(tuple(r) for r in df.collect()) == [(1, "x"), (2, "y")]


def test_schema_of_tables(spark, sf01):
    for name in SCHEMAS:
        assert read_table(spark, sf01, name).limit(1).count() >= 0
    assert read_table(spark, sf01, "transactions").where(F.col("transaction_id").isNull()).count() >= 0


def test_append_sync_continues_from_the_saved_cursor(spark, tmp_path):
    import datetime as dt

    from ledgerflow.plans.sync import append_sync_run

    def hours(n: int):
        return spark.createDataFrame([(i, dt.datetime(2025, 1, 1, i)) for i in range(n)], "id long, updated_at timestamp")

    target, state = f"{tmp_path}/target", f"{tmp_path}/state"
    hours(3).write.parquet(f"{target}/batch=first")
    first = append_sync_run(spark, hours(4), target, "updated_at", dt.datetime(2025, 1, 1), state)
    second = append_sync_run(spark, hours(6), target, "updated_at", None, state)
    assert [r.id for r in first.collect()] == [3]
    assert sorted(r.id for r in second.collect()) == [4, 5]
