"""Change-log jobs against SQL statements of the same results, plus round-trip laws."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import replication as R
from ledgerflow.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (R.latest_versions, R.LATEST_VERSIONS_SQL),
    (R.apply_changes, R.APPLY_CHANGES_SQL),
    (R.dead_letters, R.DEAD_LETTERS_SQL),
    (R.route_topics, R.ROUTE_TOPICS_SQL),
    (R.monthly_index_names, R.MONTHLY_INDEX_NAMES_SQL),
    (R.filter_change_topics, R.FILTER_CHANGE_TOPICS_SQL),
    (R.order_wide, R.ORDER_WIDE_SELECT_SQL),
    (R.daily_category_revenue, R.DAILY_CATEGORY_REVENUE_SQL),
    (R.purchase_wide, R.PURCHASE_WIDE_SQL),
    (R.project_change_tables, R.PROJECT_CHANGE_TABLES_SQL),
    (R.cache_export_job, R.CACHE_EXPORT_SQL),
    (R.warehouse_load_job, R.WAREHOUSE_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck_sf01, query, sql):
    assert_same_rows(spark_rows(query(spark, sf01)), duck_rows(duck_sf01, sql))


def test_archives_round_trip(spark, sf01):
    log = read_table(spark, sf01, "change_log")
    hourly = R.change_archive_job(spark, sf01)
    assert hourly.drop("dt", "hour").exceptAll(log).count() == 0
    assert log.exceptAll(hourly.drop("dt", "hour")).count() == 0
    daily = R.parquet_archive_job(spark, sf01)
    assert daily.drop("year", "month", "day").exceptAll(log).count() == 0
    assert daily.count() == log.count()


def _small_archive(spark, sf01, tmp_path):
    from ledgerflow.sources import archive

    small = str(tmp_path / "small")
    archive.archive_parquet(read_table(spark, sf01, "change_log").repartition(8), small, max_records=100)
    return small


def test_compaction_file_counts(spark, sf01, tmp_path):
    small = _small_archive(spark, sf01, tmp_path)
    res = R.compact_archive_run(spark, small, str(tmp_path / "live"), rows_per_file=50_000).collect()
    log = read_table(spark, sf01, "change_log")
    assert sum(r["row_count"] for r in res) == log.count()
    for r in res:
        assert r["file_count"] == -(-r["row_count"] // 50_000)


def test_unwrap_changes_keeps_tombstones(spark, sf01):
    rows = R.unwrap_changes(spark, sf01)
    log = read_table(spark, sf01, "change_log").where(F.col("topic") == R.ORDERS)
    tombs = log.where(F.col("value").isNull()).select("partition", "offset").distinct().count()
    assert rows.where("is_tombstone").count() == tombs
    assert rows.where("is_deleted").where(F.col("id").isNull()).count() == 0


def test_snapshot_then_changes_equals_current_state(spark, sf01):
    rebuilt = R.snapshot_then_changes(spark, sf01)
    current = R._state(spark, sf01, R.PURCHASES).select(rebuilt.columns)
    assert rebuilt.exceptAll(current).count() == 0 and current.exceptAll(rebuilt).count() == 0


def test_evolve_schema_fills_new_column(spark, sf01):
    merged = R.evolve_schema(spark, sf01)
    assert merged.columns == ["partition", "offset", "id", "status", "total_amount", "updated_at", "coupon_code"]
    assert merged.count() == merged.select("partition", "offset").distinct().count()


def test_documents(spark, sf01):
    docs = R.unwrap_documents(spark, sf01)
    assert docs.count() > 0 and docs.where(F.col("doc_id").isNull()).count() == 0
    flat = R.flatten_documents(spark, sf01)
    assert flat.count() == flat.select("_id_oid").distinct().count()
    search = R.search_export_job(spark, sf01)
    assert search.count() == search.select("index_name", "doc_id").distinct().count()


def test_current_documents_follow_the_last_change_of_each_key(spark):
    from ledgerflow.operators import cdc

    def change(op, path):  # made-up records of a document store
        return json.dumps({"op": op, "after": json.dumps({"path": path}) if path else None})

    log = spark.createDataFrame(
        [
            ("logs", "a", change("c", "/old"), 0, 1), ("logs", "a", change("u", "/new"), 0, 2),
            ("logs", "b", change("c", "/gone"), 0, 3), ("logs", "b", change("d", None), 0, 4), ("logs", "b", None, 0, 5),
            ("logs", "c", change("c", "/kept"), 0, 6), ("logs", "c", '{"op": "u", "aft', 0, 7), ("other", "d", change("c", "/x"), 0, 8),
        ],
        "topic string, key string, value string, partition int, offset bigint",
    )
    found = cdc.current_documents(log, "logs", "path string")
    assert sorted(r["path"] for r in found.collect()) == ["/kept", "/new"]


def test_apply_changes_to_a_table_equals_replaying_the_log(spark, sf01):
    from ledgerflow.operators import cdc

    log = read_table(spark, sf01, "change_log").where(F.col("topic") == R.PRODUCTS)
    cut = log.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset)")).collect()[0][0]
    first = log.where(F.col("offset") <= cut)
    table = cdc.current_state(first, R.PRODUCTS).drop("op")
    # The second half, with a replay of a few records of the first half.
    rest = log.where(F.col("offset") > cut).unionByName(first.limit(20))
    applied = cdc.apply_changes(table, rest, R.PRODUCTS)
    want = cdc.current_state(log, R.PRODUCTS).drop("op")
    cols = applied.columns
    assert applied.exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(applied).count() == 0


def test_unwrap_changes_drop_mode(spark, sf01):
    from ledgerflow.operators import cdc

    rows = cdc.unwrap_changes(read_table(spark, sf01, "change_log"), R.ORDERS, ["id", "status"], deletes="drop")
    assert rows.where("is_deleted OR is_tombstone").count() == 0
    assert rows.count() > 0


def test_read_changes_filters_topics(spark, sf01):
    from ledgerflow.sources.changes import read_changes
    from ledgerflow.sources.tables import table_path

    df = read_changes(spark, table_path(sf01, "change_log"), topics=[R.USERS])
    assert df.select("topic").distinct().collect()[0][0] == R.USERS


def test_evolve_schema_rules(spark):
    from ledgerflow.operators import cdc

    # Made-up batches: an added column, a wider number, and a column that changes type.
    a = spark.createDataFrame([(1, "x")], "id bigint, status string")
    b = spark.createDataFrame([(2, "y", "C1", 2.5)], "id int, status string, coupon_code string, amount double")
    merged = cdc.evolve_schema(a, b)
    assert merged.where("coupon_code IS NULL").count() == 1 and merged.count() == 2
    bad = spark.createDataFrame([("3", "z")], "id string, status string")
    with pytest.raises(TypeError, match="id"):
        cdc.evolve_schema(a, bad)
