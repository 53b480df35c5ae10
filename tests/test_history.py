"""Histories and incremental loads: equal to SQL over everything, however the input is split."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import history
from ledgerflow.operators.medians import group_medians
from ledgerflow.plans import replication as R
from ledgerflow.plans import sync as S
from ledgerflow.session import work_dir
from ledgerflow.sources import incremental
from ledgerflow.sources.partitions import PartitionStore
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir, duck_over

CASES = [
    (R.order_history_job, R.ORDER_HISTORY_SQL),
    (R.order_fulfilment_job, R.ORDER_FULFILMENT_SQL),
    (R.order_reconciliation_job, R.ORDER_RECONCILIATION_SQL),
    (S.incremental_load_job, S.INCREMENTAL_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    assert_same_rows(spark_rows(query(spark, data_dir(folder))), duck_rows(duck_over(data_dir(folder)), sql))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_of_the_log_gives_the_same_history(spark, sf001, seed, monkeypatch):
    monkeypatch.setattr(history, "BLOCK", 50)  # several blocks, of which a load touches some
    events = history.change_events(R._log(spark, sf001), R.ORDERS, ["status", "total_amount"]).persist()
    whole = {tuple(r) for r in R.order_history_job(spark, sf001).collect()}
    store = PartitionStore(spark, work_dir(spark, "split_history"))
    loads = F.pmod(F.xxhash64(F.lit(seed), "id", "position"), F.lit(3))
    for number in (0, 1, 1, 2, 0):  # some loads are repeated
        history.load_history(store, events.where(loads == number), f"{len(store._commits()):03d}")
    found = history.read_history(store, R.ORDER_EVENTS).select("id", "version", "status", "total_amount", "valid_from", "valid_to", "is_current")
    assert {tuple(r) for r in found.collect()} == whole
    events.unpersist()


def test_a_small_load_rewrites_its_own_blocks_only(spark, monkeypatch):
    monkeypatch.setattr(history, "BLOCK", 10)
    schema = R.ORDER_EVENTS
    store = PartitionStore(spark, work_dir(spark, "history_blocks"))
    first = [(i, i, "r", 1000, "new", Decimal(1)) for i in range(30)]
    before = history.load_history(store, spark.createDataFrame(first, schema), "1").tables["history"]
    after = history.load_history(store, spark.createDataFrame([(12, 99, "d", 5000, None, None)], schema), "2").tables["history"]
    assert {b for b in after if after[b] != before[b]} == {"1"}
    closed = history.read_history(store, schema).where("id = 12").first()
    assert not closed["is_current"] and closed["valid_to"] - closed["valid_from"] == dt.timedelta(seconds=4)


def test_stays_of_an_order(spark):
    # Made-up history: a snapshot, an unchanged status, a delete, a new start with the old status, and a missing status.
    rows = [(1, 1, "r", 0, "new"), (1, 2, "u", 3_600_000, "new"), (1, 3, "u", 7_200_000, "paid"), (1, 5, "d", 9_000_000, None),
            (1, 8, "c", 9_000_001, "paid"), (1, 9, "u", 12_600_001, None), (1, 10, "u", 12_600_001, None)]
    stays = history.status_stays(spark.createDataFrame(rows, "id long, position long, op string, ts_ms long, status string"))
    assert {tuple(r)[1:] for r in stays.collect()} == {
        ("new", "MOVED", "paid", None), ("paid", "DELETED", None, 0.5), ("paid", "MOVED", None, 1.0), (None, "OPEN", None, None),
    }


def test_group_medians_equal_plain_ones(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 2.0, 2.0, rng.uniform(-5, 50)])) for _ in range(999)] + [("one", 7.25), ("none", None)]
    plain = defaultdict(list)
    for key, value in rows:
        if value is not None:
            plain[key].append(value)
    found = dict(map(tuple, group_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()))
    assert found == {k: pytest.approx(statistics.median(v)) for k, v in plain.items()}


def payment(number: int, loaded: str, paid: str, amount: int = 5, account: str = "a") -> tuple:
    return (f"t{number}", account, Decimal(amount), *(dt.datetime.fromisoformat(f"{d}T12:00:00+00:00") for d in (paid, loaded)))


PAID = "transaction_id string, account_id string, amount decimal(18,2), transaction_date timestamp, created_at timestamp"


def test_late_payments_rewrite_only_their_days(spark):
    rows = [payment(1, "2025-01-05", "2025-01-05"), payment(2, "2025-01-06", "2025-01-06"), payment(3, "2025-02-03", "2025-01-05", account="b"),
            payment(2, "2025-02-04", "2025-01-20", 1), payment(4, "2025-02-04", "2025-02-04")]
    source = spark.createDataFrame(rows, PAID)
    store = PartitionStore(spark, work_dir(spark, "late_payments"))
    january = incremental.load_month(store, source, "2025-01").tables["summary"]
    february = incremental.load_month(store, source, "2025-02").tables["summary"]
    assert {d for d in february if february[d] != january.get(d)} == {"2025-01-05", "2025-02-04"}

    def summary():
        return {str(r[0]): tuple(r)[1:] for r in store.read(store.state(), "summary", incremental.SUMMARY).collect()}

    expected = {"2025-01-05": (2, 10, 2, "2025-02"), "2025-01-06": (1, 5, 1, "2025-01"), "2025-02-04": (1, 5, 1, "2025-02")}
    assert summary() == expected
    # Neither a repeated run nor one that failed before its commit changes what readers see.
    incremental.load_month(store, source, "2025-02")
    incremental.load_month(store, source, "2025-01")
    store.write(source.withColumn("tx_day", F.lit("2025-01-05")), F.col("tx_day"))
    assert summary() == expected
    once = PartitionStore(spark, work_dir(spark, "late_payments"))
    incremental.load_month(once, source, "2025-02")
    assert {str(r[0]): tuple(r)[1:4] for r in once.read(once.state(), "summary", incremental.SUMMARY).collect()} == {d: v[:3] for d, v in expected.items()}


def test_loading_nothing(spark):
    store = PartitionStore(spark, work_dir(spark, "no_payments"))
    assert incremental.load_all(store, spark.createDataFrame([], PAID)).count() == 0
