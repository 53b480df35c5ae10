"""Rules and models without a SQL statement: brute force on small made-up rows, error bounds, laws."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import models, rules, sequences
from ledgerflow.operators.features import FEATURE_COLUMNS
from ledgerflow.plans import detection, monitoring
from ledgerflow.plans.common import clean_set

TX_SCHEMA = "transaction_id string, account_id string, transaction_type string, amount decimal(18,2), transaction_date timestamp, is_cross_border boolean"
T0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def _random_payments(seed: int, n: int = 400):
    # Made-up payments for a few accounts, with ties in time and amounts at rule boundaries.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        acc = rnd.choice(["A1", "A2", "A3", "HOT", "HOT", "HOT"])
        minutes = rnd.choice([0, 0, 60, 720, 1440, 1440 * 2]) + rnd.randrange(0, 1440 * 20, 30)
        amt = rnd.choice([40000, 45000, 49999.99, 50000, 100000, 100000.01, 150000, 130000, 500000, 85000, 20000])
        rows.append((f"T{i:05d}", acc, rnd.choice(["TRANSFER", "TRANSFER", "CASH"]), decimal.Decimal(str(amt)),
                     T0 + dt.timedelta(minutes=minutes), rnd.random() < 0.5))
    return rows


def brute_structuring(rows, threshold=50000, hours=24, min_count=3):
    by = {}
    for r in rows:
        if 0.8 * threshold <= float(r[3]) < threshold:
            by.setdefault(r[1], []).append(r)
    out = {}
    for acc, rs in by.items():
        best = None
        for a in rs:
            win = [b for b in rs if a[4] <= b[4] <= a[4] + dt.timedelta(hours=hours)]
            total = sum(b[3] for b in win)
            if len(win) >= min_count and total >= threshold:
                key = (a[4], a[0])
                if best is None or key < best[0]:
                    best = (key, (acc, len(win), total, min(100, 20 * len(win)), a[4], max(b[4] for b in win)))
        if best:
            out[acc] = best[1]
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_structuring_equals_brute_force(spark, seed):
    rows = _random_payments(seed)
    df = spark.createDataFrame(rows, TX_SCHEMA)
    got = {r["account_id"]: (r["account_id"], r["tx_count"], r["total_amount"], r["risk_score"], r["start_time"], r["end_time"])
           for r in sequences.detect_structuring(df).collect()}
    assert got == brute_structuring(rows)


def brute_rapid(rows, hours=2, ratio=0.85, min_amount=100000):
    by = {}
    for r in rows:
        if r[2] == "TRANSFER":
            by.setdefault(r[1], []).append(r)
    out = {}
    for acc, rs in by.items():
        rs.sort(key=lambda r: (r[4], r[0]))
        for a, b in zip(rs, rs[1:]):
            gap = (b[4] - a[4]).total_seconds()
            if gap <= hours * 3600 and a[3] > min_amount and b[3] >= a[3] * decimal.Decimal(str(ratio)):
                out[a[0]] = (b[0], float((b[3] / a[3]).quantize(decimal.Decimal("0.001"), decimal.ROUND_HALF_UP)),
                             float((decimal.Decimal(gap) / 3600).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)))
    return out


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_rapid_flow_equals_brute_force(spark, seed):
    rows = _random_payments(seed, 600)
    df = spark.createDataFrame(rows, TX_SCHEMA)
    got = {r["first_transaction_id"]: (r["second_transaction_id"], r["flow_ratio"], r["time_gap_hours"])
           for r in sequences.detect_rapid_flow(df).collect()}
    assert got == brute_rapid(rows)


def test_rapid_flow_pairs_across_midnight(spark):
    # Made-up pair 30 minutes apart on both sides of midnight UTC.
    rows = [("X1", "A", "TRANSFER", decimal.Decimal("200000"), dt.datetime(2025, 3, 1, 23, 45), False),
            ("X2", "A", "TRANSFER", decimal.Decimal("190000"), dt.datetime(2025, 3, 2, 0, 15), False)]
    got = sequences.detect_rapid_flow(spark.createDataFrame(rows, TX_SCHEMA)).collect()
    assert [(r["first_transaction_id"], r["second_transaction_id"], r["time_gap_hours"]) for r in got] == [("X1", "X2", 0.5)]


def test_cross_border_bursts_equal_brute_force(spark):
    rows = _random_payments(7, 500)
    df = spark.createDataFrame(rows, TX_SCHEMA)
    got = {r["transaction_id"]: r["window_count"] for r in rules.rule_cross_border_burst(df).collect()}
    q = [r for r in rows if r[5] and r[3] >= 100000]
    want = {}
    for a in q:
        n = sum(1 for b in q if b[1] == a[1] and a[4] - dt.timedelta(days=7) <= b[4] <= a[4])
        if n >= 3:
            want[a[0]] = n
    assert got == want


def test_approx_counterparties_within_bounds(spark, sf01):
    approx = {r[0]: r[1] for r in monitoring.approx_counterparty_counts(spark, sf01).collect()}
    exact = {r[0]: r[1] for r in clean_set(spark, sf01).groupBy("account_id").agg(
        F.count_distinct("counterparty_account_id")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n < 10:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.1 * n


def test_approx_quartiles_rank_error(spark, sf01):
    row = monitoring.approx_amount_quartiles(spark, sf01).collect()[0]
    amounts = sorted(r[0] for r in clean_set(spark, sf01).select("amount").collect())
    n = len(amounts)
    for p, v in zip((0.25, 0.5, 0.75), row):
        assert v in set(amounts)
        lo = amounts.index(v)
        hi = n - 1 - amounts[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_isolation_forest_laws(spark):
    # Made-up feature rows: a tight cloud and one account far outside it.
    rnd = random.Random(3)
    rows = [(f"A{i:04d}", *[rnd.gauss(0, 1) for _ in FEATURE_COLUMNS]) for i in range(600)]
    rows.append(("FAR", *[25.0 for _ in FEATURE_COLUMNS]))
    schema = "account_id string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    feats = spark.createDataFrame(rows, schema)
    scored = {}
    for parts in (1, 7):
        f = feats.repartition(parts)
        forest = models.fit_isolation_forest(f, FEATURE_COLUMNS, trees=50, seed=11).collect()
        s = models.score_isolation_forest(spark, f, forest, FEATURE_COLUMNS, sample_size=256)
        flagged, _cut = models.flag_anomalies(s, 0.1)
        scored[parts] = {r["account_id"]: (r["iso_score"], r["iso_anomaly"]) for r in flagged.collect()}
    assert scored[1] == scored[7]
    res = scored[1]
    assert min(res, key=lambda k: res[k][0]) == "FAR"
    share = sum(1 for v in res.values() if v[1] == -1) / len(res)
    assert 0.08 <= share <= 0.12


def test_anomaly_job_flags_about_a_tenth(spark, sf01):
    res = detection.anomaly_model_job(spark, sf01, trees=30).collect()
    share = sum(1 for r in res if r["iso_anomaly"] == -1) / len(res)
    assert 0.08 <= share <= 0.12
    assert all(-1.0 <= r["iso_score"] <= 0.0 for r in res)


def test_classifier_quality_and_split(spark, sf01):
    pred = detection.suspicious_classifier(spark, sf01).collect()
    n = clean_set(spark, sf01).where(F.col("is_suspicious").isNotNull()).count()
    assert 0.19 * n <= len(pred) <= 0.21 * n
    tp = sum(1 for r in pred if r["label"] == 1 and r["prediction"] == 1)
    fp = sum(1 for r in pred if r["label"] == 0 and r["prediction"] == 1)
    fn = sum(1 for r in pred if r["label"] == 1 and r["prediction"] == 0)
    f1 = 2 * tp / (2 * tp + fp + fn)
    assert f1 >= 0.5
    again = {r["transaction_id"] for r in detection.suspicious_classifier(spark, sf01).collect()}
    assert again == {r["transaction_id"] for r in pred}


def test_rule_tuning_counts_accounts_and_hits(spark):
    from ledgerflow.operators.rules import rule_tuning

    # Made-up catalogue: one rule that hits, one that raises nothing, one without labels, one that is off.
    rules = spark.createDataFrame([(1, "A", True), (2, "B", True), (3, "C", True), (4, "D", False)], "rule_id int, scenario_type string, is_active boolean")
    alerts = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (3, "x")], "rule_id int, account_id string")
    clean = spark.createDataFrame([("x", "A"), ("x", "A"), ("z", "A"), ("z", "B"), ("y", None), ("y", "D")], "account_id string, scenario_type string")
    found = {r[0]: tuple(r)[1:] for r in rule_tuning(alerts, rules, clean).collect()}
    assert found == {1: ("A", 3, 2, 2, 1, 0.5, 0.5), 2: ("B", 0, 0, 1, 0, None, 0.0), 3: ("C", 1, 1, 0, 0, 0.0, None)}


def test_an_active_rule_without_a_detector_is_named(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerflow.operators.rules import apply_rule_table
    from ledgerflow.plans.common import clean_set
    from ledgerflow.sources.tables import Tables

    t = Tables(spark, sf001)
    with pytest.raises(ValueError, match="DORMANT_REACTIVATION"):
        apply_rule_table(spark, clean_set(spark, sf001), t.aml_rules.withColumn("is_active", F.lit(True)), t.accounts, t.customers)


def test_rule_tuning_cleans_the_payments_once(spark, sf001, monkeypatch):
    cleaned = []
    clean_set = detection.clean_set
    monkeypatch.setattr(detection, "clean_set", lambda *args: cleaned.append(args) or clean_set(*args))
    assert detection.rule_tuning_job(spark, sf001).count() == 8
    assert len(cleaned) == 1


def test_training_rows_are_spread_over_partitions_of_a_bounded_size(spark):
    from ledgerflow.operators.models import spread_rows

    rows = spark.range(0, 4000, 1, 2).selectExpr("cast(id as string) as transaction_id")
    sizes = spread_rows(rows, 4000, "transaction_id", most=200).rdd.glom().map(len).collect()
    assert len(sizes) == 20 and sum(sizes) == 4000 and max(sizes) < 400
    assert spread_rows(rows, 4000, "transaction_id").rdd.getNumPartitions() == 2
