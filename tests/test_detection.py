"""Sequence rules, features and fused scores against SQL statements of the same results."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from ledgerflow.operators.payment_features import payment_features
from ledgerflow.plans import detection as D
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir, duck_over

CASES = [
    (D.structuring_bursts, D.STRUCTURING_BURSTS_SQL),
    (D.rapid_flows, D.RAPID_FLOWS_SQL),
    (D.daily_series_anomalies, D.DAILY_SERIES_ANOMALIES_SQL),
    (D.account_features, D.ACCOUNT_FEATURES_SQL),
    (D.hybrid_scoring_job, D.HYBRID_SCORING_SQL),
    (D.top_alerts, D.TOP_ALERTS_SQL),
    (D.customer_risk_scores, D.CUSTOMER_RISK_SCORES_SQL),
    (D.score_distribution_job, D.SCORE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck_sf01, query, sql):
    assert_same_rows(spark_rows(query(spark, sf01)), duck_rows(duck_sf01, sql))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payment_features_match_sql(spark, folder):
    expected = duck_rows(duck_over(data_dir(folder)), D.PAYMENT_FEATURES_SQL)
    assert_same_rows(spark_rows(D.payment_features_job(spark, data_dir(folder))), expected)


def test_payment_features_of_a_busy_account(spark):
    """Made-up payments of one account, many with the same time, over some weeks."""
    rng = random.Random(3)
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"T{n}", "A", rng.choice(["B", "C", "D", None]), rng.randrange(1, 9), start + dt.timedelta(hours=12 * rng.randrange(50)), False) for n in range(150)]
    clean = spark.createDataFrame(rows, "transaction_id string, account_id string, counterparty_account_id string, amount int, transaction_date timestamp, is_suspicious boolean")
    clean = clean.withColumn("amount", clean.amount.cast("decimal(18,2)"))
    expected = []
    for name, _, party, amount, at, _ in rows:
        past = [r for r in rows if r[4] < at]
        day, week = ([r for r in past if r[4] >= at - dt.timedelta(days=d)] for d in (1, 7))
        expected.append((
            name, "A", amount, len(day), sum(r[3] for r in day), len(week), sum(r[3] for r in week), len({r[2] for r in week} - {None}),
            (at - max(r[4] for r in past)).total_seconds() / 3600 if past else None, amount * len(past) / sum(r[3] for r in past) if past else None,
            party not in {r[2] for r in past} if party else None, False,
        ))
    for busy in (10, 1000):
        found = payment_features(clean, busy)
        assert_same_rows(spark_rows(found), expected)
        # A frame that slides is summed anew for every payment.
        frames = re.findall(r"RangeFrame, ([^,]*),", found._jdf.queryExecution().optimizedPlan().toString())
        assert frames and set(frames) == {"unboundedpreceding$()"}
