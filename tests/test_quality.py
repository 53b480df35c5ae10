"""Quality jobs against SQL statements of the same results."""

from __future__ import annotations

import pytest


def test_histogram_of_scores_fills_bins_evenly(spark):
    from ledgerflow.operators.profile import histogram

    scores = spark.range(1000).selectExpr("id / 1000D as score")
    assert [r["count"] for r in histogram(spark, scores, "score", 20).orderBy("bin").collect()] == [50] * 20


def test_histogram_of_fine_decimals_puts_edges_into_the_upper_bin(spark):
    from decimal import Decimal

    from ledgerflow.operators.profile import histogram

    prices = spark.createDataFrame([(Decimal(i) / 10000,) for i in range(9)] + [(None,)], "price decimal(12,4)")
    assert [r["count"] for r in histogram(spark, prices, "price", 4).orderBy("bin").collect()] == [2, 2, 2, 3]


def test_profiles_of_empty_and_single_values(spark):
    from decimal import Decimal

    from ledgerflow.operators.profile import approx_counterparty_counts, describe_amounts, histogram, value_shares

    amounts = "amount decimal(18,2)"
    none = spark.createDataFrame([(None,)], amounts)
    one = spark.createDataFrame([(Decimal("2.50"),), (None,)], amounts)
    assert tuple(describe_amounts(spark, none).first()) == (0, None, None, None, None, None, None, None)
    assert tuple(describe_amounts(spark, one).first()) == (1, 2.5, None, Decimal("2.50"), 2.5, 2.5, 2.5, Decimal("2.50"))
    assert [r["count"] for r in histogram(spark, none, bins=3).orderBy("bin").collect()] == [0, 0, 0]
    assert [r["count"] for r in histogram(spark, one, bins=3).orderBy("bin").collect()] == [1, 0, 0]
    assert value_shares(none, "amount").collect() == []
    pairs = spark.createDataFrame([("a", None), ("b", "x"), ("b", "x"), ("b", "y"), ("b", None)],
                                  "account_id string, counterparty_account_id string")
    assert dict(approx_counterparty_counts(pairs).collect()) == {"a": 0.0, "b": 2.0}
