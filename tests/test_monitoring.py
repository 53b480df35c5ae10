"""Monitoring jobs against the same results stated in SQL and run by DuckDB."""

from __future__ import annotations

import pytest

from ledgerflow.plans import monitoring as M
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (M.enriched_transactions, M.ENRICHED_TRANSACTIONS_SQL),
    (M.account_stats, M.ACCOUNT_STATS_SQL),
    (M.account_windows, M.ACCOUNT_WINDOWS_SQL),
    (M.stage_counts, M.STAGE_COUNTS_SQL),
    (M.describe_amounts, M.DESCRIBE_AMOUNTS_SQL),
    (M.amount_histogram, M.AMOUNT_HISTOGRAM_SQL),
    (M.hourly_profile, M.HOURLY_PROFILE_SQL),
    (M.value_shares, M.VALUE_SHARES_SQL),
    (M.threshold_bunching, M.THRESHOLD_BUNCHING_SQL),
    (M.label_summary, M.LABEL_SUMMARY_SQL),
    (M.classification_metrics, M.CLASSIFICATION_METRICS_SQL),
    (M.large_amount_scores, M.LARGE_AMOUNT_SCORES_SQL),
    (M.cross_border_bursts, M.CROSS_BORDER_BURSTS_SQL),
    (M.new_account_payments, M.NEW_ACCOUNT_PAYMENTS_SQL),
    (M.shell_company_accounts, M.SHELL_COMPANY_ACCOUNTS_SQL),
    (M.income_mismatch, M.INCOME_MISMATCH_SQL),
    (M.rule_alerts, M.RULE_ALERTS_SQL),
    (M.suspicious_reports, M.SUSPICIOUS_REPORTS_SQL),
    (M.report_page, M.REPORT_PAGE_SQL),
    (M.customer_context, M.CUSTOMER_CONTEXT_SQL),
    (M.transfer_context, M.TRANSFER_CONTEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck_sf01, query, sql):
    assert_same_rows(spark_rows(query(spark, sf01)), duck_rows(duck_sf01, sql))


def test_describe_columns_matches_single_column(spark, sf01):
    from ledgerflow.operators import profile
    from ledgerflow.plans.common import clean_set

    clean = clean_set(spark, sf01, [])
    both = profile.describe_columns(spark, clean, ["amount"]).collect()[0]
    one = M.describe_amounts(spark, sf01).collect()[0]
    assert both["n"] == one["n"] and abs(both["p50"] - one["p50"]) < 1e-9


def test_account_stats_count_distinct_values_apart_from_the_totals(spark):
    from ledgerflow.operators.profile import account_stats

    rows = [("a", "x", "2025-01-01 10:00:00"), ("a", "x", "2025-01-01 11:00:00"), ("a", "y", "2025-01-02 10:00:00"), ("a", None, None),
            ("b", None, None), (None, "x", "2025-01-01 10:00:00")]
    tx = spark.createDataFrame(rows, "account_id string, counterparty_account_id string, at string").selectExpr(
        "*", "cast(at as timestamp) as transaction_date", "cast(1 as decimal(18,2)) as amount", "true as is_cross_border", "'VG' as country_destination")
    stats = account_stats(tx)
    found = {r.account_id: (r.tx_count, r.counterparty_diversity, r.active_days, r.avg_daily_tx) for r in stats.collect()}
    assert found == {"a": (4, 2, 2, 2.0), "b": (1, 0, 0, None), None: (1, 1, 1, 1.0)}
    # No row is copied together with the buffers of all other aggregates.
    assert "Expand" not in stats._jdf.queryExecution().executedPlan().toString()
