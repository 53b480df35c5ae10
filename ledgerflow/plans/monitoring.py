"""Monitoring jobs over booked transactions: enrichment, profiles, row rules and reports.

Every job takes the Spark session and the folder holding the tables and returns a DataFrame.
The SQL constants state the same results for DuckDB over the same tables; tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import predicates as P
from ledgerflow.operators import profile, rules
from ledgerflow.operators.features import join_customer_context, transfer_context as _transfer_context
from ledgerflow.operators.prepare import enrich_transactions
from ledgerflow.operators.reports import paginate
from ledgerflow.plans.common import clean_set, clean_where
from ledgerflow.sources.tables import read_table

CLEAN_SQL = """
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY created_at, amount, account_id, counterparty_account_id, transaction_type, currency,
               transaction_date, booking_date, channel, purpose, country_origin, country_destination,
               is_cross_border, is_suspicious, scenario_type) AS rn
    FROM transactions
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0)
  WHERE rn = 1)
"""

# The clean set of whole rows: of copies that tie, one with a missing value goes before the others.
WHOLE_CLEAN_SQL = CLEAN_SQL.replace("scenario_type)", "scenario_type NULLS FIRST)")
for _column in ("counterparty_account_id", "booking_date", "purpose", "country_origin", "country_destination", "is_cross_border"):
    WHOLE_CLEAN_SQL = WHOLE_CLEAN_SQL.replace(f"{_column},", f"{_column} NULLS FIRST,")

UTC_HOUR_SQL = "hour(timezone('UTC', transaction_date))"
UTC_DATE_SQL = "CAST(timezone('UTC', transaction_date) AS DATE)"
HIGH_RISK_SQL = "('VG', 'KY', 'PA', 'AE', 'SC', 'BZ', 'CY')"


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated payments with UTC time fields, an amount bucket and risk flags."""
    return enrich_transactions(clean_set(spark, root, ["transaction_date", "country_destination"])).select(
        "transaction_id",
        "account_id",
        "amount",
        "transaction_date",
        "transaction_hour",
        "transaction_day",
        "transaction_month",
        "is_night_time",
        "amount_bucket",
        "is_high_risk_country",
        "is_structuring_candidate",
    )


ENRICHED_TRANSACTIONS_SQL = CLEAN_SQL + f"""
SELECT transaction_id, account_id, amount, transaction_date,
       {UTC_HOUR_SQL} AS transaction_hour, {UTC_DATE_SQL} AS transaction_day,
       strftime(timezone('UTC', transaction_date), '%Y-%m') AS transaction_month,
       {UTC_HOUR_SQL} <= 5 AS is_night_time,
       CASE WHEN amount < 10000 THEN 'SMALL' WHEN amount < 50000 THEN 'MEDIUM'
            WHEN amount < 500000 THEN 'LARGE' ELSE 'VERY_LARGE' END AS amount_bucket,
       country_destination IN {HIGH_RISK_SQL} AS is_high_risk_country,
       amount >= 45000 AND amount < 50000 AS is_structuring_candidate
FROM clean
"""


def account_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-account volume, spread, cross-border and night activity, counterparties and active days."""
    return profile.account_stats(
        clean_set(spark, root, ["counterparty_account_id", "transaction_date", "is_cross_border", "country_destination"])
    )


ACCOUNT_STATS_SQL = CLEAN_SQL + f"""
SELECT account_id, count(*) AS tx_count, sum(amount) AS total_amount, avg(amount)::DOUBLE AS avg_amount,
       max(amount) AS max_amount, min(amount) AS min_amount, stddev_samp(amount) AS stddev_amount,
       count(*) FILTER (WHERE is_cross_border) AS cross_border_count,
       count(*) FILTER (WHERE {UTC_HOUR_SQL} <= 5) AS night_tx_count,
       count(DISTINCT counterparty_account_id) AS counterparty_diversity,
       count(DISTINCT {UTC_DATE_SQL}) AS active_days,
       count(*) FILTER (WHERE amount >= 45000 AND amount < 50000) AS structuring_candidates,
       count(*) FILTER (WHERE country_destination IN {HIGH_RISK_SQL}) AS high_risk_country_count,
       (count(*) FILTER (WHERE is_cross_border)) / count(*) AS cross_border_ratio,
       (count(*) FILTER (WHERE {UTC_HOUR_SQL} <= 5)) / count(*) AS night_tx_ratio,
       count(*) / count(DISTINCT {UTC_DATE_SQL}) AS avg_daily_tx
FROM clean GROUP BY account_id
"""


def account_windows(spark: SparkSession, root: str) -> DataFrame:
    """Payment count, total and distinct counterparties per account and UTC day window."""
    return profile.account_windows(clean_set(spark, root, ["counterparty_account_id", "transaction_date"]), "24 hours")


ACCOUNT_WINDOWS_SQL = CLEAN_SQL + f"""
SELECT account_id, timezone('UTC', {UTC_DATE_SQL}::TIMESTAMP) AS window_start,
       timezone('UTC', {UTC_DATE_SQL}::TIMESTAMP + INTERVAL 1 DAY) AS window_end,
       count(*) AS window_tx_count, sum(amount) AS window_total_amount,
       count(DISTINCT counterparty_account_id) AS window_counterparty_count
FROM clean GROUP BY account_id, {UTC_DATE_SQL}
"""


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, cleaned and enriched, and alerts raised by the four row rules.

    Rows read is a plain count of the table (answered from file metadata); the clean count and the
    alert count come from one aggregate over the clean set. Rows without an id never enter the
    deduplication, so they cannot pile up in one task.
    """
    rows_read = read_table(spark, root, "transactions").count()
    clean = clean_set(spark, root, ["transaction_date", "country_destination"])
    kept, alerts = clean.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.size(P.matched_rules())), F.lit(0)).cast("long")
    ).collect()[0]
    return spark.createDataFrame(
        [(rows_read, kept, kept, alerts)], "rows_read long, rows_cleaned long, rows_enriched long, alerts long"
    )


STAGE_COUNTS_SQL = CLEAN_SQL + f"""
SELECT (SELECT count(*) FROM transactions) AS rows_read,
       (SELECT count(*) FROM clean) AS rows_cleaned,
       (SELECT count(*) FROM clean) AS rows_enriched,
       (SELECT coalesce(sum((amount > 500000)::INT + (amount >= 45000 AND amount < 50000)::INT
               + ({UTC_HOUR_SQL} <= 5 AND amount > 100000)::INT
               + coalesce((country_destination IN {HIGH_RISK_SQL})::INT, 0)), 0) FROM clean) AS alerts
"""


def describe_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of clean payment amounts."""
    return profile.describe_amounts(spark, clean_set(spark, root, []).select("amount"))


DESCRIBE_AMOUNTS_SQL = CLEAN_SQL + """
SELECT count(amount) AS n, avg(amount)::DOUBLE AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
       quantile_cont(amount::DOUBLE, 0.75) AS p75, max(amount) AS max
FROM clean
"""


def amount_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of clean payment amounts, 50 bins from the minimum to the maximum."""
    return profile.histogram(spark, clean_set(spark, root, []).select("amount"), "amount", bins)


AMOUNT_HISTOGRAM_SQL = CLEAN_SQL + """
, b AS (SELECT min(amount) AS lo, max(amount) AS hi FROM clean),
bins AS (SELECT range::INT AS bin FROM range(50)),
c AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE least(((CAST(round(amount * 100) AS BIGINT) - CAST(round(b.lo * 100) AS BIGINT)) * 50)
                         // CAST(round((b.hi - b.lo) * 100) AS BIGINT), 49) END AS bin,
         count(*) AS cnt
  FROM clean, b GROUP BY 1)
SELECT bins.bin, b.lo::DOUBLE + bins.bin * (b.hi::DOUBLE - b.lo::DOUBLE) / 50 AS lower,
       b.lo::DOUBLE + (bins.bin + 1) * (b.hi::DOUBLE - b.lo::DOUBLE) / 50 AS upper,
       coalesce(c.cnt, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments and their total per UTC hour of day."""
    return profile.time_profile(clean_set(spark, root, ["transaction_date"]), "hour")


HOURLY_PROFILE_SQL = CLEAN_SQL + f"""
SELECT {UTC_HOUR_SQL} AS hour, count(*) AS tx_count, sum(amount) AS total_amount FROM clean GROUP BY 1
"""


def value_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage share of each transaction type among clean payments."""
    return profile.value_shares(clean_set(spark, root, ["transaction_type"]), "transaction_type")


VALUE_SHARES_SQL = CLEAN_SQL + """
SELECT transaction_type, count(*) AS tx_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM clean WHERE transaction_type IS NOT NULL GROUP BY transaction_type
"""


def threshold_bunching(spark: SparkSession, root: str) -> DataFrame:
    """Whether clean payments bunch just below the 50,000 reporting line."""
    return profile.threshold_bunching(clean_set(spark, root, []))


THRESHOLD_BUNCHING_SQL = CLEAN_SQL + """
SELECT near_count, below_count, near_count / greatest(below_count, 1) AS ratio,
       near_count > 1.5 * below_count AS is_bunching
FROM (SELECT count(*) FILTER (WHERE amount >= 45000 AND amount < 50000) AS near_count,
             count(*) FILTER (WHERE amount >= 40000 AND amount < 45000) AS below_count FROM clean)
"""


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of labelled clean payments: total, normal, suspicious and per scenario."""
    return profile.label_summary(spark, clean_set(spark, root, ["is_suspicious", "scenario_type"]))


LABEL_SUMMARY_SQL = CLEAN_SQL + """
SELECT 'TOTAL' AS label, count(*) AS tx_count FROM clean
UNION ALL SELECT 'NORMAL', count(*) FROM clean WHERE is_suspicious = false HAVING count(*) > 0
UNION ALL SELECT 'SUSPICIOUS', count(*) FROM clean WHERE is_suspicious = true HAVING count(*) > 0
UNION ALL SELECT scenario_type, count(*) FROM clean WHERE scenario_type IS NOT NULL GROUP BY scenario_type
"""


def approx_counterparty_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counterparty count per account."""
    return profile.approx_counterparty_counts(clean_set(spark, root, ["counterparty_account_id"]))


def approx_amount_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of clean payment amounts from a one-pass quantile sketch."""
    return profile.approx_quartiles(clean_set(spark, root, []), "amount")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support of the four transaction rules against the labels."""
    clean = clean_set(spark, root, ["transaction_date", "country_destination", "is_suspicious"])
    scored = clean.select(
        F.col("is_suspicious").alias("label"), (F.size(P.matched_rules()) > 0).alias("prediction")
    )
    return profile.classification_metrics(scored, "label", "prediction")


CLASSIFICATION_METRICS_SQL = CLEAN_SQL + f"""
, j AS (SELECT is_suspicious AS label,
               (amount > 500000 OR (amount >= 45000 AND amount < 50000)
                OR ({UTC_HOUR_SQL} <= 5 AND amount > 100000)
                OR coalesce(country_destination IN {HIGH_RISK_SQL}, false)) AS pred FROM clean),
m AS (SELECT count(*) FILTER (WHERE pred AND label) AS tt, count(*) FILTER (WHERE pred AND NOT label) AS ft,
             count(*) FILTER (WHERE NOT pred AND label) AS tf, count(*) FILTER (WHERE NOT pred AND NOT label) AS ff
      FROM j),
r AS (SELECT false AS class, ff AS tp, tf AS fp, ft AS fn, ff + ft AS support FROM m
      UNION ALL SELECT true, tt, ft, tf, tt + tf FROM m)
SELECT class, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
            THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1,
       support
FROM r
"""


def large_amount_scores(spark: SparkSession, root: str) -> DataFrame:
    """Payments above 500,000 scored in proportion to their size."""
    return rules.score_large_amount(clean_where(spark, root, P.is_large("amount"), []))


LARGE_AMOUNT_SCORES_SQL = CLEAN_SQL + """
SELECT transaction_id, account_id, amount, 'LARGE_AMOUNT' AS rule_name,
       least(100.0, amount::DOUBLE / 500000.0 * 50.0) AS risk_score
FROM clean WHERE amount > 500000
"""


def cross_border_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Large cross-border payments that are at least the third such payment within seven days."""
    qualifying = (F.col("is_cross_border") == F.lit(True)) & (F.col("amount") >= F.lit(100_000))
    return rules.rule_cross_border_burst(clean_where(spark, root, qualifying, ["transaction_date", "is_cross_border"]))


CROSS_BORDER_BURSTS_SQL = CLEAN_SQL + """
, q AS (SELECT * FROM clean WHERE is_cross_border AND amount >= 100000)
SELECT * FROM (
  SELECT a.transaction_id, a.account_id, a.amount, a.transaction_date,
         (SELECT count(*) FROM q b WHERE b.account_id = a.account_id
            AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 168 HOUR AND a.transaction_date) AS window_count
  FROM q a) WHERE window_count >= 3
"""


def new_account_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments of at least 300,000 made within thirty days of the account's opening."""
    large = clean_where(spark, root, F.col("amount") >= F.lit(300_000), ["transaction_date"])
    return rules.rule_new_account(large, read_table(spark, root, "accounts"))


NEW_ACCOUNT_PAYMENTS_SQL = CLEAN_SQL + f"""
SELECT c.transaction_id, c.account_id, c.amount, a.open_date,
       ({UTC_DATE_SQL} - CAST(timezone('UTC', a.open_date) AS DATE))::INT AS days_since_open
FROM clean c JOIN accounts a USING (account_id)
WHERE c.amount >= 300000
  AND ({UTC_DATE_SQL} - CAST(timezone('UTC', a.open_date) AS DATE)) BETWEEN 0 AND 30
"""


def shell_company_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Company accounts moving at least 5,000,000 without any salary payment."""
    return rules.rule_shell_company(
        clean_set(spark, root, ["purpose"]), read_table(spark, root, "accounts"), read_table(spark, root, "customers")
    )


SHELL_COMPANY_ACCOUNTS_SQL = CLEAN_SQL + r"""
SELECT c.account_id, a.customer_id, count(*) AS tx_count, sum(c.amount) AS total_amount
FROM clean c JOIN accounts a USING (account_id) JOIN customers u ON u.customer_id = a.customer_id
WHERE u.customer_type = 'COMPANY'
GROUP BY c.account_id, a.customer_id
HAVING sum(c.amount) >= 5000000
   AND count(*) FILTER (WHERE lower(regexp_replace(c.purpose, '^\s+|\s+$', '', 'g')) = 'salary'
                          OR c.purpose = '工资') = 0
"""


def income_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments larger than the paying customer's declared annual income."""
    return rules.rule_income_mismatch(
        clean_set(spark, root, []), read_table(spark, root, "accounts"), read_table(spark, root, "customers")
    )


INCOME_MISMATCH_SQL = CLEAN_SQL + """
SELECT c.transaction_id, c.account_id, a.customer_id, c.amount, u.annual_income
FROM clean c JOIN accounts a USING (account_id) JOIN customers u ON u.customer_id = a.customer_id
WHERE u.annual_income IS NOT NULL AND c.amount > u.annual_income
"""


def _rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments that meet at least one row rule (only their copies are deduplicated)."""
    return clean_where(spark, root, F.size(P.matched_rules()) > 0, ["transaction_date", "country_destination"])


def rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The four transaction rules over the clean set: one alert per transaction and rule met."""
    return rules.rule_alerts(_rule_hits(spark, root))


RULE_ALERTS_SQL = CLEAN_SQL + f"""
SELECT transaction_id, account_id, amount, 'LARGE_AMOUNT' AS scenario_type, 'RULE' AS detection_method,
       'HIGH' AS alert_level FROM clean WHERE amount > 500000
UNION ALL SELECT transaction_id, account_id, amount, 'STRUCTURING', 'RULE', 'HIGH' FROM clean
  WHERE amount >= 45000 AND amount < 50000
UNION ALL SELECT transaction_id, account_id, amount, 'NIGHT_TIME', 'RULE', 'MEDIUM' FROM clean
  WHERE {UTC_HOUR_SQL} <= 5 AND amount > 100000
UNION ALL SELECT transaction_id, account_id, amount, 'CROSS_BORDER', 'RULE', 'HIGH' FROM clean
  WHERE country_destination IN {HIGH_RISK_SQL}
"""


def suspicious_reports(spark: SparkSession, root: str) -> DataFrame:
    """Rule alerts turned into case reports weighted by the active rule catalogue."""
    alerts = rules.rule_alerts(_rule_hits(spark, root))
    return rules.suspicious_reports(alerts, read_table(spark, root, "aml_rules"))


def report_page(spark: SparkSession, root: str, page: int = 2, size: int = 10) -> DataFrame:
    """Page 2 of ten clean payments sorted by amount, largest first."""
    clean = clean_set(spark, root, []).select("transaction_id", "account_id", "amount")
    return paginate(clean, "amount", "transaction_id", page, size, "desc").select(
        "position", "transaction_id", "account_id", "amount"
    )


REPORT_PAGE_SQL = CLEAN_SQL + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY amount DESC, transaction_id) AS position, transaction_id, account_id, amount
  FROM clean) WHERE position BETWEEN 11 AND 20
"""


def customer_context(spark: SparkSession, root: str) -> DataFrame:
    """Every payment with account type, customer risk level and income."""
    return join_customer_context(
        read_table(spark, root, "transactions"), read_table(spark, root, "accounts"), read_table(spark, root, "customers")
    )


CUSTOMER_CONTEXT_SQL = """
SELECT t.transaction_id, t.account_id, t.amount, t.transaction_date, a.account_type, a.customer_id,
       c.risk_level AS customer_risk, c.annual_income
FROM transactions t JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id
"""


def transfer_context(spark: SparkSession, root: str) -> DataFrame:
    """Payments with a counterparty, with the sending customer's name and risk level."""
    return _transfer_context(
        read_table(spark, root, "transactions"), read_table(spark, root, "accounts"), read_table(spark, root, "customers")
    )


TRANSFER_CONTEXT_SQL = """
SELECT t.transaction_id, t.account_id, t.counterparty_account_id, t.amount, t.transaction_date,
       c.customer_name, c.risk_level
FROM transactions t JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id
WHERE t.counterparty_account_id IS NOT NULL
"""


SUSPICIOUS_REPORTS_SQL = CLEAN_SQL + f""", alerts AS (
  {RULE_ALERTS_SQL[len(CLEAN_SQL):]}
), w AS (SELECT scenario_type, max_by(risk_weight, rule_id) AS risk_weight FROM aml_rules WHERE is_active GROUP BY 1)
SELECT sha256(a.transaction_id || '|' || a.scenario_type || '|' || a.detection_method) AS report_id, a.transaction_id,
       a.scenario_type, a.detection_method, CAST(w.risk_weight * 100 AS DECIMAL(5,2)) AS risk_score, a.alert_level,
       'NEW' AS status,
       printf('%s alert by %s on account %s for amount %s', a.scenario_type, a.detection_method, a.account_id,
              CAST(a.amount AS VARCHAR)) AS description
FROM alerts a LEFT JOIN w USING (scenario_type)
"""
