"""Detection jobs: sequence rules, behavioural features, fused scores and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timefields import utc_hour
from ledgerflow.operators import features as feat
from ledgerflow.operators import models, scoring, sequences
from ledgerflow.operators.payment_features import payment_features
from ledgerflow.operators.profile import alert_summary, classification_metrics, histogram
from ledgerflow.operators.rules import rule_tuning, score_large_amount
from ledgerflow.plans.common import clean_set, clean_where
from ledgerflow.plans.monitoring import CLEAN_SQL, UTC_DATE_SQL, UTC_HOUR_SQL, WHOLE_CLEAN_SQL
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import read_table


def structuring_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each account's first burst of at least three payments just under 50,000 within 24 hours."""
    near = (F.col("amount") >= F.lit(40_000)) & (F.col("amount") < F.lit(50_000))
    return sequences.detect_structuring(clean_where(spark, root, near, ["transaction_date"])).drop("first_transaction_id")


STRUCTURING_BURSTS_SQL = CLEAN_SQL + """
, c AS (SELECT * FROM clean WHERE amount >= 40000 AND amount < 50000),
w AS (SELECT a.account_id, a.transaction_id, a.transaction_date AS t, count(*) AS n, sum(b.amount) AS total,
             max(b.transaction_date) AS end_time
      FROM c a JOIN c b ON a.account_id = b.account_id
       AND b.transaction_date BETWEEN a.transaction_date AND a.transaction_date + INTERVAL 24 HOUR
      GROUP BY 1, 2, 3),
q AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY t, transaction_id) AS rn
      FROM w WHERE n >= 3 AND total >= 50000)
SELECT account_id, 'STRUCTURING' AS rule_name, n AS tx_count, total AS total_amount,
       least(100, 20 * n)::INT AS risk_score, t AS start_time, end_time
FROM q WHERE rn = 1
"""


def rapid_flows(spark: SparkSession, root: str) -> DataFrame:
    """Large transfers followed within two hours by a comparable or larger transfer."""
    return sequences.detect_rapid_flow(clean_set(spark, root, ["transaction_type", "transaction_date"])).drop("first_time")


RAPID_FLOWS_SQL = CLEAN_SQL + """
, t AS (SELECT account_id, transaction_id, transaction_date, amount,
               lead(transaction_id) OVER w AS nid, lead(transaction_date) OVER w AS nts, lead(amount) OVER w AS namt
        FROM clean WHERE transaction_type = 'TRANSFER'
        WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)),
p AS (SELECT *, CAST(amount * 100 AS HUGEINT) AS a, CAST(namt * 100 AS HUGEINT) AS b,
             epoch_us(nts) - epoch_us(transaction_date) AS gap
      FROM t WHERE nid IS NOT NULL)
SELECT account_id, transaction_id AS first_transaction_id, nid AS second_transaction_id, 'RAPID_FLOW' AS rule_name,
       amount AS in_amount, namt AS out_amount,
       ((2000 * b + a) // (2 * a)) / 1000.0 AS flow_ratio,
       ((200 * CAST(gap AS HUGEINT) + 3600000000) // 7200000000) / 100.0 AS time_gap_hours,
       least(100.0, 100.0 * b::DOUBLE / a::DOUBLE) AS risk_score
FROM p WHERE gap <= 7200000000 AND amount > 100000 AND 100 * b >= 85 * a
"""


def daily_series_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Account-days whose total is over three trailing deviations from the trailing seven-day mean."""
    return sequences.series_anomalies(clean_set(spark, root, ["transaction_date"]), days=7, z=3.0)


DAILY_SERIES_ANOMALIES_SQL = CLEAN_SQL + f"""
, d AS (SELECT account_id, {UTC_DATE_SQL} AS day, sum(amount) AS daily_total FROM clean GROUP BY 1, 2),
s AS (SELECT account_id, min(day) AS a, max(day) AS b FROM d GROUP BY 1),
cal AS (SELECT account_id, CAST(unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
        FROM s),
ser AS (SELECT cal.account_id, cal.day, coalesce(d.daily_total, 0) AS daily_total
        FROM cal LEFT JOIN d USING (account_id, day)),
st AS (SELECT *, count(*) OVER w AS n, avg(daily_total::DOUBLE) OVER w AS trailing_mean,
              stddev_samp(daily_total::DOUBLE) OVER w AS trailing_std
       FROM ser WINDOW w AS (PARTITION BY account_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT account_id, day, daily_total, trailing_mean, trailing_std,
       (daily_total::DOUBLE - trailing_mean) / trailing_std AS z_score
FROM st WHERE n = 7 AND trailing_std > 0 AND abs((daily_total::DOUBLE - trailing_mean) / trailing_std) > 3
"""


def rule_engine_job(spark: SparkSession, root: str) -> DataFrame:
    """Scored large payments, structuring bursts and rapid pass-through; alerts and accounts per rule.

    The per-rule alert rows are written for review first; the counts are read back from them.
    """
    clean = clean_set(spark, root, ["transaction_type", "transaction_date"]).persist()
    try:
        large = score_large_amount(clean).select("account_id", "rule_name", "transaction_id")
        burst = sequences.detect_structuring(clean).select(
            "account_id", "rule_name", F.col("first_transaction_id").alias("transaction_id")
        )
        rapid = sequences.detect_rapid_flow(clean).select(
            "account_id", "rule_name", F.col("first_transaction_id").alias("transaction_id")
        )
        out = work_dir(spark, "rule_engine_job")
        large.unionByName(burst).unionByName(rapid).write.partitionBy("rule_name").parquet(
            f"{out}/alerts"
        )
    finally:
        clean.unpersist()
    alerts = spark.read.schema("account_id string, transaction_id string, rule_name string").parquet(f"{out}/alerts")
    return alert_summary(alerts, "rule_name", ["LARGE_AMOUNT", "STRUCTURING", "RAPID_FLOW"])


def account_features(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen behavioural model features per account."""
    return feat.account_features(
        read_table(spark, root, "transactions"), read_table(spark, root, "accounts"), read_table(spark, root, "customers")
    )


ACCOUNT_FEATURES_SQL = f"""
WITH f AS (
  SELECT t.account_id, count(*) AS tx_count, coalesce(sum(amount)::DOUBLE, 0) AS total_amount,
         coalesce(avg(amount)::DOUBLE, 0) AS avg_amount, coalesce(max(amount)::DOUBLE, 0) AS max_amount,
         coalesce(stddev_samp(amount), 0) AS stddev_amount,
         count(*) FILTER (WHERE is_cross_border) AS cross_border_count,
         count(*) FILTER (WHERE {UTC_HOUR_SQL} <= 5) AS night_tx_count,
         count(DISTINCT counterparty_account_id) AS counterparty_count,
         count(DISTINCT {UTC_DATE_SQL}) AS active_days
  FROM transactions t JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id
  GROUP BY t.account_id)
SELECT account_id, tx_count, total_amount, avg_amount, max_amount, stddev_amount, cross_border_count, night_tx_count,
       counterparty_count, active_days, cross_border_count / tx_count AS cross_border_ratio,
       night_tx_count / tx_count AS night_tx_ratio, tx_count / greatest(active_days, 1) AS avg_daily_tx,
       stddev_amount / greatest(avg_amount, 1) AS amount_cv
FROM f
"""


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Account features centred and scaled to unit population deviation."""
    f = account_features(spark, root)
    return models.standardize(spark, f, feat.FEATURE_COLUMNS)


def _scored(spark: SparkSession, root: str, columns=("transaction_date", "is_cross_border", "country_destination")) -> DataFrame:
    clean = clean_set(spark, root, columns)
    feats = account_features(spark, root)
    return scoring.hybrid_score(clean, read_table(spark, root, "watchlist"), feats)


def hybrid_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule, watchlist and feature scores fused into one score and level per clean payment."""
    return _scored(spark, root)


HYBRID_SCORING_SQL = CLEAN_SQL + f"""
, feats AS ({ACCOUNT_FEATURES_SQL.replace('WITH f AS', 'WITH f0 AS').replace('FROM f', 'FROM f0')}),
wl AS (SELECT account_id, max(CASE list_name WHEN 'OFFSHORE' THEN 40 WHEN 'HIGH_VOLUME' THEN 20 ELSE 0 END) AS g
       FROM watchlist GROUP BY account_id),
s AS (
  SELECT c.transaction_id, c.account_id, c.amount,
         least(100, CASE WHEN amount > 500000 THEN 40 WHEN amount > 100000 THEN 20 ELSE 0 END
              + CASE WHEN amount >= 45000 AND amount < 50000 THEN 30 ELSE 0 END
              + CASE WHEN {UTC_HOUR_SQL} <= 5 AND amount > 100000 THEN 25 ELSE 0 END
              + CASE WHEN is_cross_border THEN 20 ELSE 0 END
              + CASE WHEN country_destination IN ('VG', 'KY', 'PA', 'AE') THEN 30 ELSE 0 END)::INT AS rule_score,
         coalesce(wl.g, 0)::INT AS graph_score,
         CASE WHEN feats.account_id IS NULL THEN 50
              ELSE (CASE WHEN cross_border_ratio > 0.3 THEN 30 ELSE 0 END + CASE WHEN night_tx_ratio > 0.2 THEN 25 ELSE 0 END
                  + CASE WHEN avg_daily_tx > 10 THEN 20 ELSE 0 END + CASE WHEN counterparty_count > 20 THEN 15 ELSE 0 END)
         END::INT AS ml_score
  FROM clean c LEFT JOIN wl USING (account_id) LEFT JOIN feats USING (account_id))
SELECT transaction_id, account_id, amount, rule_score, graph_score, ml_score,
       round(0.4 * rule_score + 0.3 * graph_score + 0.3 * ml_score, 2)::DOUBLE AS final_score,
       CASE WHEN 0.4 * rule_score + 0.3 * graph_score + 0.3 * ml_score >= 80 THEN 'CRITICAL'
            WHEN 0.4 * rule_score + 0.3 * graph_score + 0.3 * ml_score >= 60 THEN 'HIGH'
            WHEN 0.4 * rule_score + 0.3 * graph_score + 0.3 * ml_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS alert_level
FROM s
"""


def top_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest fused scores at or above 60, ranked."""
    return scoring.top_alerts(_scored(spark, root), 60, 20)


TOP_ALERTS_SQL = f"""
WITH h AS ({HYBRID_SCORING_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY final_score DESC, transaction_id)::INT AS rank, transaction_id, account_id, amount,
         final_score, alert_level FROM h WHERE final_score >= 60) WHERE rank <= 20
"""


def customer_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: the highest of each score and the share of payments at MEDIUM or above."""
    return scoring.customer_risk_scores(
        _scored(spark, root), read_table(spark, root, "accounts"), read_table(spark, root, "customers")
    )


CUSTOMER_RISK_SCORES_SQL = f"""
WITH h AS ({HYBRID_SCORING_SQL})
SELECT a.customer_id, max(final_score)::DECIMAL(5,2) AS overall_score, max(rule_score)::DECIMAL(5,2) AS rule_score,
       max(ml_score)::DECIMAL(5,2) AS ml_score, max(graph_score)::DECIMAL(5,2) AS graph_score,
       round(100 * (count(*) FILTER (WHERE alert_level IN ('MEDIUM', 'HIGH', 'CRITICAL')))::DECIMAL(20,6)
             / count(*), 2)::DECIMAL(5,2) AS behavior_score
FROM h JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id GROUP BY a.customer_id
"""


def anomaly_model_job(spark: SparkSession, root: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Standardised account features scored by an isolation forest; the most unusual tenth flagged.

    The fitted forest is written with its seed, and the count and share of flagged accounts are
    written beside it.
    """
    cols = feat.FEATURE_COLUMNS
    std = standardized_features(spark, root)
    out = work_dir(spark, "anomaly_model_job")
    std.write.parquet(f"{out}/features")
    std = spark.read.parquet(f"{out}/features")
    forest = models.fit_isolation_forest(std, cols, trees=trees, seed=seed)
    forest.withColumn("seed", F.lit(seed)).write.parquet(f"{out}/forest")
    forest_rows = spark.read.parquet(f"{out}/forest").collect()
    n = std.count()
    scores = models.score_isolation_forest(spark, std, forest_rows, cols, sample_size=min(256, n))
    scores.write.parquet(f"{out}/scores")
    flagged, cut = models.flag_anomalies(spark.read.parquet(f"{out}/scores"), 0.1)
    flagged.write.parquet(f"{out}/flagged")
    result = spark.read.parquet(f"{out}/flagged")
    summary = result.agg(F.count_if(F.col("iso_anomaly") == -1).alias("flagged"), F.count(F.lit(1)).alias("n"))
    summary.withColumn("share", F.col("flagged") / F.col("n")).withColumn("threshold", F.lit(cut)).write.json(f"{out}/summary")
    return result.select("account_id", "iso_score", "iso_anomaly")


def suspicious_classifier(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Boosted trees trained on labelled payments; predictions for a stable 20% hash-chosen test set.

    The fitted pipeline is saved and confusion counts on the test rows are written beside it.
    """
    clean = clean_set(spark, root)
    feats = account_features(spark, root)
    rows = clean.select(
        "transaction_id",
        F.col("is_suspicious").cast("int").alias("label"),
        F.col("amount").cast("double").alias("amount_value"),
        utc_hour("transaction_date").cast("double").alias("hour"),
        F.coalesce(F.col("is_cross_border").cast("double"), F.lit(-1.0)).alias("cross_border"),
        F.coalesce("transaction_type", F.lit("?")).alias("transaction_type"),
        F.coalesce("channel", F.lit("?")).alias("channel"),
        F.coalesce("country_destination", F.lit("?")).alias("destination"),
        "account_id",
    ).where(F.col("label").isNotNull())
    rows = feat.lookup_features(rows, feats).fillna(0.0, subset=feat.FEATURE_COLUMNS)
    rows = rows.withColumn("has_features", F.col("has_features").cast("double"))
    rows = rows.withColumn("_u", models.hash_fraction("transaction_id"))
    out = work_dir(spark, "suspicious_classifier")
    rows.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    numeric = ["amount_value", "hour", "cross_border", "has_features", *feat.FEATURE_COLUMNS]
    categorical = ["transaction_type", "channel", "destination"]
    model = models.train_classifier(rows.where(F.col("_u") >= test_share), numeric, categorical, "label", seed)
    model.write().save(f"{out}/model")
    from pyspark.ml.functions import vector_to_array

    pred = model.transform(rows.where(F.col("_u") < test_share)).select(
        "transaction_id",
        "label",
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )
    pred.write.parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    classification_metrics(
        pred.select((F.col("label") == 1).alias("label"), (F.col("prediction") == 1).alias("prediction"))
    ).write.json(f"{out}/confusion")
    return pred


def _catalogue_alerts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The alerts of every active catalogue rule, and the clean payments that they come from, which are written once."""
    from ledgerflow.operators.rules import apply_rule_table

    out = work_dir(spark, "active_rule_alerts")
    clean_set(spark, root).write.parquet(f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    alerts = apply_rule_table(
        spark, clean, read_table(spark, root, "aml_rules"), read_table(spark, root, "accounts"),
        read_table(spark, root, "customers"),
    )
    return alerts, clean


def active_rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every active catalogue rule run with its stored parameters, each alert with the rule's weight."""
    return _catalogue_alerts(spark, root)[0]


def score_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """How the rule, graph and feature scores of all clean payments are distributed, and payments per alert level.

    The anomaly scores of all accounts are written beside the result, in 30 bins.
    """
    anomalies = histogram(spark, anomaly_model_job(spark, root), "iso_score", 30)
    anomalies.write.parquet(f"{work_dir(spark, 'score_distribution_job')}/anomaly_scores")
    return scoring.score_distribution(_scored(spark, root, None))


SCORE_DISTRIBUTION_SQL = f"""
WITH h AS ({HYBRID_SCORING_SQL.replace(CLEAN_SQL, WHOLE_CLEAN_SQL)}),
m AS (UNPIVOT (SELECT rule_score, graph_score, ml_score FROM h) ON rule_score, graph_score, ml_score INTO NAME measure VALUE v),
r AS (SELECT measure, min(v) AS low, max(v) AS high FROM m GROUP BY 1),
b AS (SELECT measure, least(19, CASE WHEN high = low THEN 0 ELSE (v - low) * 20 // (high - low) END) AS bin, count(*) AS n
      FROM m JOIN r USING (measure) GROUP BY 1, 2)
SELECT measure, i::VARCHAR AS bucket, low + i * (high - low) / 20.0 AS lower, low + (i + 1) * (high - low) / 20.0 AS upper,
       coalesce(n, 0) AS tx_count
FROM r CROSS JOIN range(20) g(i) LEFT JOIN b ON b.measure = r.measure AND b.bin = g.i
UNION ALL SELECT 'alert_level', alert_level, NULL, NULL, count(*) FROM h GROUP BY alert_level
""".replace("SELECT measure, i::", "SELECT r.measure, i::")


def rule_tuning_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of each active catalogue rule against the labelled accounts of its scenario."""
    alerts, clean = _catalogue_alerts(spark, root)
    return rule_tuning(alerts, read_table(spark, root, "aml_rules"), clean)


def payment_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Every clean payment described by what its account had done before it."""
    return payment_features(clean_set(spark, root))


PAYMENT_FEATURES_SQL = WHOLE_CLEAN_SQL + """
SELECT c.transaction_id, c.account_id, c.amount,
       count(h.amount) FILTER (WHERE h.t >= c.transaction_date - INTERVAL 24 HOUR) AS count_24h,
       coalesce(sum(h.amount) FILTER (WHERE h.t >= c.transaction_date - INTERVAL 24 HOUR), 0) AS amount_24h,
       count(h.amount) FILTER (WHERE h.t >= c.transaction_date - INTERVAL 168 HOUR) AS count_7d,
       coalesce(sum(h.amount) FILTER (WHERE h.t >= c.transaction_date - INTERVAL 168 HOUR), 0) AS amount_7d,
       count(DISTINCT h.party) FILTER (WHERE h.t >= c.transaction_date - INTERVAL 168 HOUR) AS counterparties_7d,
       (epoch_us(c.transaction_date) - epoch_us(max(h.t))) / 3600000000.0 AS hours_since_last,
       c.amount::DOUBLE / avg(h.amount::DOUBLE) AS amount_ratio,
       CASE WHEN c.counterparty_account_id IS NOT NULL
            THEN count(*) FILTER (WHERE h.party = c.counterparty_account_id) = 0 END AS is_new_counterparty, c.is_suspicious
FROM clean c
LEFT JOIN (SELECT account_id, amount, transaction_date AS t, counterparty_account_id AS party FROM clean) h
  ON h.account_id = c.account_id AND h.t < c.transaction_date
GROUP BY c.transaction_id, c.account_id, c.amount, c.transaction_date, c.counterparty_account_id, c.is_suspicious
"""


RULE_ENGINE_JOB_SQL = CLEAN_SQL + """
, c AS (SELECT * FROM clean WHERE amount >= 40000 AND amount < 50000),
w AS (SELECT a.account_id, a.transaction_id, a.transaction_date AS t, count(*) AS n, sum(b.amount) AS total
      FROM c a JOIN c b ON a.account_id = b.account_id
       AND b.transaction_date BETWEEN a.transaction_date AND a.transaction_date + INTERVAL 24 HOUR
      GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT account_id FROM w WHERE n >= 3 AND total >= 50000),
t AS (SELECT account_id, transaction_date, amount, lead(transaction_date) OVER x AS nts, lead(amount) OVER x AS namt
      FROM clean WHERE transaction_type = 'TRANSFER'
      WINDOW x AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)),
r AS (SELECT account_id FROM t WHERE nts IS NOT NULL AND nts - transaction_date <= INTERVAL 2 HOUR AND amount > 100000
        AND 100 * namt >= 85 * amount),
l AS (SELECT account_id FROM clean WHERE amount > 500000)
SELECT 'LARGE_AMOUNT' AS rule_name, (SELECT count(*) FROM l) AS alert_count, (SELECT count(DISTINCT account_id) FROM l) AS account_count
UNION ALL SELECT 'STRUCTURING', (SELECT count(*) FROM s), (SELECT count(*) FROM s)
UNION ALL SELECT 'RAPID_FLOW', (SELECT count(*) FROM r), (SELECT count(DISTINCT account_id) FROM r)
"""

_FEATURES = [
    "tx_count", "total_amount", "avg_amount", "max_amount", "stddev_amount", "cross_border_count", "night_tx_count",
    "counterparty_count", "active_days", "cross_border_ratio", "night_tx_ratio", "avg_daily_tx", "amount_cv",
]
STANDARDIZED_FEATURES_SQL = (
    "WITH feats AS (" + ACCOUNT_FEATURES_SQL + "), s AS (SELECT "
    + ", ".join(f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}" for c in _FEATURES)
    + " FROM feats) SELECT account_id, "
    + ", ".join(f"CASE WHEN s_{c} > 0 THEN ({c}::DOUBLE - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in _FEATURES)
    + " FROM feats, s"
)
