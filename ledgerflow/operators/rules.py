"""Transaction rules, rule alerts, the rule catalogue and case reports.

Row rules are column predicates, so all of them run in one scan: each row carries the array of
rules it meets and is exploded once (instead of one filtered scan per rule and a union).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import predicates as P
from ledgerflow.functions.timefields import MICROS_PER_DAY, utc_date, utc_hour
from ledgerflow.operators.windowing import trailing_frame_counts


def rule_alerts(tx: DataFrame, rules=None) -> DataFrame:
    """All four row rules; a transaction appears once per rule it meets. One scan, no union."""
    return (
        tx.select("transaction_id", "account_id", "amount", F.explode(P.matched_rules(rules)).alias("_hit"))
        .select(
            "transaction_id",
            "account_id",
            "amount",
            F.col("_hit.scenario_type").alias("scenario_type"),
            F.lit("RULE").alias("detection_method"),
            F.col("_hit.alert_level").alias("alert_level"),
        )
    )


def score_large_amount(tx: DataFrame, threshold=P.LARGE_AMOUNT) -> DataFrame:
    """Payments above the threshold scored ``min(100, amount / threshold * 50)``."""
    return tx.where(F.col("amount") > F.lit(threshold)).select(
        "transaction_id",
        "account_id",
        "amount",
        F.lit("LARGE_AMOUNT").alias("rule_name"),
        F.least(F.lit(100.0), F.col("amount").cast("double") / F.lit(float(threshold)) * F.lit(50.0)).alias(
            "risk_score"
        ),
    )


def rule_cross_border_burst(tx: DataFrame, count=3, days=7, min_amount=100_000) -> DataFrame:
    """Large cross-border payments that are at least the ``count``-th such payment in ``days`` days.

    The count covers qualifying payments of the same account in ``[t - days, t]``, ties at ``t``
    included. The frame is evaluated per account and time bucket (see ``trailing_frame_counts``),
    so one very busy account is spread over many tasks.
    """
    qualifying = tx.where((F.col("is_cross_border") == F.lit(True)) & (F.col("amount") >= F.lit(min_amount)))
    counted = trailing_frame_counts(
        qualifying, key="account_id", ts="transaction_date", length_micros=days * MICROS_PER_DAY
    )
    return counted.where(F.col("window_count") >= F.lit(count)).select(
        "transaction_id", "account_id", "amount", "transaction_date", "window_count"
    )


def rule_new_account(tx: DataFrame, accounts: DataFrame, days=30, min_amount=300_000) -> DataFrame:
    """Payments of at least ``min_amount`` made 0 to ``days`` days after the account opened (UTC dates)."""
    large = tx.where(F.col("amount") >= F.lit(min_amount))
    joined = large.join(accounts.select("account_id", "open_date"), "account_id")
    since = F.datediff(utc_date("transaction_date"), utc_date("open_date"))
    return (
        joined.withColumn("days_since_open", since.cast("int"))
        .where(F.col("days_since_open").between(0, days))
        .select("transaction_id", "account_id", "amount", "open_date", "days_since_open")
    )


def company_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    companies = customers.where(F.col("customer_type") == "COMPANY").select("customer_id")
    return accounts.select("account_id", "customer_id").join(companies, "customer_id")


def rule_shell_company(
    tx: DataFrame, accounts: DataFrame, customers: DataFrame, min_volume=5_000_000
) -> DataFrame:
    """Company accounts whose payments total at least ``min_volume`` and include no salary payment.

    Payments are aggregated per account first (partial aggregation absorbs busy accounts), and only
    the per-account totals meet the account and customer tables.
    """
    per_account = tx.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        F.count_if(P.is_salary("purpose")).alias("_salary"),
    )
    return (
        per_account.where((F.col("total_amount") >= F.lit(min_volume)) & (F.col("_salary") == 0))
        .join(company_accounts(accounts, customers), "account_id")
        .select("account_id", "customer_id", "tx_count", "total_amount")
    )


def rule_income_mismatch(tx: DataFrame, accounts: DataFrame, customers: DataFrame, multiple=1) -> DataFrame:
    """Payments above ``multiple`` times the paying customer's declared annual income."""
    owners = accounts.select("account_id", "customer_id").join(
        customers.where(F.col("annual_income").isNotNull()).select("customer_id", "annual_income"), "customer_id"
    )
    return (
        tx.select("transaction_id", "account_id", "amount")
        .join(owners, "account_id")
        .where(F.col("amount") > F.lit(multiple) * F.col("annual_income"))
        .select("transaction_id", "account_id", "customer_id", "amount", "annual_income")
    )


def rule_weights(rules: DataFrame) -> DataFrame:
    """Risk weight of the active catalogue rule per scenario (one row per scenario)."""
    return (
        rules.where(F.col("is_active"))
        .groupBy("scenario_type")
        .agg(F.max_by("risk_weight", "rule_id").alias("risk_weight"), F.max("rule_id").alias("rule_id"))
    )


def suspicious_reports(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """One case report per transaction, scenario and detection method, status NEW.

    ``risk_score`` is 100 times the active rule's weight for the scenario; the report id is a hash
    of the report key, so reruns produce the same ids.
    """
    keyed = alerts.groupBy("transaction_id", "scenario_type", "detection_method").agg(
        F.max("alert_level").alias("alert_level"),
        F.first("account_id").alias("account_id"),
        F.max("amount").alias("amount"),
    )
    weights = rule_weights(rules).select("scenario_type", "risk_weight")
    return keyed.join(weights, "scenario_type", "left").select(
        F.sha2(F.concat_ws("|", "transaction_id", "scenario_type", "detection_method"), 256).alias("report_id"),
        "transaction_id",
        "scenario_type",
        "detection_method",
        (F.col("risk_weight") * F.lit(100)).cast("decimal(5,2)").alias("risk_score"),
        "alert_level",
        F.lit("NEW").alias("status"),
        F.format_string(
            "%s alert by %s on account %s for amount %s", "scenario_type", "detection_method", "account_id", "amount"
        ).alias("description"),
    )


def parse_rule_conditions(rules: DataFrame) -> list[dict]:
    """The active catalogue rules with their JSON parameters decoded (a handful of configuration rows)."""
    rows = rules.where(F.col("is_active")).orderBy("rule_id").collect()
    out = []
    for r in rows:
        d = r.asDict()
        d["params"] = json.loads(d["rule_condition"]) if d["rule_condition"] else {}
        out.append(d)
    return out


def night_hours_rule(tx: DataFrame, hours, min_amount) -> DataFrame:
    """Payments in the listed UTC hours above ``min_amount``."""
    return tx.where(F.array_contains(F.array(*[F.lit(int(h)) for h in hours]), utc_hour("transaction_date"))).where(
        F.col("amount") > F.lit(min_amount)
    )



def apply_rule_table(spark, clean: DataFrame, rules: DataFrame, accounts: DataFrame, customers: DataFrame,
                     detectors: dict | None = None) -> DataFrame:
    """Run every active catalogue rule with its stored JSON parameters and attach its risk weight.

    The catalogue is a handful of configuration rows read on the driver; each rule becomes a
    DataFrame of ``(transaction_id, account_id)`` and the results are unioned. Window, path and
    account rules are attributed to their first transaction. An active rule of a scenario without
    a detector is an error.
    """
    from ledgerflow.operators import graph, sequences
    from ledgerflow.operators.prepare import transfers

    def first_payment_of_accounts(acc: DataFrame) -> DataFrame:
        firsts = clean.groupBy("account_id").agg(
            F.min_by("transaction_id", F.struct("transaction_date", "transaction_id")).alias("transaction_id")
        )
        return acc.select("account_id").join(firsts, "account_id")

    def large(p):
        return clean.where(F.col("amount") > F.lit(p.get("min_amount", P.LARGE_AMOUNT)))

    def structuring(p):
        s = sequences.detect_structuring(
            clean, threshold=p.get("threshold", 50_000), window_hours=p.get("window_hours", 24),
            min_count=p.get("min_count", 3),
        )
        return s.select("account_id", F.col("first_transaction_id").alias("transaction_id"))

    def rapid(p):
        r = sequences.detect_rapid_flow(clean, window_hours=p.get("window_hours", 2), ratio=p.get("min_ratio", 0.85))
        return r.select("account_id", F.col("first_transaction_id").alias("transaction_id"))

    def cross_border(p):
        return rule_cross_border_burst(
            clean, count=p.get("min_count", 3), days=p.get("window_days", 7), min_amount=p.get("min_amount", 100_000)
        )

    def night(p):
        return night_hours_rule(clean, p.get("hours", list(range(0, 6))), p.get("min_amount", P.NIGHT_AMOUNT))

    def new_account(p):
        return rule_new_account(clean, accounts, days=p.get("account_age_days", 30), min_amount=p.get("min_amount", 300_000))

    def circular(p):
        cycles = graph.timed_cycles(spark, graph.graph_edges(transfers(clean)), p.get("min_hops", 3), 6,
                                    p.get("window_hours", 48))
        return cycles.select(F.col("transaction_ids")[0].alias("transaction_id"), F.col("accounts")[0].alias("account_id"))

    def shell(p):
        return first_payment_of_accounts(rule_shell_company(clean, accounts, customers, p.get("min_volume", 5_000_000)))

    table = detectors or {
        "LARGE_AMOUNT": large,
        "STRUCTURING": structuring,
        "RAPID_FLOW": rapid,
        "CROSS_BORDER": cross_border,
        "NIGHT_TIME": night,
        "NEW_ACCOUNT": new_account,
        "CIRCULAR": circular,
        "SHELL_COMPANY": shell,
    }
    parts = []
    for rule in parse_rule_conditions(rules):
        detect = table.get(rule["scenario_type"])
        if detect is None:
            raise ValueError(f"active rule {rule['rule_id']} ({rule['rule_name']}) has no detector for {rule['scenario_type']}")
        hits = detect(rule["params"]).select("transaction_id", "account_id").distinct()
        parts.append(
            hits.select(
                F.lit(rule["rule_id"]).alias("rule_id"),
                F.lit(rule["rule_name"]).alias("rule_name"),
                F.lit(rule["scenario_type"]).alias("scenario_type"),
                "transaction_id",
                "account_id",
                F.lit(rule["risk_weight"]).cast("decimal(3,2)").alias("risk_weight"),
                F.lit("RULE").alias("detection_method"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "rule_id int, rule_name string, scenario_type string, transaction_id string, "
                                         "account_id string, risk_weight decimal(3,2), detection_method string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_tuning(alerts: DataFrame, rules: DataFrame, clean: DataFrame) -> DataFrame:
    """Per active rule: its alerts, the accounts they name, and how these agree with the labelled accounts of its scenario."""
    active = rules.where("is_active").select("rule_id", "scenario_type")
    alerted = alerts.groupBy("rule_id", "account_id").agg(F.count(F.lit(1)).alias("n"))
    labels = clean.where("scenario_type is not null").select("scenario_type", "account_id").distinct()
    labelled = labels.join(active, "scenario_type").select("rule_id", "account_id", F.lit(1).alias("labelled"))
    counts = alerted.join(labelled, ["rule_id", "account_id"], "full").groupBy("rule_id").agg(
        F.sum("n").alias("alert_count"), F.count("n").alias("alerted_accounts"), F.count("labelled").alias("labelled_accounts"),
        F.count_if(F.col("n").isNotNull() & F.col("labelled").isNotNull()).alias("hit_accounts"),
    )
    found = active.join(counts, "rule_id", "left").fillna(0)
    return found.select(
        "*", F.try_divide("hit_accounts", "alerted_accounts").alias("precision"), F.try_divide("hit_accounts", "labelled_accounts").alias("recall")
    )
