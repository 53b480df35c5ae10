"""Thresholds, lists and predicates of the transaction rules.

The values below are the monitoring policy's defaults; every operator takes them as parameters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.timefields import utc_hour

# Destination countries treated as high risk by the enrichment and the country rule.
HIGH_RISK_COUNTRIES = ("VG", "KY", "PA", "AE", "SC", "BZ", "CY")
# Destination countries that add to the fused rule score.
SCORING_HIGH_RISK_COUNTRIES = ("VG", "KY", "PA", "AE")
# Purposes that mark a salary payment: words compared trimmed and case-folded, and exact texts.
SALARY_WORDS = ("salary",)
SALARY_TEXTS = ("工资",)

LARGE_AMOUNT = 500_000
STRUCTURING_LOW = 45_000
STRUCTURING_HIGH = 50_000
NIGHT_AMOUNT = 100_000
NIGHT_LAST_HOUR = 5

# Amount buckets: upper bounds (exclusive) and their labels; anything above is VERY_LARGE.
AMOUNT_BUCKETS = ((10_000, "SMALL"), (50_000, "MEDIUM"), (500_000, "LARGE"))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_large(amount="amount", threshold=LARGE_AMOUNT) -> Column:
    return _c(amount) > F.lit(threshold)


def is_near_threshold(amount="amount", low=STRUCTURING_LOW, high=STRUCTURING_HIGH) -> Column:
    return (_c(amount) >= F.lit(low)) & (_c(amount) < F.lit(high))


def is_night(ts="transaction_date", last_hour=NIGHT_LAST_HOUR) -> Column:
    return utc_hour(ts) <= F.lit(last_hour)


def is_night_large(ts="transaction_date", amount="amount", min_amount=NIGHT_AMOUNT) -> Column:
    return is_night(ts) & (_c(amount) > F.lit(min_amount))


def is_high_risk_destination(country="country_destination", countries=HIGH_RISK_COUNTRIES) -> Column:
    return _c(country).isin(*countries)


def strip_space(col) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def is_salary(purpose="purpose", words=SALARY_WORDS, texts=SALARY_TEXTS) -> Column:
    folded = F.lower(strip_space(purpose))
    return F.coalesce(folded.isin(*[w.lower() for w in words]) | _c(purpose).isin(*texts), F.lit(False))


def amount_bucket(amount="amount", buckets=AMOUNT_BUCKETS, top="VERY_LARGE") -> Column:
    expr = None
    for bound, label in buckets:
        cond = _c(amount) < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def transaction_rules(
    large=LARGE_AMOUNT,
    near=(STRUCTURING_LOW, STRUCTURING_HIGH),
    night_amount=NIGHT_AMOUNT,
    countries=HIGH_RISK_COUNTRIES,
):
    """The four row rules as ``(scenario_type, alert_level, predicate)``, in report order."""
    return [
        ("LARGE_AMOUNT", "HIGH", is_large("amount", large)),
        ("STRUCTURING", "HIGH", is_near_threshold("amount", near[0], near[1])),
        ("NIGHT_TIME", "MEDIUM", is_night_large("transaction_date", "amount", night_amount)),
        ("CROSS_BORDER", "HIGH", is_high_risk_destination("country_destination", countries)),
    ]


def matched_rules(rules=None) -> Column:
    """Array of ``struct(scenario_type, alert_level)`` for every rule a row meets (one scan for all rules)."""
    rules = rules if rules is not None else transaction_rules()
    hits = [
        F.when(pred, F.struct(F.lit(name).alias("scenario_type"), F.lit(level).alias("alert_level")))
        for name, level, pred in rules
    ]
    return F.array_compact(F.array(*hits))
