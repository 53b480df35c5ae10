"""Explicit schemas of the monitoring and replication tables, and a reader for a folder of them.

Every table is read with its declared schema, so Parquet scans prune columns and push filters
down, and a file with a drifted layout fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "transactions": (
        "transaction_id string, account_id string, counterparty_account_id string, transaction_type string, "
        "amount decimal(18,2), currency string, transaction_date timestamp, booking_date timestamp, "
        "channel string, purpose string, country_origin string, country_destination string, "
        "is_cross_border boolean, created_at timestamp, is_suspicious boolean, scenario_type string"
    ),
    "accounts": (
        "account_id string, customer_id string, account_type string, currency string, open_date timestamp, "
        "close_date timestamp, status string, branch_code string, balance decimal(18,2), created_at timestamp"
    ),
    "customers": (
        "customer_id string, customer_name string, customer_type string, id_number string, nationality string, "
        "risk_level string, kyc_status string, onboarding_date timestamp, country string, city string, "
        "occupation string, annual_income decimal(15,2), pep_flag boolean, created_at timestamp, updated_at timestamp"
    ),
    "aml_rules": (
        "rule_id int, rule_name string, scenario_type string, rule_description string, rule_condition string, "
        "risk_weight decimal(3,2), is_active boolean, threshold_amount decimal(18,2), created_at timestamp, "
        "updated_at timestamp"
    ),
    "watchlist": "account_id string, list_name string, listed_at timestamp, reason string",
    "tx_feed": "batch_no bigint, received_at timestamp, payload string",
    "change_log": "topic string, key string, value string, partition int, offset bigint, timestamp timestamp",
    "inventory": (
        "id bigint, product_name string, warehouse string, quantity int, unit_cost decimal(10,2), "
        "last_restock_date date, created_at timestamp, updated_at timestamp"
    ),
    "app_users": (
        "id string, name string, email string, role string, avatar string, status string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "app_posts": (
        "id string, title string, content string, summary string, tags array<string>, status string, "
        "author_id string, created_at timestamp, updated_at timestamp"
    ),
    "permissions": (
        "id int, role string, action string, subject string, conditions string, inverted boolean, created_at timestamp"
    ),
    "audit_logs": (
        "id bigint, user_id string, action string, resource string, details string, ip string, created_at timestamp"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` (one Parquet dataset per table)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).transactions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
