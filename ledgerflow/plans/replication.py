"""Replication jobs over the change log: decoding, current state, marts, exports and archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import cdc, history, marts
from ledgerflow.operators.medians import group_medians
from ledgerflow.session import checkpoint_root, work_dir
from ledgerflow.sources import archive, sinks, versioned
from ledgerflow.sources.partitions import PartitionStore
from ledgerflow.sources.tables import SCHEMAS, read_table

ORDERS = "shop.store.orders"
ITEMS = "shop.store.order_items"
USERS = "shop.store.users"
PRODUCTS = "shop.store.products"
SUPPLIERS = "erp.public.suppliers"
PURCHASES = "erp.public.purchase_orders"
ACCESS_LOGS = "logs.app_logs.access_logs"
ROUTED_SOURCES = ("shop", "erp")

# Envelopes decoded in DuckDB: ``j`` is the value when it is a JSON object, ``op`` its operation.
ENVELOPES_SQL = """
WITH env AS (
  SELECT topic, key, value, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(value) AND starts_with(ltrim(value), '{') THEN value END AS j
  FROM change_log),
ok AS (
  SELECT *, json_extract_string(j, '$.op') AS op, TRY_CAST(json_extract_string(key, '$.id') AS BIGINT) AS id,
         CASE WHEN json_extract_string(j, '$.op') = 'd' THEN json_extract(j, '$.before')
              ELSE json_extract(j, '$.after') END AS img
  FROM env WHERE j IS NOT NULL AND json_extract_string(j, '$.op') IN ('r', 'c', 'u', 'd')),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, id ORDER BY "offset" DESC) AS rn FROM ok)
  WHERE rn = 1),
live AS (SELECT * FROM latest WHERE op <> 'd')
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_log")


def _state(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return cdc.current_state(_log(spark, root), topic)


def unwrap_changes(spark: SparkSession, root: str) -> DataFrame:
    """Order envelopes as flat rows: deletes rewritten from ``before``, tombstones kept."""
    return cdc.unwrap_changes(_log(spark, root), ORDERS, ["id", "user_id", "total_amount", "status", "updated_at"])


def unwrap_documents(spark: SparkSession, root: str) -> DataFrame:
    """Full access-log documents extracted from document-store change records."""
    rows = cdc.document_rows(_log(spark, root), ACCESS_LOGS).where(F.col("has_doc"))
    rows = rows.where(F.col("op") != F.lit("d"))
    d = F.col("doc")
    return rows.select(
        "partition",
        "offset",
        "op",
        d["_id"]["$oid"].alias("doc_id"),
        d["user"].alias("user"),
        d["method"].alias("method"),
        d["path"].alias("path"),
        d["status"].alias("status"),
        d["latency_ms"].alias("latency_ms"),
        d["ip"].alias("ip"),
        F.timestamp_millis(d["ts"]["$date"]).alias("ts"),
        d["tags"].alias("tags"),
    ).dropDuplicates(["partition", "offset"])


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The highest-offset change per user, deletes included."""
    state = cdc.current_state(_log(spark, root), USERS, keep_deletes=True)
    return state.select(
        "id", "username", "email", "status", "op", F.col("_version").alias("version"),
        (F.col("op") == F.lit("d")).alias("is_deleted"),
    )


LATEST_VERSIONS_SQL = ENVELOPES_SQL + """
SELECT id, json_extract_string(img, '$.username') AS username, json_extract_string(img, '$.email') AS email,
       CAST(json_extract(img, '$.status') AS INT) AS status, op, "offset" AS version, op = 'd' AS is_deleted
FROM latest WHERE topic = 'shop.store.users'
"""


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current product table after applying inserts, updates and deletes."""
    return _state(spark, root, PRODUCTS).select("id", "name", "category", "price", "stock", "status", "updated_at")


APPLY_CHANGES_SQL = ENVELOPES_SQL + """
SELECT id, json_extract_string(img, '$.name') AS name, json_extract_string(img, '$.category') AS category,
       CAST(json_extract_string(img, '$.price') AS DECIMAL(10,2)) AS price, CAST(json_extract(img, '$.stock') AS INT) AS stock,
       CAST(json_extract(img, '$.status') AS INT) AS status,
       CAST(json_extract_string(img, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
FROM live WHERE topic = 'shop.store.products'
"""


def snapshot_then_changes(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders rebuilt from the initial snapshot plus the changes after it."""
    return cdc.snapshot_then_changes(_log(spark, root), PURCHASES, "initial").select(
        "id", "supplier_id", "total_amount", "status", "order_date", "updated_at"
    )


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Change records that cannot be decoded, with the reason."""
    bad, _good = cdc.dead_letters(_log(spark, root))
    return bad


DEAD_LETTERS_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN NOT (json_valid(value) AND starts_with(ltrim(value), '{')) THEN 'MALFORMED' ELSE 'NO_OP' END AS reason,
       value
FROM change_log
WHERE value IS NOT NULL
  AND (NOT (json_valid(value) AND starts_with(ltrim(value), '{'))
       OR coalesce(json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.op'), '?')
          NOT IN ('r', 'c', 'u', 'd'))
"""


def route_topics(spark: SparkSession, root: str) -> DataFrame:
    """Target table of every topic by affix (``ods_`` + last part), with its record count."""
    return (
        _log(spark, root)
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select("topic", cdc.route_table("topic", ROUTED_SOURCES, "ods_", "").alias("target_table"), "record_count")
    )


ROUTE_TOPICS_SQL = """
SELECT topic, CASE WHEN split_part(topic, '.', 1) IN ('shop', 'erp')
                   THEN 'ods_' || string_split(topic, '.')[-1] END AS target_table, count(*) AS record_count
FROM change_log GROUP BY topic
"""


def monthly_index_names(spark: SparkSession, root: str) -> DataFrame:
    """Records per monthly search index name (topic and UTC month of the record)."""
    log = _log(spark, root).where(F.col("value").isNotNull())
    return log.groupBy(cdc.monthly_index("topic", "timestamp").alias("index_name")).agg(
        F.count(F.lit(1)).alias("record_count")
    )


MONTHLY_INDEX_NAMES_SQL = """
SELECT topic || '-' || strftime(timezone('UTC', "timestamp"), '%Y%m') AS index_name, count(*) AS record_count
FROM change_log WHERE value IS NOT NULL GROUP BY 1
"""

INCLUDE_PATTERNS = (r"shop\.store\.(orders|order_items)", r"erp\..*")


def filter_change_topics(spark: SparkSession, root: str) -> DataFrame:
    """Change records of the included tables, by exact name or pattern."""
    return cdc.filter_tables(_log(spark, root), INCLUDE_PATTERNS)


FILTER_CHANGE_TOPICS_SQL = r"""
SELECT * FROM change_log
WHERE regexp_full_match(topic, 'shop\.store\.(orders|order_items)') OR regexp_full_match(topic, 'erp\..*')
"""


def _order_wide(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    return marts.order_wide(
        cdc.current_state(log, ORDERS), cdc.current_state(log, ITEMS), cdc.current_state(log, USERS),
        cdc.current_state(log, PRODUCTS),
    )


def order_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per current order line with order, user and product attributes."""
    return _order_wide(spark, root)


ORDER_WIDE_SQL = ENVELOPES_SQL + """
, items AS (SELECT id AS line_id, CAST(json_extract(img, '$.order_id') AS BIGINT) AS order_id,
                   CAST(json_extract(img, '$.product_id') AS BIGINT) AS product_id,
                   CAST(json_extract(img, '$.quantity') AS BIGINT) AS quantity,
                   CAST(json_extract_string(img, '$.unit_price') AS DECIMAL(18,2)) AS unit_price
            FROM live WHERE topic = 'shop.store.order_items'),
orders AS (SELECT id AS order_id, CAST(json_extract(img, '$.user_id') AS BIGINT) AS user_id,
                  json_extract_string(img, '$.status') AS order_status,
                  json_extract_string(img, '$.payment_method') AS payment_method,
                  CAST(json_extract_string(img, '$.created_at') AS TIMESTAMPTZ) AS order_date
           FROM live WHERE topic = 'shop.store.orders'),
users AS (SELECT id AS user_id, json_extract_string(img, '$.username') AS username FROM live WHERE topic = 'shop.store.users'),
products AS (SELECT id AS product_id, json_extract_string(img, '$.name') AS product_name,
                    json_extract_string(img, '$.category') AS category FROM live WHERE topic = 'shop.store.products'),
wide AS (
  SELECT i.line_id, i.order_id, o.user_id, u.username, i.product_id, p.product_name, p.category, i.quantity,
         i.unit_price, CAST(i.quantity * i.unit_price AS DECIMAL(18,2)) AS total_amount, o.order_status,
         o.payment_method, o.order_date
  FROM items i LEFT JOIN orders o USING (order_id) LEFT JOIN users u ON u.user_id = o.user_id
  LEFT JOIN products p ON p.product_id = i.product_id)
"""


ORDER_WIDE_SELECT_SQL = ORDER_WIDE_SQL + "SELECT * FROM wide"


def daily_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order lines and revenue per UTC day and category from the current order state."""
    return marts.daily_category_revenue(_order_wide(spark, root))


DAILY_CATEGORY_REVENUE_SQL = ORDER_WIDE_SQL + """
SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_date, category, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM wide WHERE order_status IS NOT NULL AND order_status <> 'cancelled' GROUP BY 1, 2
"""


def purchase_wide(spark: SparkSession, root: str) -> DataFrame:
    """Current purchase orders with their supplier's name."""
    log = _log(spark, root)
    return marts.purchase_wide(cdc.current_state(log, PURCHASES), cdc.current_state(log, SUPPLIERS))


PURCHASE_WIDE_SQL = ENVELOPES_SQL + """
, po AS (SELECT id AS po_id, CAST(json_extract(img, '$.supplier_id') AS BIGINT) AS supplier_id,
                CAST(json_extract_string(img, '$.total_amount') AS DECIMAL(18,2)) AS total_amount,
                json_extract_string(img, '$.status') AS status,
                CAST(json_extract_string(img, '$.order_date') AS DATE) AS order_date, "offset" AS _version
         FROM live WHERE topic = 'erp.public.purchase_orders'),
s AS (SELECT id AS supplier_id, json_extract_string(img, '$.name') AS supplier_name FROM live
      WHERE topic = 'erp.public.suppliers')
SELECT po.po_id, po.supplier_id, s.supplier_name, po.total_amount, po.status, po.order_date, po._version
FROM po LEFT JOIN s USING (supplier_id)
"""

ORDER_PROJECTION = {
    "order_id": "id",
    "user_id": "user_id",
    "total_amount": "total_amount",
    "order_status": "status",
    "payment_method": "payment_method",
}


def project_change_tables(spark: SparkSession, root: str) -> DataFrame:
    """Current orders projected and renamed (``id AS order_id``, ``status AS order_status``)."""
    return marts.project_tables(_state(spark, root, ORDERS), ORDER_PROJECTION)


PROJECT_CHANGE_TABLES_SQL = ENVELOPES_SQL + """
SELECT id AS order_id, CAST(json_extract(img, '$.user_id') AS BIGINT) AS user_id,
       CAST(json_extract_string(img, '$.total_amount') AS DECIMAL(12,2)) AS total_amount,
       json_extract_string(img, '$.status') AS order_status, json_extract_string(img, '$.payment_method') AS payment_method
FROM live WHERE topic = 'shop.store.orders'
"""

EVOLVE_CUTOFF = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """Order records from before and after a column was added, merged; the new column is null where absent.

    Each batch's layout is inferred from its own records (a distributed schema aggregate), so the
    first batch has no ``coupon_code``. The merge accepts added and missing columns and rejects a
    field whose type changed.
    """
    d = cdc.decode(_log(spark, root).where((F.col("topic") == ORDERS) & F.col("value").isNotNull()))
    d = d.where(F.col("_v").isNotNull() & F.col("op").isin("r", "c", "u"))
    d = d.withColumn("_after", F.try_variant_get("_v", "$.after", "variant")).withColumn(
        "_ts_ms", F.try_variant_get("_v", "$.ts_ms", "bigint")
    )
    cutoff_ms = int(EVOLVE_CUTOFF.timestamp() * 1000)
    one = d.where(F.col("_ts_ms") < cutoff_ms)
    two = d.where(~(F.col("_ts_ms") < cutoff_ms) | F.col("_ts_ms").isNull())

    def typed(batch: DataFrame) -> DataFrame:
        layout = batch.agg(F.schema_of_variant_agg("_after")).collect()[0][0]
        if layout is None or not layout.startswith("OBJECT<"):
            return batch.select("partition", "offset")
        fields = layout[len("OBJECT<"):-1].replace(": VOID", ": STRING")
        return batch.select("partition", "offset", F.try_variant_get("_after", "$", f"struct<{fields}>").alias("a")).select(
            "partition", "offset", "a.*"
        )

    merged = cdc.evolve_schema(typed(one), typed(two))
    if "coupon_code" not in merged.columns:
        merged = merged.withColumn("coupon_code", F.lit(None).cast("string"))
    return merged.select(
        "partition",
        "offset",
        F.col("id").cast("bigint").alias("id"),
        F.col("status").cast("string").alias("status"),
        F.col("total_amount").cast("decimal(12,2)").alias("total_amount"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
        F.col("coupon_code").cast("string").alias("coupon_code"),
    ).dropDuplicates(["partition", "offset"])


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current access-log documents with nested fields as top-level columns."""
    flat = cdc.flatten_structs(cdc.current_documents(_log(spark, root), ACCESS_LOGS), ".")
    renamed = flat.select(*[F.col(f"`{c}`").alias(c.replace(".", "_").replace("$", "")) for c in flat.columns])
    return renamed.select(
        "_id_oid", "user", "method", "path", "status", "latency_ms", "ip", "ts_date", "meta_agent", "meta_retry", "tags"
    )


def search_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Current order documents per monthly index and id, written as JSON partitioned by index."""
    docs = sinks.export_documents(_log(spark, root), ORDERS, ["status", "total_amount", "updated_at"])
    out = work_dir(spark, "search_export_job")
    sinks.write_documents(docs, out)
    return spark.read.schema(
        "doc_id bigint, status string, total_amount decimal(12,2), updated_at timestamp, index_name string"
    ).json(out).select("index_name", "doc_id", "status", "total_amount", "updated_at")


CACHE_AS_OF = dt.datetime(2025, 6, 30, 12, 0, 0, tzinfo=dt.timezone.utc)


def cache_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest unexpired cache entry per topic and key, 24-hour lifetime, as of 2025-06-30 12:00 UTC."""
    return sinks.export_cache(_log(spark, root), CACHE_AS_OF, 24)


CACHE_EXPORT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) AS rn
  FROM change_log WHERE "timestamp" <= TIMESTAMPTZ '2025-06-30 12:00:00+00'),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT 'cdc:' || topic || ':' || key AS cache_key, value, "timestamp" + INTERVAL 24 HOUR AS expires_at
FROM w
WHERE value IS NOT NULL AND json_valid(value) AND starts_with(ltrim(value), '{')
  AND coalesce(json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.op'), '') <> 'd'
  AND "timestamp" + INTERVAL 24 HOUR > TIMESTAMPTZ '2025-06-30 12:00:00+00'
"""


def warehouse_load_job(spark: SparkSession, root: str, batch_rows: int = 10_000) -> DataFrame:
    """Current state of every routed shop and ERP table loaded into ``ods_`` warehouse tables.

    Each target is replaced by its current rows (an upsert by key, never a blind append), written
    in files of at most ``batch_rows`` rows; the result counts the rows per target read back.
    """
    log = _log(spark, root).where(F.split("topic", r"\.")[0].isin(*ROUTED_SOURCES)).persist()
    out = work_dir(spark, "warehouse_load_job")
    try:
        for topic in cdc.ROW_SCHEMAS:
            name = "ods_" + topic.split(".")[-1]
            state = cdc.current_state(log, topic).drop("op")
            sinks.write_warehouse(state, f"{out}/{name}", batch_rows)
    finally:
        log.unpersist()
    counts = None
    for topic in cdc.ROW_SCHEMAS:
        name = "ods_" + topic.split(".")[-1]
        c = versioned.read_current(spark, f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("target_table"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


WAREHOUSE_LOAD_SQL = ENVELOPES_SQL + """
SELECT 'ods_' || string_split(topic, '.')[-1] AS target_table, count(*) AS row_count
FROM live WHERE split_part(topic, '.', 1) IN ('shop', 'erp') GROUP BY 1
"""


def change_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Every change record archived as JSON by topic, Shanghai date and hour; the archive read back."""
    out = work_dir(spark, "change_archive_job")
    archive.archive_hourly(_log(spark, root), out, "Asia/Shanghai", 10_000)
    back = archive.read_hourly_archive(spark, out, SCHEMAS["change_log"].replace("topic string, ", ""))
    return back.select("topic", "key", "value", "partition", "offset", "timestamp", "dt", "hour")


def parquet_archive_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every change record archived as Parquet by topic and UTC year, month and day; read back.

    A rerun replaces the archive at ``target`` for its readers.
    """
    target = target or f"{checkpoint_root(spark)}/ledgerflow/parquet_archive"
    archive.archive_parquet(_log(spark, root), target, versioned=True)
    back = versioned.read_current(spark, target, schema=SCHEMAS["change_log"] + ", year int, month int, day int")
    return back.select("topic", "key", "value", "partition", "offset", "timestamp", "year", "month", "day")


def compact_archive_run(spark: SparkSession, source: str, live_root: str, rows_per_file: int = 50_000,
                        partition_cols=("topic", "year", "month", "day")) -> DataFrame:
    """Compact a day-partitioned Parquet archive into files of ``rows_per_file`` rows beside it.

    The compacted copy is written as a new version under ``live_root`` and readers are switched to
    it by a commit marker only after it is complete. Returns rows and files per partition of the
    live copy.
    """
    version = versioned.new_version_id()
    archive.compact_files(spark, source, versioned.version_path(live_root, version), list(partition_cols), rows_per_file)
    versioned.commit(spark, live_root, version)
    current = versioned.version_path(live_root, versioned.latest_version(spark, live_root))
    return archive.files_per_partition(spark, current, list(partition_cols)).select(
        "topic",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        "row_count",
        "file_count",
    )


UNWRAP_CHANGES_SQL = """
WITH o AS (
  SELECT DISTINCT "partition", "offset", key, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND starts_with(ltrim(value), '{') THEN value END AS j
  FROM change_log WHERE topic = 'shop.store.orders'),
r AS (SELECT *, json_extract_string(j, '$.op') AS op,
             CASE WHEN json_extract_string(j, '$.op') = 'd' THEN json_extract(j, '$.before') ELSE json_extract(j, '$.after') END AS img
      FROM o WHERE value IS NULL OR j IS NOT NULL)
SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN op END AS op,
       CASE WHEN value IS NULL THEN TRY_CAST(json_extract_string(key, '$.id') AS BIGINT)
            ELSE CAST(json_extract(img, '$.id') AS BIGINT) END AS id,
       CAST(json_extract(img, '$.user_id') AS BIGINT) AS user_id,
       CAST(json_extract_string(img, '$.total_amount') AS DECIMAL(12,2)) AS total_amount,
       json_extract_string(img, '$.status') AS status,
       CAST(json_extract_string(img, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
       CAST(json_extract(j, '$.ts_ms') AS BIGINT) AS ts_ms,
       CASE WHEN value IS NOT NULL THEN op = 'd' END AS is_deleted, value IS NULL AS is_tombstone
FROM r
"""

UNWRAP_DOCUMENTS_SQL = """
WITH o AS (
  SELECT DISTINCT "partition", "offset", value
  FROM change_log WHERE topic = 'logs.app_logs.access_logs' AND value IS NOT NULL
    AND json_valid(value) AND starts_with(ltrim(value), '{')),
d AS (SELECT "partition", "offset", json_extract_string(value, '$.op') AS op,
             json_extract_string(value, '$.after') AS doc FROM o),
v AS (SELECT * FROM d WHERE op <> 'd' AND doc IS NOT NULL AND json_valid(doc) AND starts_with(ltrim(doc), '{'))
SELECT "partition", "offset", op, json_extract_string(doc, '$._id."$oid"') AS doc_id,
       CAST(json_extract(doc, '$.user') AS BIGINT) AS "user", json_extract_string(doc, '$.method') AS method,
       json_extract_string(doc, '$.path') AS path, CAST(json_extract(doc, '$.status') AS INT) AS status,
       CAST(json_extract(doc, '$.latency_ms') AS INT) AS latency_ms, json_extract_string(doc, '$.ip') AS ip,
       make_timestamp(CAST(json_extract(doc, '$.ts."$date"') AS BIGINT) * 1000) AS ts,
       CAST(json_extract(doc, '$.tags') AS VARCHAR[]) AS tags
FROM v
"""

SNAPSHOT_THEN_CHANGES_SQL = ENVELOPES_SQL.replace("latest AS (", "snap AS (SELECT \"partition\", max(\"offset\") AS last_snap FROM ok WHERE topic = 'erp.public.purchase_orders' AND op = 'r' GROUP BY 1),\napplied AS (SELECT ok.* FROM ok LEFT JOIN snap USING (\"partition\") WHERE ok.topic = 'erp.public.purchase_orders' AND (ok.op = 'r' OR snap.last_snap IS NULL OR ok.\"offset\" > snap.last_snap)),\nlatest0 AS (", 1) + """
, cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) AS rn2 FROM applied) WHERE rn2 = 1 AND op <> 'd')
SELECT id, CAST(json_extract(img, '$.supplier_id') AS BIGINT) AS supplier_id,
       CAST(json_extract_string(img, '$.total_amount') AS DECIMAL(12,2)) AS total_amount,
       json_extract_string(img, '$.status') AS status, CAST(json_extract_string(img, '$.order_date') AS DATE) AS order_date,
       CAST(json_extract_string(img, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
FROM cur
"""

EVOLVE_SCHEMA_SQL = """
WITH o AS (
  SELECT DISTINCT "partition", "offset", value FROM change_log
  WHERE topic = 'shop.store.orders' AND value IS NOT NULL AND json_valid(value) AND starts_with(ltrim(value), '{')
    AND json_extract_string(value, '$.op') IN ('r', 'c', 'u'))
SELECT "partition", "offset", CAST(json_extract(value, '$.after.id') AS BIGINT) AS id,
       json_extract_string(value, '$.after.status') AS status,
       CAST(json_extract_string(value, '$.after.total_amount') AS DECIMAL(12,2)) AS total_amount,
       CAST(json_extract_string(value, '$.after.updated_at') AS TIMESTAMPTZ) AS updated_at,
       json_extract_string(value, '$.after.coupon_code') AS coupon_code
FROM o
"""

FLATTEN_DOCUMENTS_SQL = """
WITH e AS (
  SELECT key, "offset", value,
         CASE WHEN value IS NULL THEN 'tombstone' ELSE json_extract_string(value, '$.op') END AS op
  FROM change_log
  WHERE topic = 'logs.app_logs.access_logs' AND (value IS NULL OR (json_valid(value) AND starts_with(ltrim(value), '{')))),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM e) WHERE rn = 1),
d AS (SELECT json_extract_string(value, '$.after') AS doc FROM w WHERE op IN ('r', 'c', 'u')),
v AS (SELECT doc FROM d WHERE doc IS NOT NULL AND json_valid(doc) AND starts_with(ltrim(doc), '{'))
SELECT json_extract_string(doc, '$._id."$oid"') AS _id_oid, CAST(json_extract(doc, '$.user') AS BIGINT) AS "user",
       json_extract_string(doc, '$.method') AS method, json_extract_string(doc, '$.path') AS path,
       CAST(json_extract(doc, '$.status') AS INT) AS status, CAST(json_extract(doc, '$.latency_ms') AS INT) AS latency_ms,
       json_extract_string(doc, '$.ip') AS ip, CAST(json_extract(doc, '$.ts."$date"') AS BIGINT) AS ts_date,
       json_extract_string(doc, '$.meta.agent') AS meta_agent, CAST(json_extract(doc, '$.meta.retry') AS INT) AS meta_retry,
       CAST(json_extract(doc, '$.tags') AS VARCHAR[]) AS tags
FROM v
"""

SEARCH_EXPORT_SQL = """
WITH e AS (
  SELECT topic || '-' || strftime(timezone('UTC', "timestamp"), '%Y%m') AS index_name,
         TRY_CAST(json_extract_string(key, '$.id') AS BIGINT) AS doc_id, "offset", value,
         CASE WHEN value IS NULL THEN 'tombstone' ELSE json_extract_string(value, '$.op') END AS op
  FROM change_log
  WHERE topic = 'shop.store.orders'
    AND (value IS NULL OR (json_valid(value) AND starts_with(ltrim(value), '{')
         AND json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.op') IN ('r', 'c', 'u', 'd')))),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY "offset" DESC) AS rn FROM e)
      WHERE rn = 1 AND op IN ('r', 'c', 'u'))
SELECT index_name, doc_id, json_extract_string(value, '$.after.status') AS status,
       CAST(json_extract_string(value, '$.after.total_amount') AS DECIMAL(12,2)) AS total_amount,
       CAST(json_extract_string(value, '$.after.updated_at') AS TIMESTAMPTZ) AS updated_at
FROM w
"""

CHANGE_ARCHIVE_SQL = """
SELECT topic, key, value, "partition", "offset", "timestamp",
       strftime(timezone('Asia/Shanghai', "timestamp"), '%Y-%m-%d') AS dt,
       strftime(timezone('Asia/Shanghai', "timestamp"), '%H') AS hour
FROM change_log
"""

PARQUET_ARCHIVE_SQL = """
SELECT topic, key, value, "partition", "offset", "timestamp", year(timezone('UTC', "timestamp"))::INT AS year,
       month(timezone('UTC', "timestamp"))::INT AS month, day(timezone('UTC', "timestamp"))::INT AS day
FROM change_log
"""


ORDER_EVENTS = "id bigint, position bigint, op string, ts_ms bigint, status string, total_amount decimal(12,2)"


def order_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each order with the period in which it was valid, loaded into a stored history."""
    store = PartitionStore(spark, work_dir(spark, "order_history_job"))
    history.load_history(store, history.change_events(_log(spark, root), ORDERS, ["status", "total_amount"]), "1")
    return history.read_history(store, ORDER_EVENTS).select(
        "id", "version", "status", "total_amount", "valid_from", "valid_to", "is_current"
    )


ORDER_EVENTS_SQL = ENVELOPES_SQL + """
, ev AS (SELECT DISTINCT id, "offset" AS pos, op, CAST(json_extract(j, '$.ts_ms') AS BIGINT) AS ts_ms,
                CASE WHEN op <> 'd' THEN json_extract_string(img, '$.status') END AS status,
                CASE WHEN op <> 'd' THEN CAST(json_extract_string(img, '$.total_amount') AS DECIMAL(12,2)) END AS total_amount
         FROM ok WHERE topic = 'shop.store.orders')
"""

ORDER_HISTORY_SQL = ORDER_EVENTS_SQL + """
, h AS (SELECT *, CAST(count(*) FILTER (WHERE op <> 'd') OVER (w ROWS UNBOUNDED PRECEDING) AS INT) AS version,
               lead(ts_ms) OVER w AS ended, lead(pos) OVER w IS NULL AS is_current
        FROM ev WINDOW w AS (PARTITION BY id ORDER BY pos))
SELECT id, version, status, total_amount, make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(ended * 1000) AS valid_to, is_current
FROM h WHERE op <> 'd'
"""


def order_fulfilment_job(spark: SparkSession, root: str) -> DataFrame:
    """How often and how long orders stay in each status, and what ends the stay."""
    out = work_dir(spark, "order_fulfilment_job")
    history.status_stays(history.change_events(_log(spark, root), ORDERS, ["status"])).write.parquet(out)
    stays, keys = spark.read.parquet(out), ["status", "outcome", "next_status"]
    counts = stays.groupBy(*keys).agg(F.count(F.lit(1)).alias("stay_count"), F.max("hours").alias("longest_hours"))
    medians = group_medians(stays, keys, "hours").select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("median").alias("median_hours"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return counts.join(medians, same, "left").select(*keys, "stay_count", "median_hours", "longest_hours")


ORDER_FULFILMENT_SQL = ORDER_EVENTS_SQL + """
, m AS (SELECT *, lag(op) OVER w AS prev_op, lag(status) OVER w AS prev FROM ev WINDOW w AS (PARTITION BY id ORDER BY pos)),
t AS (SELECT * FROM m WHERE op = 'd' OR prev_op IS NULL OR prev_op = 'd' OR prev IS DISTINCT FROM status),
s AS (SELECT *, lead(op) OVER w AS next_op, lead(status) OVER w AS nxt, lead(ts_ms) OVER w AS ended
      FROM t WINDOW w AS (PARTITION BY id ORDER BY pos)),
r AS (SELECT status, CASE WHEN next_op IS NULL THEN 'OPEN' WHEN next_op = 'd' THEN 'DELETED' ELSE 'MOVED' END AS outcome,
             CASE WHEN next_op <> 'd' THEN nxt END AS next_status,
             CASE WHEN op <> 'r' THEN (ended - ts_ms) / 3600000.0 END AS hours
      FROM s WHERE op <> 'd')
SELECT status, outcome, next_status, count(*) AS stay_count, median(hours) AS median_hours, max(hours) AS longest_hours
FROM r GROUP BY 1, 2, 3
"""


def order_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose total disagrees with their lines, orders without lines and lines without an order."""
    return marts.reconcile_orders(_state(spark, root, ORDERS), _state(spark, root, ITEMS))


ORDER_RECONCILIATION_SQL = ENVELOPES_SQL + """
, o AS (SELECT id AS order_id, coalesce(CAST(json_extract_string(img, '$.total_amount') AS DECIMAL(18,2)), 0) AS order_total
        FROM live WHERE topic = 'shop.store.orders'),
l AS (SELECT CAST(json_extract(img, '$.order_id') AS BIGINT) AS line_order, count(*) AS n,
             sum(coalesce(CAST(json_extract(img, '$.quantity') AS BIGINT), 0)
                 * coalesce(CAST(json_extract_string(img, '$.unit_price') AS DECIMAL(18,2)), 0)) AS lines_total
      FROM live WHERE topic = 'shop.store.order_items' GROUP BY 1)
SELECT coalesce(order_id, line_order) AS order_id,
       CASE WHEN order_id IS NULL THEN 'NO_ORDER' WHEN n IS NULL THEN 'NO_LINES' ELSE 'TOTAL_DIFFERS' END AS issue,
       coalesce(order_total, 0) AS order_total, coalesce(lines_total, 0) AS lines_total, coalesce(n, 0) AS line_count,
       coalesce(order_total, 0) - coalesce(lines_total, 0) AS difference
FROM o FULL JOIN l ON order_id = line_order
WHERE order_id IS NULL OR n IS NULL OR order_total <> lines_total
"""
