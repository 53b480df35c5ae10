"""Change-data capture: decoding change envelopes and turning change logs into current tables.

A change record is ``(topic, key, value, partition, offset, timestamp)``; the value is an envelope
``{before, after, op, ts_ms, source}`` with ``op`` r (snapshot), c, u or d, or null (a tombstone).
The log position decides which change wins, never the bus time: within a key the record with the
highest offset is current. Delete markers keep their offset, so a late record with a lower offset
can never bring a deleted row back. Replayed records (same topic, partition and offset) are exact
copies, so taking the maximum per key already counts them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import jsonfields as J
from ledgerflow.functions.timefields import utc_yyyymm

OPS = ("r", "c", "u", "d")

# After-image layouts of the replicated tables (money as decimal text, times as ISO UTC text).
ROW_SCHEMAS = {
    "shop.store.users": (
        "id bigint, username string, email string, phone string, status int, "
        "created_at timestamp, updated_at timestamp"
    ),
    "shop.store.products": (
        "id bigint, name string, category string, price decimal(10,2), stock int, status int, "
        "created_at timestamp, updated_at timestamp"
    ),
    "shop.store.orders": (
        "id bigint, user_id bigint, total_amount decimal(12,2), status string, payment_method string, "
        "shipping_address string, created_at timestamp, updated_at timestamp, coupon_code string"
    ),
    "shop.store.order_items": "id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)",
    "erp.public.suppliers": (
        "id bigint, name string, contact_name string, contact_phone string, city string, status string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "erp.public.purchase_orders": (
        "id bigint, supplier_id bigint, total_amount decimal(12,2), status string, order_date date, "
        "created_at timestamp, updated_at timestamp"
    ),
}

# Layout of an access-log document of the document store.
ACCESS_LOG_SCHEMA = (
    "`_id` struct<`$oid`: string>, user bigint, method string, path string, status int, latency_ms int, "
    "ip string, ts struct<`$date`: bigint>, meta struct<agent: string, retry: int>, tags array<string>"
)


def decode(changes: DataFrame) -> DataFrame:
    """Add ``_v`` (the envelope as a variant, null unless the value is a JSON object) and ``op``."""
    v = J.parse_object("value")
    return changes.withColumn("_v", v).withColumn("op", J.get(F.col("_v"), "$.op", "string"))


def is_envelope() -> Column:
    return F.col("_v").isNotNull() & F.col("op").isin(*OPS)


def key_id(type_: str = "bigint") -> Column:
    """The ``id`` field of the record key (``{"id": ...}``)."""
    return F.try_variant_get(F.try_parse_json(F.col("key")), "$.id", type_)


def image(schema: str, deleted_from_before: bool = True) -> Column:
    """The row image: ``after``, or ``before`` for a delete, read with ``schema``."""
    after = J.get(F.col("_v"), "$.after", f"struct<{schema}>")
    if not deleted_from_before:
        return after
    before = J.get(F.col("_v"), "$.before", f"struct<{schema}>")
    return F.when(F.col("op") == F.lit("d"), before).otherwise(after)


def filter_tables(changes: DataFrame, include) -> DataFrame:
    """Records whose topic matches one of the ``include`` patterns as a whole (case-sensitive)."""
    cond = None
    for pat in include:
        c = F.col("topic").rlike(f"^(?:{pat})$")
        cond = c if cond is None else (cond | c)
    return changes.where(cond)


def dead_letters(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(bad, good)``. Bad: a non-null value that is not a JSON object
    (MALFORMED) or an object without a known op (NO_OP). Tombstones are good."""
    d = decode(changes)
    reason = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(F.col("_v").isNull(), F.lit("MALFORMED"))
        .when(~F.coalesce(F.col("op").isin(*OPS), F.lit(False)), F.lit("NO_OP"))
    )
    d = d.withColumn("reason", reason)
    bad = d.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value")
    good = d.where(F.col("reason").isNull()).select(*changes.columns)
    return bad.dropDuplicates(["topic", "partition", "offset"]), good


def latest_by_key(df: DataFrame, keys, version) -> DataFrame:
    """One row per key: the row with the highest ``version`` (a column or a list of columns)."""
    version = [version] if isinstance(version, str) else list(version)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*version)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def change_rows(changes: DataFrame, topic: str, schema: str | None = None, id_type: str = "bigint") -> DataFrame:
    """Decoded envelopes of one topic: ``id`` (from the key), ``op``, ``_offset``, ``_partition``,
    ``_ts`` and ``row`` (the image for ``schema``). Tombstones and bad records are left out."""
    schema = schema or ROW_SCHEMAS[topic]
    d = decode(changes.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())).where(is_envelope())
    return d.select(
        key_id(id_type).alias("id"),
        "op",
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.col("timestamp").alias("_ts"),
        J.get(F.col("_v"), "$.ts_ms", "bigint").alias("ts_ms"),
        image(schema).alias("row"),
    )


def current_state(changes: DataFrame, topic: str, schema: str | None = None, keep_deletes: bool = False) -> DataFrame:
    """The current table of one topic: per id the highest-offset change; deletes remove the row.

    Returns ``id``, ``op``, ``_version`` (the winning offset) and the image fields. With
    ``keep_deletes`` the delete markers stay in the result (``op = 'd'``).
    """
    rows = change_rows(changes, topic, schema)
    latest = rows.groupBy("id").agg(F.max_by(F.struct("op", "row", "_offset"), "_offset").alias("_w"))
    fields = [f for f in rows.schema["row"].dataType.fieldNames() if f != "id"]
    out = latest.select(
        "id",
        F.col("_w.op").alias("op"),
        F.col("_w._offset").alias("_version"),
        *[F.col("_w.row")[f].alias(f) for f in fields],
    )
    return out if keep_deletes else out.where(F.col("op") != F.lit("d"))


def apply_changes(target: DataFrame, changes: DataFrame, topic: str, schema: str | None = None) -> DataFrame:
    """Apply a change log to a table that carries ``_version`` (the offset it was built from).

    The table's rows enter as snapshots at their version; per id the highest version wins, and a
    winning delete removes the row. Replaying changes already applied changes nothing.
    """
    rows = change_rows(changes, topic, schema)
    fields = rows.schema["row"].dataType.fieldNames()
    base = target.select(
        F.col("id").cast("bigint").alias("id"),
        F.lit("r").alias("op"),
        F.col("_version").alias("_offset"),
        F.struct(*[F.col(f) for f in fields]).cast(rows.schema["row"].dataType).alias("row"),
    )
    merged = base.unionByName(rows.select("id", "op", "_offset", "row"))
    latest = merged.groupBy("id").agg(F.max_by(F.struct("op", "row", "_offset"), "_offset").alias("_w"))
    live = latest.where(F.col("_w.op") != F.lit("d"))
    return live.select(
        "id", *[F.col("_w.row")[f].alias(f) for f in fields if f != "id"], F.col("_w._offset").alias("_version")
    )


def unwrap_changes(changes: DataFrame, topic: str, fields: list[str], schema: str | None = None,
                   deletes: str = "rewrite") -> DataFrame:
    """Flat rows per distinct ``(partition, offset)``: ``after`` for r, c, u; ``before`` with
    ``is_deleted`` for d; a tombstone keeps its key id and ``is_tombstone``. Bad values are left out.

    ``deletes="drop"`` instead drops delete records and tombstones, keeping only row images.
    """
    if deletes not in ("rewrite", "drop"):
        raise ValueError("deletes must be 'rewrite' or 'drop'")
    schema = schema or ROW_SCHEMAS[topic]
    d = decode(changes.where(F.col("topic") == F.lit(topic)))
    tomb = F.col("value").isNull()
    d = d.where(tomb | F.col("_v").isNotNull())
    if deletes == "drop":
        d = d.where(~tomb & (F.col("op") != F.lit("d")))
    img = image(schema)
    cols = [
        F.col("partition"),
        F.col("offset"),
        F.when(~tomb, F.col("op")).alias("op"),
        F.when(tomb, key_id()).otherwise(img["id"]).alias("id"),
    ]
    cols += [F.when(~tomb, img[f]).alias(f) for f in fields if f != "id"]
    cols += [
        F.when(~tomb, J.get(F.col("_v"), "$.ts_ms", "bigint")).alias("ts_ms"),
        F.when(tomb, F.lit(None).cast("boolean")).otherwise(F.col("op") == F.lit("d")).alias("is_deleted"),
        tomb.alias("is_tombstone"),
    ]
    return d.select(*cols).dropDuplicates(["partition", "offset"])


def document() -> Column:
    """The document in a decoded change's ``after`` as a variant; null unless it is a JSON object."""
    return J.parse_object(J.get(F.col("_v"), "$.after", "string"))


def document_rows(changes: DataFrame, topic: str, schema: str = ACCESS_LOG_SCHEMA) -> DataFrame:
    """Document-store changes whose ``after`` holds a JSON document: ``op``, ``doc`` and positions."""
    d = decode(changes.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())).where(
        F.col("_v").isNotNull()
    )
    doc = document()
    return d.select(
        "partition",
        "offset",
        "key",
        "op",
        F.col("timestamp"),
        F.try_variant_get(doc, "$", f"struct<{schema}>").alias("doc"),
        doc.isNotNull().alias("has_doc"),
    )


def current_documents(changes: DataFrame, topic: str, schema: str = ACCESS_LOG_SCHEMA) -> DataFrame:
    """The latest document of each key that is not deleted, from one pass over the log."""
    deleted = F.col("value").isNull()
    d = decode(changes.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull()))
    events = d.where(deleted | F.col("_v").isNotNull()).select(
        "key", "offset", F.when(~deleted, F.col("op")).alias("op"), document().alias("doc")
    )
    typed = F.try_variant_get("doc", "$", f"struct<{schema}>").alias("doc")
    event = F.struct("op", F.col("doc").isNotNull().alias("has_doc"), typed)
    latest = events.groupBy("key").agg(F.max_by(event, "offset").alias("last"))
    return latest.where(F.col("last.op").isin("r", "c", "u") & F.col("last.has_doc")).select("last.doc.*")


def tag_source(df: DataFrame, app: str) -> DataFrame:
    """Add a constant ``source_app``."""
    return df.withColumn("source_app", F.lit(app))


def route_table(topic: Column | str, sources=("shop", "erp"), prefix: str = "ods_", suffix: str = "") -> Column:
    """Target table of a topic by affix: ``prefix + last part + suffix`` for routed sources, else null."""
    t = F.col(topic) if isinstance(topic, str) else topic
    parts = F.split(t, r"\.")
    first = F.element_at(parts, 1)
    last = F.element_at(parts, -1)
    return F.when(first.isin(*sources), F.concat(F.lit(prefix), last, F.lit(suffix)))


def route_lookup(topic: Column | str, routes: dict[str, str]) -> Column:
    """Target table of a topic from an explicit mapping; null for topics without a route."""
    t = F.col(topic) if isinstance(topic, str) else topic
    mapping = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    return F.try_element_at(mapping, t)


def monthly_index(topic: Column | str = "topic", ts: str = "timestamp") -> Column:
    """``{topic}-{yyyyMM}`` of the record's UTC timestamp."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.concat(t, F.lit("-"), utc_yyyymm(ts))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Every nested struct field as a top-level column named by its path joined with ``sep``."""
    from pyspark.sql.types import StructType

    cols = []

    def walk(prefix: list[str], dtype, expr: Column):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType, expr[f.name])
        else:
            cols.append(expr.alias(sep.join(prefix)))

    for f in df.schema.fields:
        walk([f.name], f.dataType, F.col(f"`{f.name}`"))
    return df.select(*cols)


def _is_number(t) -> bool:
    from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType

    return isinstance(t, (IntegralType, DecimalType, DoubleType, FloatType))


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by name, accepting added or missing columns as nulls; a column whose type differs is
    rejected with an error naming it. Numbers of different widths are one JSON type and are
    widened to double; a column that is null throughout one side takes the other side's type."""
    from pyspark.sql.types import NullType

    t_types = {f.name: f.dataType for f in target.schema.fields}
    for f in batch.schema.fields:
        if f.name not in t_types or t_types[f.name] == f.dataType:
            continue
        a, b = t_types[f.name], f.dataType
        if isinstance(a, NullType):
            target = target.withColumn(f.name, F.col(f.name).cast(b))
        elif isinstance(b, NullType):
            batch = batch.withColumn(f.name, F.col(f.name).cast(a))
        elif _is_number(a) and _is_number(b):
            target = target.withColumn(f.name, F.col(f.name).cast("double"))
            batch = batch.withColumn(f.name, F.col(f.name).cast("double"))
        else:
            raise TypeError(f"column {f.name!r} changes type from {a.simpleString()} to {b.simpleString()}")
    return target.unionByName(batch, allowMissingColumns=True)


def snapshot_then_changes(
    changes: DataFrame, topic: str, mode: str = "initial", position: DataFrame | None = None,
    snapshot: DataFrame | None = None, schema: str | None = None,
) -> DataFrame:
    """Rebuild a table from a snapshot plus the changes logged after it.

    * ``initial``: the log's snapshot records (op r), and for each id the c, u, d records
      after its own;
    * ``changes_only``: only c, u, d records after ``position`` (``partition``, ``offset``);
    * ``resnapshot``: ``snapshot`` (rows with ``id``, taken at ``position``) replaces the log's
      snapshot, then the changes after ``position``.
    Per id the last applied record wins and a delete removes the row.
    """
    rows = change_rows(changes, topic, schema)
    later = rows.where(F.col("op").isin("c", "u", "d"))
    if mode == "initial":
        # Changes may be logged between snapshot records, so each id goes by its own last offset.
        applied = rows.where(F.col("op") == "r").unionByName(later)
    elif mode in ("changes_only", "resnapshot"):
        if position is None:
            raise ValueError("position (partition, offset) is required")
        pos = position.select(F.col("partition").alias("_partition"), F.col("offset").alias("_from"))
        after = later.join(pos, "_partition", "left").where(
            F.col("_from").isNull() | (F.col("_offset") > F.col("_from"))
        ).drop("_from")
        applied = after
        if mode == "resnapshot":
            if snapshot is None:
                raise ValueError("a snapshot is required to re-snapshot")
            fields = [f.name for f in rows.schema["row"].dataType.fields]
            snap = snapshot.select(
                F.col("id").cast("bigint").alias("id"),
                F.lit("r").alias("op"),
                F.lit(-1).alias("_partition"),
                F.lit(-1).cast("long").alias("_offset"),
                F.lit(None).cast("timestamp").alias("_ts"),
                F.lit(None).cast("long").alias("ts_ms"),
                F.struct(*[F.col(f) for f in fields]).cast(rows.schema["row"].dataType).alias("row"),
            )
            applied = snap.unionByName(after)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    latest = applied.groupBy("id").agg(F.max_by(F.struct("op", "row"), "_offset").alias("_w"))
    return latest.where(F.col("_w.op") != "d").select("_w.row.*")
