"""Batch synchronisation of a source table into a target: full, append by cursor, dedup history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import versioned


def sync_full(source: DataFrame, target_root: str) -> str:
    """Replace the target with the source; readers switch to the new copy only once it is complete."""
    return versioned.write_version(source, target_root)


def _same_row(a: DataFrame, b: DataFrame, cols) -> F.Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])


def sync_append(source: DataFrame, target: DataFrame, cursor: str, since) -> tuple[DataFrame, object]:
    """Rows to append since the saved cursor value ``since``, and the new cursor.

    Rows with ``cursor >= since`` are re-read, so rows sharing the boundary stamp are not lost;
    those already present in the target (whole-row, null-safe comparison) are dropped, so they are
    not doubled. Copies inside the source are kept. Changes that keep the old cursor are missed.
    """
    cols = source.columns
    fresh = source.where(F.col(cursor) >= F.lit(since))
    boundary = target.where(F.col(cursor) >= F.lit(since)).select(*cols).distinct()
    appended = fresh.join(boundary, _same_row(fresh, boundary, cols), "left_anti")
    new_cursor = fresh.agg(F.max(cursor)).collect()[0][0]
    return appended, (new_cursor if new_cursor is not None else since)


def append_history(spark: SparkSession, source: DataFrame, history_root: str, load_id: str) -> None:
    """Append every source row to the history table, tagged with the load and its read order.

    The read order is the row's file and position in the source, so ties on the cursor can be
    broken by which row the source returned later.
    """
    meta = F.col("_metadata")
    out = source.select(
        "*",
        F.lit(load_id).alias("_load_id"),
        meta.getField("file_path").alias("_source_file"),
        meta.getField("row_index").alias("_source_row"),
    )
    out.write.parquet(f"{history_root}/load={load_id}")


def dedup_current(history: DataFrame, keys, cursor: str) -> DataFrame:
    """Latest row per key: the largest cursor, then the latest load, then the later read position."""
    order = F.struct(F.col(cursor), F.col("load"), F.col("_source_file"), F.col("_source_row"))
    data_cols = [c for c in history.columns if not c.startswith("_") and c != "load"]
    others = [c for c in data_cols if c not in keys]
    best = history.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_b"))
    return best.select(*keys, *[F.col("_b")[c].alias(c) for c in others])
