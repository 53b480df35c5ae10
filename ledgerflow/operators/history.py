"""The history of replicated rows: every version with the period in which it was valid.

Versions are kept in blocks of neighbouring ids. New rows get rising ids and old ones seldom
change, so a load rewrites the few blocks whose rows it touches and leaves the rest of the history
as it is. The log position alone orders the changes of a row, so it does not matter into how many
loads the log is cut, or in which order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.cdc import change_rows
from ledgerflow.sources.partitions import PartitionStore, State

#: Ids in one block of the stored history.
BLOCK = 1_000_000


def change_events(changes: DataFrame, topic: str, fields: list[str]) -> DataFrame:
    """``id``, ``position`` (the offset), ``op``, ``ts_ms`` and some fields of every change of a topic.

    Replayed records count once. A delete has no fields.
    """
    rows = change_rows(changes, topic).dropDuplicates(["id", "_partition", "_offset"])
    image = [F.when(F.col("op") != "d", F.col("row")[f]).alias(f) for f in fields]
    return rows.select("id", F.col("_offset").alias("position"), "op", "ts_ms", *image)


def add_periods(events: DataFrame) -> DataFrame:
    """Add ``version`` (counted without deletes), ``valid_from``, ``valid_to`` and ``is_current`` to change events.

    A version is valid until the row's next change, a delete included.
    """
    by_position = Window.partitionBy("id").orderBy("position")
    versions = F.count_if(F.col("op") != "d").over(by_position.rowsBetween(Window.unboundedPreceding, 0))
    return events.select(
        *events.columns,
        versions.cast("int").alias("version"),
        F.timestamp_millis("ts_ms").alias("valid_from"),
        F.timestamp_millis(F.lead("ts_ms").over(by_position)).alias("valid_to"),
        F.lead("position").over(by_position).isNull().alias("is_current"),
    )


def load_history(store: PartitionStore, events: DataFrame, run: str) -> State:
    """Merge change events into the stored history: open periods are closed and new ones begin.

    Events that are stored already change nothing. ``run`` names the load; names sort in the order of the loads.
    """
    before = store.state(before=run)
    block = F.coalesce(F.floor(F.col("id") / BLOCK), F.lit(-1)).cast("string")
    touched = [r[0] for r in events.select(block).distinct().collect()]  # a row for each million ids
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in events.schema)
    held = store.read(before, "history", schema, [b for b in touched if b in before.tables.get("history", {})])
    merged = held.unionByName(events).dropDuplicates(["id", "position"])
    folders = store.write(add_periods(merged), block)
    blocks = before.tables.get("history", {}) | {b: [folder] for b, folder in folders.items()}
    after = State(run, None, {"history": blocks})
    store.commit(after)
    return after


def read_history(store: PartitionStore, events_schema: str) -> DataFrame:
    """The versions of every row, without its deletes."""
    schema = f"{events_schema}, version int, valid_from timestamp, valid_to timestamp, is_current boolean"
    return store.read(store.state(), "history", schema).where(F.col("op") != "d")


def status_stays(events: DataFrame) -> DataFrame:
    """One row for each unbroken run of changes of a row with the same ``status``, null being a status too.

    ``outcome`` is what ended it: MOVED to ``next_status``, DELETED, or nothing yet (OPEN). ``hours``
    is its length, null while it is open or if it began before the log did (a snapshot record).
    """
    by_position = Window.partitionBy("id").orderBy("position")
    same = (F.lag("op").over(by_position) != "d") & F.lag("status").over(by_position).eqNullSafe(F.col("status"))
    # Only changes that begin a stay, and deletes, can end the stay before them.
    turns = events.withColumn("_same", F.coalesce(same, F.lit(False))).where((F.col("op") == "d") | ~F.col("_same"))
    after = F.lead(F.struct("op", "status", "ts_ms")).over(by_position)
    stays = turns.withColumn("_next", after).where(F.col("op") != "d")
    outcome = F.when(F.col("_next").isNull(), "OPEN").when(F.col("_next.op") == "d", "DELETED").otherwise("MOVED")
    known = F.col("_next").isNotNull() & (F.col("op") != "r")
    return stays.select(
        "id", "status", outcome.alias("outcome"),
        F.when(outcome == "MOVED", F.col("_next.status")).alias("next_status"),
        F.when(known, (F.col("_next.ts_ms") - F.col("ts_ms")) / 3_600_000.0).alias("hours"),
    )
