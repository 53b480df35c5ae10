"""Tables stored by partition, of which single partitions are replaced or extended under one commit.

A run writes its rows into new folders beside the old ones. One small file then lists the folders
of every partition of every table, together with the run's cursor, and makes them all visible at
once: readers never see a half-written partition, and a run that fails leaves nothing behind but
folders that no list names. A repeated run starts from the state before it and takes the place of
its own earlier output.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.versioned import _fs, _path

COLUMN = "part"


@dataclass
class State:
    """What a run has committed: its name and cursor, and for each table the folders of each partition."""

    run: str = ""
    cursor: str | None = None
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)


class PartitionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list[str]:
        folder = _path(self.spark, f"{self.root}/_commits")
        fs, _ = _fs(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if not n.startswith((".", "_")))

    def state(self, before: str | None = None) -> State:
        """The newest state, or the newest of the runs whose names sort before ``before``."""
        names = [n for n in self._commits() if before is None or n.rsplit("~", 1)[0] < before]
        if not names:
            return State()
        text = self.spark.read.text(f"{self.root}/_commits/{names[-1]}", wholetext=True).first()[0]
        return State(**json.loads(text))

    def write(self, rows: DataFrame, by) -> dict[str, str]:
        """Write ``rows`` by the partition column ``by``, not yet visible; returns each partition's new folder."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        # Rebalancing gives a large partition several files and many small ones a task together.
        rows.withColumn(COLUMN, by.cast("string")).hint("rebalance", COLUMN).write.partitionBy(COLUMN).parquet(folder)
        fs, path = _fs(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        return {unquote(n.split("=", 1)[1]): f"{folder}/{n}" for n in names if n.startswith(f"{COLUMN}=")}

    def commit(self, state: State) -> None:
        """Make ``state`` the one that readers see, by an atomic rename."""
        name = f"{state.run}~{time.time_ns():020d}"
        fs, _ = _fs(self.spark, self.root)
        draft, final = (_path(self.spark, f"{self.root}/_commits/{n}") for n in (f"_{name}", name))
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps(vars(state)).encode()))
        out.close()
        if not fs.rename(draft, final):
            raise RuntimeError(f"could not commit run {state.run} of {self.root}")

    def read(self, state: State, table: str, schema: str, partitions=None) -> DataFrame:
        """The rows of a table, or of some of its partitions; no rows where there are none."""
        held = state.tables.get(table, {})
        folders = [f for p in (held if partitions is None else partitions) for f in held.get(p, [])]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
