"""Streaming reads of the tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.sources.tables import SCHEMAS, table_path

#: State on disk. A micro-batch writes its changes only, and no row is looked up just to count the rows.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_files(spark: SparkSession, path: str, schema: str, max_files: int = 1, max_bytes: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, oldest first, ``max_files`` or ``max_bytes`` per micro-batch.

    Each row carries its file and row position, which define the stream order.
    """
    limit = ("maxBytesPerTrigger", max_bytes) if max_bytes else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return df.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def stream_table(spark: SparkSession, root: str, name: str, max_bytes: int = 256 << 20) -> DataFrame:
    """Stream table ``name`` of the folder ``root`` (a Parquet file or a folder of Parquet files).

    A micro-batch has a fixed cost of its own. A backlog is therefore taken up in micro-batches of
    about ``max_bytes``, so that their number follows the data and not the number of its files.
    """
    return stream_files(spark, table_path(root, name), SCHEMAS[name], max_bytes=max_bytes)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _committed_spans(spark: SparkSession, root: str) -> dict[tuple[int, int], str]:
    """Committed folders of a sink: first and last micro-batch that each one covers, to its path."""
    fs, jvm = _fs(spark, root)
    marker_dir = jvm.org.apache.hadoop.fs.Path(f"{root}/_committed")
    if not fs.exists(marker_dir):
        return {}
    out = {}
    for st in fs.listStatus(marker_dir):
        name = st.getPath().getName()
        if name.startswith("epoch="):
            span, attempt = name.removeprefix("epoch=").split(".attempt=")
            first, _, last = span.partition("-")
            out[int(first), int(last or first)] = f"{root}/epoch={span}/attempt={attempt}"
    return out


def _read_committed(spark: SparkSession, root: str, schema: str, first: int = 0, end: int | None = None) -> DataFrame:
    """Rows of the micro-batches from ``first`` up to, but not including, ``end``, each read once.

    A merged folder stands in for the micro-batches it covers, the widest one first.
    """
    paths, covered = [], first - 1
    for (start, last), path in sorted(_committed_spans(spark, root).items(), key=lambda kv: (kv[0][0], -kv[0][1])):
        if start > covered and (end is None or last < end):
            paths.append(path)
            covered = last
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def epochs_before(spark: SparkSession, root: str, epoch: int, schema: str) -> DataFrame:
    """Rows that committed micro-batches before ``epoch`` wrote under ``root``; empty at first."""
    return _read_committed(spark, root, schema, end=epoch)


def read_epochs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything the committed micro-batches wrote under ``root``; empty when nothing was written."""
    return _read_committed(spark, root, schema)


def read_epoch(spark: SparkSession, root: str, epoch: int, schema: str) -> DataFrame:
    """What the committed micro-batch ``epoch`` wrote under ``root``."""
    return _read_committed(spark, root, schema, epoch, epoch + 1)


def _write_span(df: DataFrame, root: str, first: int, last: int) -> bool:
    spark = df.sparkSession
    if (first, last) in _committed_spans(spark, root):
        return False
    span = str(first) if first == last else f"{first}-{last}"
    attempt = uuid.uuid4().hex
    df.write.parquet(f"{root}/epoch={span}/attempt={attempt}")
    fs, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(Path(f"{root}/_committed"))
    tmp = Path(f"{root}/_committed/_tmp-{attempt}")
    fs.create(tmp, True).close()
    if not fs.rename(tmp, Path(f"{root}/_committed/epoch={span}.attempt={attempt}")):
        raise RuntimeError(f"batches {span} could not be committed under {root}")
    return True


def write_epoch(df: DataFrame, root: str, epoch: int) -> bool:
    """Write one micro-batch's rows once: into a fresh attempt folder, then a commit marker.

    A batch that is replayed after its marker exists is skipped, and an attempt that failed
    before its marker is simply never read, so nothing is doubled and nothing is deleted. Returns
    whether the rows were written now.
    """
    return _write_span(df, root, epoch, epoch)


def merge_epochs(spark: SparkSession, root: str, epoch: int, schema: str, reduce: Callable[[DataFrame], DataFrame],
                 fan: int = 16) -> None:
    """Before micro-batch ``epoch``, merge what every ``fan`` earlier micro-batches wrote under ``root``.

    ``fan`` merged folders are merged again in turn, so a stream of n micro-batches reads at most
    ``fan - 1`` folders for each power of ``fan`` in n, and writes a row again once per power.
    ``reduce`` sorts the rows or drops superseded ones; reading the store must give the same answer
    with and without it. The folders of single micro-batches stay, for a replay or an audit.
    """
    width = fan
    while epoch and epoch % width == 0:
        rows = _read_committed(spark, root, schema, epoch - width, epoch)
        _write_span(reduce(rows), root, epoch - width, epoch - 1)
        width *= fan


def keys_present(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Keys of a micro-batch that already occur in ``table``."""
    return table.select(key).join(keys, key, "left_semi").distinct()


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state lives on the executors' disks and in its checkpoint, not on their heaps.

    A query copies the session's settings when it starts, so the session gets its own back at once.
    """
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
