"""Token ids as flat binary files that training jobs map into memory, with 64-bit document offsets.

A data set is a folder of files in document order. For each part there are three files:

* ``*.ids``: the token ids of its documents in a row, little-endian unsigned integers of 16 bits
  where the vocabulary allows it, of 32 bits otherwise;
* ``*.starts``: for each document, and for the end of the last, its first token, counted from the
  part's first token (unsigned, 64 bits);
* ``*.docs``: the document ids (signed, 64 bits; the smallest integer stands for a missing id).

The Parquet table ``index`` names the files of each part and holds its base: the tokens of all parts
before it. Only files named there belong to the data set; what a lost task has written is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import share_definition, task_encoder
from ledgerflow.llm.words import text_groups

#: Words that a Python process remembers, of about 50 bytes each.
MAX_KEPT_WORDS = 1_000_000
NO_ID = np.iinfo(np.int64).min


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system (local, HDFS, S3, GCS) and path of a folder's URI."""
    return fs.FileSystem.from_uri(folder)


def map_file(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's integers: mapped into memory where the folder is mounted, else read."""
    system, path = open_folder(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r") if system.get_file_info(f"{path}/{name}").size else np.zeros(0, kind)
    with system.open_input_stream(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), kind)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending order of ``key``, an integer.

    Returns the index. A missing text is an empty one: ``end_id`` alone. Rows without a key come
    first; rows with the same key follow each other in the order of their texts. No rows: no files.
    """
    spark = docs.sparkSession
    definition = share_definition(spark, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(definition, kept=MAX_KEPT_WORDS)
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "<u4"
        part, name = TaskContext.get().partitionId(), f"part-{uuid.uuid4().hex}"
        system, path = open_folder(folder)
        system.create_dir(path)
        lengths, keys = [], []
        with system.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
                for start, end, texts in text_groups(batch.column(1)):
                    ids, bounds = encoder.encode(texts)
                    out.write(np.insert(ids, bounds[1:], end_id).astype(kind).tobytes())
                    lengths.append(np.diff(bounds) + 1)
        starts = np.append(0, np.cumsum(np.concatenate(lengths))) if lengths else np.zeros(1, np.int64)
        for end, values in (("starts", starts.astype("<u8")), ("docs", np.concatenate(keys or [starts[:0]]).astype("<i8"))):
            with system.open_output_stream(f"{path}/{name}.{end}") as out:
                out.write(values.tobytes())
        if lengths:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "kind": kind, "docs": len(starts) - 1, "tokens": int(starts[-1])}])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    parts = rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(run, "part long, name string, kind string, docs long, tokens long")
    parts.write.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file: the prefix sums are over a short table.
    index = spark.read.parquet(f"{folder}/parts").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``ids`` (little-endian, 32 bits each) from the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids, starts, keys = (map_file(folder, f"{part['name']}.{end}", kind) for end, kind in (("ids", part["kind"]), ("starts", "<u8"), ("docs", "<i8")))
                starts = np.asarray(starts).astype(np.int64)
                at = 0
                while at < len(keys):
                    end = max(at + 1, int(np.searchsorted(starts, starts[at] + 1_000_000, "right")) - 1)
                    raw = pa.py_buffer(np.asarray(ids[starts[at] : starts[end]]).astype("<u4").tobytes())
                    bounds = pa.py_buffer(((starts[at : end + 1] - starts[at]) * 4).astype("<i4").tobytes())
                    docs = np.asarray(keys[at:end])
                    yield pa.record_batch(
                        [
                            pa.array(docs, pa.int64(), mask=docs == NO_ID), pa.array(starts[at:end] + part["base"], pa.int64()),
                            pa.array(np.diff(starts[at : end + 1]), pa.int64()), pa.Array.from_buffers(pa.binary(), end - at, [None, bounds, raw]),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = end

    index = spark.read.parquet(f"{folder}/index")
    return index.repartition(max(1, index.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
