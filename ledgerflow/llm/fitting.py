"""Fitting a small model to a bounded sample inside one task, so that the driver holds only the result."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def fit_in_task(sample: DataFrame, fit: Callable[[dict[str, list]], Any]) -> Any:
    """``fit`` of the sample's columns as lists. The caller bounds the sample; a lost task is run again."""
    names = sample.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list] = {name: [] for name in names}
        for batch in batches:
            for name, column in zip(names, batch.columns, strict=True):
                columns[name] += column.to_pylist()
        yield pa.record_batch([pa.array([pickle.dumps(fit(columns))], pa.binary())], ["model"])

    return pickle.loads(sample.coalesce(1).mapInArrow(run, "model binary").first()["model"])


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int | dict, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and its label for at most ``most`` distinct texts, or ``most[label]`` of each label, chosen by a hash of the text.

    The choice needs ids and hashes alone; only the texts of the sample are moved. Copies of a text count
    once for each label, so that a text with many copies does not fill the sample. Rows without a label are left out.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "labelled_texts")
    own = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("hash"))
    marks = labels.where(F.col(column).isNotNull()).select(F.col("doc_id").alias("id"), F.col(column).alias("label"))
    own.join(marks, "id").groupBy("hash", "label").agg(F.min("id").alias("id")).write.parquet(path)
    known = spark.read.parquet(path)
    counts = dict(map(tuple, known.groupBy("label").agg(F.count(F.lit(1))).collect()))
    chosen = known.where("false")
    groups = [(F.col("label") == label, counts.get(label, 0), size) for label, size in most.items()] if isinstance(most, dict) else [
        (F.lit(True), sum(counts.values()), most)]
    for own, count, size in groups:
        # A share of the hashes holds somewhat more than the sample, so that the sort sees few rows at any size.
        share = min(1.0, (1.5 * size + 100) / max(count, 1))
        near = known.where(own & (F.pmod("hash", F.lit(1 << 30)) < int(share * (1 << 30))))
        chosen = chosen.union(near.orderBy("hash", "label").limit(size))
    wanted = F.broadcast(chosen)  # no more rows than the sample, of three short columns
    return docs.join(wanted, (docs[key] == wanted["id"]) & (F.xxhash64(docs[text]) == wanted["hash"])).select(
        docs[text].alias("text"), wanted["label"].alias(column)
    ).dropDuplicates()
