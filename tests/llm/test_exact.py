"""Exact copies against a plain grouping; filters never miss a key."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import exact, queries
from tests.conftest import data_dir
from tests.llm.tables import documents, odd_texts


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 50_000])
def test_filter(size):
    rng = np.random.default_rng(size)
    keys = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
    table = exact.build_filter(keys)
    assert exact.maybe_in(table, keys).all()
    assert exact.maybe_in(table, rng.integers(2**63, 2**64, 20_000, dtype=np.uint64)).mean() < 0.01
    assert size < 1000 or len(table) < 1.4 * size + 100


def grouped(rows) -> list[tuple]:
    groups = collections.defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    return sorted((k, max(ids), len(ids), k == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for k in ids)


def test_copies_within_and_between_tables(spark):
    texts = [*odd_texts(7), *["hot"] * 500]
    docs = documents(spark, texts, {"digest": 1, "kept": 2, "part": 3})
    want = grouped(enumerate(texts))
    for old in ("doc_id % 3 = 0", "false", "true"):
        assert sorted(map(tuple, exact.find_copies(docs.filter(old), docs.filter(f"not ({old})")).collect())) == want
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [w[0] for w in want if w[3]]
    assert exact.drop_copies(docs.filter("false")).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (None, "a"), (None, "b"), (3, "c"), (3, "d"), (4, None), (5, "")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.text) for r in exact.drop_copies(rows).collect()), key=str) == [(2, "a"), (3, "c"), (3, "d"), (5, ""), (None, "b")]


def test_table_job(spark):
    folder = data_dir("sf0.01")
    want = grouped((r.doc_id, r.text) for r in queries.documents(spark, folder).collect())
    assert sorted(map(tuple, queries.exact_copies(spark, folder).collect())) == want


def test_repeated_ids_across_tables_and_a_column_named_id(spark):
    schema = "doc_id long, text string"
    old = spark.createDataFrame([(1, "same"), (1, "other"), (2, "old")], schema)
    new = spark.createDataFrame([(5, "same"), (5, "new"), (6, "old")], schema)
    found = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in exact.find_copies(old, new).collect()}
    assert found == {(k, hashlib.sha256(t.encode()).hexdigest()): v for k, t, v in [
        (1, "same", (5, 2)), (5, "same", (5, 2)), (1, "other", (1, 1)), (5, "new", (5, 1)), (2, "old", (6, 2)), (6, "old", (6, 2))]}
    named = old.union(new).withColumn("id", F.lit(7)).withColumn("text_sha256", F.lit("x")).withColumn("kept", F.lit(True))
    left = exact.drop_copies(named)
    assert left.columns == named.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "other"), (5, "new"), (5, "same"), (6, "old")]


def test_one_prepared_snapshot_serves_several_batches(spark, tmp_path, monkeypatch):
    texts = [f"text {i % 40}" for i in range(120)] + [None, ""]
    docs = documents(spark, texts)
    old = docs.filter("doc_id < 50")
    path = exact.prepare_snapshot(old, str(tmp_path / "snapshot"))
    monkeypatch.setattr(exact, "build_filters", None)  # a prepared snapshot needs no new filters
    for low, high in ((50, 80), (80, 122), (200, 201)):
        batch = docs.filter(f"doc_id >= {low} and doc_id < {high}")
        want = grouped((i, t) for i, t in enumerate(texts) if i < 50 or low <= i < high)
        # With few texts to a bucket, a batch meets each filter in many parts.
        assert sorted(map(tuple, exact.find_copies(old, batch, prepared=path, bucket_texts=1).collect())) == want
