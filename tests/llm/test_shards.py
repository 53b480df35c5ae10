"""Shards hold every row once, in a seeded random order, with even counts."""

from __future__ import annotations

import collections
import zlib

from ledgerflow.llm import queries, shards
from ledgerflow.session import work_dir
from tests.conftest import data_dir
from tests.llm.tables import documents, odd_texts


def test_every_row_once_with_even_counts(spark):
    texts = odd_texts(9)
    docs = documents(spark, texts, {"row": 5, "bucket": "b", "place": 1, "Slot": 2}).unionByName(documents(spark, ["id"], {"row": 5, "bucket": "b", "place": 1, "Slot": 2}).selectExpr("null as doc_id", *["text", "lang", "source", "n_chars", "row", "bucket", "place", "Slot"]))
    out = shards.write_shards(docs, work_dir(spark, "shards_test"), 7, seed=3)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "bucket", "place", "slot", "shard"]
    rows = out.collect()
    assert collections.Counter((r.doc_id, r.text) for r in rows) == collections.Counter([*enumerate(texts), (None, "id")])
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_order_is_random_and_repeatable(spark):
    docs = documents(spark, [str(i) for i in range(4000)])

    def order(seed: int) -> list[int]:
        return [r.row.doc_id for r in shards.shuffle_rows(docs, seed).orderBy("place").collect()]

    first = order(1)
    assert first == order(1) != order(2)
    assert sorted(first) == list(range(4000))
    rising = sum(a < b for a, b in zip(first, first[1:], strict=False))
    assert 1850 < rising < 2150
    assert shards.write_shards(docs.filter("false"), work_dir(spark, "shards_test"), 3).count() == 0


def test_table_job(spark):
    folder = data_dir("odd")
    texts = {r.doc_id: (r.text or "").encode() for r in queries.documents(spark, folder).collect()}
    rows = queries.shuffled_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 8, zlib.crc32(t)) for k, t in texts.items()}
    assert {r.shard for r in rows} == set(range(24))
