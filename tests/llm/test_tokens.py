"""Encoding, decoding and token files against the tokenizer library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, queries, token_files
from ledgerflow.session import work_dir
from tests.conftest import data_dir
from tests.llm.tables import documents, odd_texts


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("max_words", [0, 20, 100_000])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encode_equals_the_library(spark, name, max_words):
    path, library = tokenizer(name)
    texts = odd_texts()
    got = {r.doc_id: r.ids for r in bpe.encode(documents(spark, texts, {"ids": 1, "word": "x"}), path, max_words=max_words).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_decode_equals_the_library(spark):
    path, library = tokenizer("byte_bpe_50k.json")
    lists = [[], None, [50256, 11], [0, 255, 13, 187], [10**6, 5, -3], *[library.encode(t or "").ids for t in odd_texts(2)]]
    got = {r.doc_id: r.text for r in bpe.decode(spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>"), path).collect()}
    assert got == {i: library.decode([x for x in ids or [] if 0 <= x <= 50256], skip_special_tokens=False) for i, ids in enumerate(lists)}


def test_empty_table(spark, tmp_path):
    path, _ = tokenizer("byte_bpe_50k.json")
    empty = documents(spark, ["a"]).filter("false")
    assert bpe.decode(bpe.encode(empty, path), path).count() == 0
    folder = work_dir(spark, "empty_token_files")
    token_files.write_token_files(empty, path, folder, 1)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_token_files_round_trip(spark):
    path, library = tokenizer("word_bpe_49k.json")
    texts = odd_texts(3)
    rows = documents(spark, texts).unionByName(documents(spark, ["no id", None]).selectExpr("null as doc_id", "text", "lang", "source", "n_chars")).repartition(7)
    folder = work_dir(spark, "token_files_test")
    index = token_files.write_token_files(rows, path, folder, 1)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    want, at = [], 0
    for key, text in [(None, None), (None, "no id"), *enumerate(texts)]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((key, at, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        at += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == want
    assert sum(r.tokens for r in index.collect()) == at


def test_jobs_over_the_tables(spark):
    folder = data_dir("odd")
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, folder).collect()}
    _, library = tokenizer("byte_bpe_50k.json")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    want = {}
    for key, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[key] = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert {r.doc_id: tuple(r)[1:] for r in queries.tokenized_texts(spark, folder).collect()} == want
    _, library = tokenizer("word_bpe_49k.json")
    want, at = {}, 0
    for key in sorted(texts):
        ids = [*library.encode(texts[key], add_special_tokens=False).ids, 1]
        want[key] = (at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        at += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in queries.token_file_digests(spark, folder).collect()} == want
