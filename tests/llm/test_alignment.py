"""Token alignment against one that compares all tokens of whole texts, and the perfect hash function."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import alignment
from ledgerflow.llm.alignment import align_tokens
from ledgerflow.llm.known import HashIndex
from ledgerflow.llm.perfect_hash import build_perfect_hash

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text_tokens(text: str):
    """Ids and byte ranges of both tokenizers' tokens, or nothing where the bytes differ."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    as_byte = {chr(c if c in printable else next(others)): c for c in range(256)}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(as_byte[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None

    def ranges(ids, parts):
        ends = np.cumsum([len(p) for p in parts]).tolist()
        return list(zip(ids, [0, *ends], ends, strict=False))

    return ranges(ids_a, bytes_a), ranges(ids_b, bytes_b)


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    tokens = [whole_text_tokens(t or "") for t in texts]
    links = [[(x[0], y[0]) for x in t[0] for y in t[1] if x[1] < y[2] and y[1] < x[2]] if t else [] for t in tokens]
    counts = Counter(link for own in links for link in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for t, own in zip(tokens, links, strict=True):
        if not t:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        cuts = sorted({x[2] for x in t[0]} & {y[2] for y in t[1]})
        groups = []
        for start, end in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(x[0]) for x in side if start < x[2] <= end) for side in t))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out.append((len(t[0]), len(t[1]), len(groups), len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own), digest))
    return out


TEXTS = [
    None, "", " ", "  ", "\n", " \n x", "a\n\n b", "Hello, world! It's fine.", "<|endoftext|> <s></s><unk> <0x41>", "a▁b", "a ▁",
    "naïve café — “quotes” …", "日本語のテキスト、空白なし。", "x = {\r\n\ty: 1;\r\n};\r\n  // note", "a b 　 c d", "tab\t tab  two   three ",
    "1234567 89.10 $5%", "🙂🙃 👩‍👩‍👧", "\x00 \x1f", "supercalifragilisticexpialidocious" * 5, " lead and trail ", "Привет, мир", "é ﬁ",
]


@pytest.mark.parametrize("kept", [400_000, 5])
def test_alignment_equals_that_of_whole_texts(spark, kept, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_KEPT", kept)
    rng = random.Random(2)
    pool = [w for t in TEXTS if t and "▁" not in t for w in t.split(" ")] + ["", "\n", "\t"]
    texts = TEXTS + [" ".join(rng.choice(pool) for _ in range(rng.randrange(1, 60))) for _ in range(60)] + TEXTS[:9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as pair", "2 as n")
    found = {r[0]: tuple(r)[1:] for r in align_tokens(docs.repartition(5), *FILES).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts)


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
    only_empty = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in align_tokens(only_empty, *FILES).collect()} == {(0, 0, 0, 0, 0, 0, "")}


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 200_000])
def test_perfect_hash_numbers_each_key_once(spark, size):
    keys = spark.range(size).selectExpr("id * 7919 as key").union(spark.range(min(size, 9)).selectExpr("id * 7919 as key"))
    number = build_perfect_hash(keys, "key")
    assert number.size == size
    assert np.array_equal(np.sort(number(np.arange(size) * 7919)), np.arange(size))


def test_hash_index_numbers_hashes_in_order():
    rng = np.random.default_rng(1)
    index, known = HashIndex(), {}
    for _ in range(60):
        hashes = np.unique(rng.integers(0, 3000, rng.integers(0, 90)).astype(np.uint64))
        numbers = index.find(hashes)
        assert numbers.tolist() == [known.get(int(h), -1) for h in hashes]
        new = hashes[numbers < 0]
        known.update(zip(map(int, new), index.add(new).tolist(), strict=True))
    assert sorted(known.values()) == list(range(index.size))
