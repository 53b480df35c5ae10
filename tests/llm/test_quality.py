"""Quality figures against a direct count, and the cascade against its rules one by one."""

from __future__ import annotations

import collections
import re

from ledgerflow.llm import quality, queries
from tests.conftest import data_dir
from tests.llm.tables import documents, odd_texts

WORD = r"[^\x20\x09-\x0D]+"


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    figures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))
    return (*figures, len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_figures_and_verdicts(spark):
    texts = odd_texts(4)
    got = {r.doc_id: r for r in quality.judge_quality(documents(spark, texts, {"kept": True, "n_words": 3})).collect()}
    assert {k: tuple(r)[1:7] for k, r in got.items()} == {i: counted(t) for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        measured = quality.Measured([text])
        assert got[i].kept == (not any(rule.rejects(measured)[0] for rule in quality.RULES))


def test_filter_keeps_whole_rows(spark):
    texts = odd_texts(5)
    docs = documents(spark, texts, {"kept": "x", "rule": 1})
    kept = quality.filter_quality(docs)
    assert kept.columns == docs.columns
    want = [i for i, t in enumerate(texts) if quality.passing([t], quality.RULES)[0]]
    assert sorted(r.doc_id for r in kept.collect()) == want
    assert quality.filter_quality(docs.filter("false")).count() == 0


def test_costly_rules_that_reject_little_come_last(spark):
    slow = quality.Rule("slow", lambda x: sum(x.n_words) + sum(range(300_000)) < 0 * x.n_words)
    rules = [slow, quality.Rule("all", lambda x: x.n_words >= 0)]
    assert [r.name for r in quality.order_rules(documents(spark, ["a b"] * 50), rules)] == ["all", "slow"]


def test_table_job(spark):
    folder = data_dir("odd")
    want = {r.doc_id: counted(r.text) for r in queries.documents(spark, folder).collect()}
    got = queries.quality_verdicts(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == want
    assert not any(r.kept and r.base_failed for r in got)
