"""The filter audit against a plain run of every order on small tables."""

from __future__ import annotations

import random
import re
from itertools import permutations

from ledgerflow.llm.filter_audit import audit_filters

WORDS = re.compile(r"[^\x20\x09-\x0d]+")


def failed(text: str, before: set[str]) -> set[str]:
    words = WORDS.findall(text)
    tests = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in before,
    }
    return {name for name, fails in tests.items() if fails}


def plain_audit(rows, labels) -> dict:
    seen, docs, out = set(), [], {}
    for doc_id, lang, text in sorted(rows, key=lambda r: r[0]):
        docs.append((lang or "", failed(text or "", seen), *labels.get(doc_id, (0, 0))))
        seen.add(text or "")
    for part in {d[0] for d in docs}:
        own, shapley = [d for d in docs if d[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                fails = [d for d in own if name in d[1]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(d[1] == {name} for d in own), sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone)
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_every_order_equals_a_plain_run(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(k)}" for _ in range(n)) for k, n in [(900, 300), (900, 210), (60, 260), (5, 40)]]
    texts += [texts[0] + " #", "WORD " * 250, None, "", "\x0b \n", "é Ünï", texts[1].upper(), "a|b"]
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice(texts)) for i in range(120)]
    labels = {i: (rng.choice([0, 1]), rng.choice([0, 1])) for i in range(0, 120, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 as part", "2 as fails", "3 as n")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert found == plain_audit(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
