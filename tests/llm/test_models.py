"""Toxicity on held-out texts, mixing against its targets, licences against their texts. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from ledgerflow.llm import licenses, mixing, queries, toxicity
from ledgerflow.llm.fitting import labelled_sample
from tests.llm.tables import documents, odd_texts


class Given:
    """Posteriors written in the texts themselves."""

    domains = ("good", "poor", "toxic")

    def posteriors(self, texts):
        found = np.array([[float(x) for x in t.split()] for t in texts]).reshape(-1, 3)
        return found, np.full(len(texts), 100)


def labelled_texts(rng: random.Random, count: int) -> tuple[list[str], list[int]]:
    texts, toxic = [], []
    for i in range(count):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 150))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumbleworm", "zonkhead", "Grumblewormish"])
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    return texts, toxic


def test_toxicity_on_held_out_texts(spark):
    texts, toxic = labelled_texts(random.Random(1), 500)
    network = toxicity.fit_toxicity(spark.createDataFrame(list(zip(texts[:400], toxic[:400], strict=True)), "text string, toxic int"))
    got = network.score(texts[400:]) >= 0.3
    assert (got == np.array(toxic[400:])).mean() > 0.9
    odd = odd_texts(13, 20)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, odd, {"score": "x"}), network).collect()}
    assert len(scores) == len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == 0


def test_gradients():
    texts, toxic = labelled_texts(random.Random(2), 12)
    net, x = toxicity.Network(3), toxicity.Inputs(texts)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    label = np.array(toxic, float)[x.text]

    def loss() -> float:
        p = net.forward(net.vectors(x), x.windows)
        return float(-(label * np.log(p) + (1 - label) * np.log(1 - p)).mean())

    slopes = net.gradients(x, x.windows, label)
    for name in ("in0", "turn1", "attend", "out", "bias0", "words"):
        at = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        old = net.p[name][at]
        sides = []
        for step in (1e-2, -1e-2):
            net.p[name][at] = old + step
            sides.append(loss())
        net.p[name][at] = old
        assert abs((sides[0] - sides[1]) / 2e-2 - slopes[name][at]) < 0.05 * abs(slopes[name][at]) + 1e-4, name


def test_mixing_meets_its_targets(spark):
    rng = random.Random(4)
    kinds = {"sea": ["wave", "salt", "boat", "tide"], "hill": ["rock", "goat", "path", "pine"]}
    texts = [" ".join(rng.choices(kinds["sea" if i % 4 else "hill"] + ["the", "of"], k=40)) for i in range(400)]
    rows = documents(spark, [*texts, None, ""], {"rate": 1, "domain": "x"})
    table = spark.createDataFrame([(t, "sea" if i % 4 else "hill") for i, t in enumerate(texts[:200])], "text string, domain string")
    mixed = mixing.mix(rows, mixing.fit_domains(table), {"sea": 0.5, "hill": 0.5}).collect()
    assert len(mixed) == 402 and all(r.rate >= 0 for r in mixed)
    tokens = sum(np.array(r.posteriors) * r.rate * r.n_tokens for r in mixed)
    assert np.allclose(tokens, 8000, rtol=0.01)
    assert abs(sum(r.copies for r in mixed) - 400) < 60
    assert mixing.mix(rows.filter("false"), mixing.fit_domains(table), {"sea": 1.0}).count() == 0


def test_licences(spark):
    texts = [
        licenses.MIT_TEXT, "MIT Licence\n\nCopyright (c) 2020 Some Body\n\n" + licenses.MIT_TEXT.upper(), "A story.\nReleased under the MIT License.\nThe end.",
        "This work is licenced under the GNU General Public Licence, Version 3!", "Licensed under CC BY-NC 4.0.", "the MIT campus released a licence plate", None, "",
    ]
    got = {r.doc_id: (r.whole, r.notices) for r in licenses.find_licenses(documents(spark, texts, {"digest": 1, "whole": 2}), licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(8)] == [
        ("MIT", ["MIT"]), ("MIT", ["MIT"]), (None, ["MIT"]), ("GPL-3.0", ["GPL-3.0"]), ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]), (None, []), (None, []), (None, []),
    ]


def test_mixing_without_a_domain_keeps_the_others(spark):
    labelled = spark.createDataFrame([(f"{d} word{i} {d}er", d) for i in range(40) for d in ("apple", "stone")], "text string, domain string")
    docs = documents(spark, [f"apple word{i} appleer" for i in range(40)])
    rows = mixing.mix(docs, mixing.fit_domains(labelled), {"apple": 0.9, "stone": 0.1}).collect()
    assert sum(r.copies > 0 for r in rows) >= 30 and max(r.rate for r in rows) < 4


def test_mixing_meets_its_targets_where_posteriors_hardly_differ(spark):
    rng = np.random.default_rng(3)
    toxic = 1 / (1 + np.exp(-rng.normal(np.where(rng.random(3000) < 0.1, -2.25, -3.94), 1)))
    poor = rng.random(3000) * 0.2 * (1 - toxic)
    docs = documents(spark, [f"{1 - p - t} {p} {t}" for p, t in zip(poor, toxic, strict=True)])
    rows = mixing.mix(docs, Given(), {"good": 0.9, "poor": 0.09, "toxic": 0.01}).collect()
    shares = sum(np.array(r.posteriors) * r.rate for r in rows) / len(rows)
    assert np.allclose(shares, [0.9, 0.09, 0.01], atol=2e-4)


def test_whole_licences(spark):
    known = licenses.full_texts()
    assert {license for license, _ in known} >= {
        "MIT", "ISC", "Apache-2.0", "GPL-3.0", "GPL-2.0", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "BSD-2-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    }
    # As one long line for each paragraph, under a copyright line of nobody.
    texts = ["Copyright (c) 2020 Some Body\n\n" + "\n\n".join(" ".join(p.split()) if "opyright (" not in p else p for p in text.split("\n\n")) for _, text in known]
    got = {r.doc_id: r.whole for r in licenses.find_licenses(documents(spark, texts), licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(known))] == [license for license, _ in known]


def test_licence_title_with_its_short_name(spark):
    docs = documents(spark, ["The MIT License (MIT)\n\nCopyright (c) 2020 Some Body\n\n" + licenses.MIT_TEXT])
    assert licenses.find_licenses(docs, licenses.known_licenses(spark)).first().whole == "MIT"


def test_little_toxic_text_costs_no_clean_text(spark, monkeypatch):
    monkeypatch.setattr(queries, "labelled", lambda *_: None)
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda _: None)
    monkeypatch.setattr(mixing, "ToxicShare", lambda _: Given())
    monkeypatch.setattr(Given, "domains", ("clean", "spare", "toxic"))
    for toxic, kept in ((4, 2000), (200, 1800)):
        docs = documents(spark, ["0.1 0 0.9" if i < toxic else "0.9999 0 0.0001" for i in range(2000)])
        left = {r.doc_id for r in mixing.thin(docs, queries.mostly_clean(docs, spark, "")).select("doc_id").collect()}
        assert left >= set(range(toxic, 2000)) and kept <= len(left) <= kept + 40


def test_mixing_raises_a_rare_domain_to_its_target(spark):
    docs = documents(spark, ["0.1 0 0.9" if i < 2 else "0.8999 0.1 0.0001" if i % 2 else "0.9999 0 0.0001" for i in range(2000)])
    rows = mixing.mix(docs, Given(), {"good": 0.94, "poor": 0.05, "toxic": 0.01}).collect()
    assert np.allclose(sum(np.array(r.posteriors) * r.rate for r in rows) / len(rows), [0.94, 0.05, 0.01], atol=2e-4)


def test_sample_counts_each_text_once_and_moves_no_other(spark):
    texts = ["one toxic text"] * 50 + [f"clean {i}" for i in range(200)] + ["both labels"] * 2 + [None]
    docs = documents(spark, texts, {"hash": 1, "label": 2, "id": 3})
    labels = spark.createDataFrame([(i, int(i < 50 or i == 250)) for i in range(len(texts))] + [(999, 1)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", {1: 5, 0: 20}).collect()
    assert {r.text for r in sample if r.toxic == 1} == {"one toxic text", "both labels"}
    assert len(sample) == 22 == len(set(sample))
    assert labelled_sample(docs.filter("false"), labels, "toxic", {1: 5, 0: 20}).count() == 0


def test_licences_of_rows_without_an_id_and_of_blank_lines(spark):
    rows = [(None, "A plain story."), (None, licenses.MIT_TEXT), (3, "\n" * 100_000 + "x"), (4, " \n" * 100_000), (5, "a"), (5, licenses.MIT_TEXT)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark)).collect()
    assert sorted(((r.doc_id, r.whole) for r in found), key=str) == [(3, None), (4, None), (5, "MIT"), (5, None), (None, "MIT"), (None, None)]
