"""The corpus pipeline and the jobs that learn from labels, over whole tables."""

from __future__ import annotations

import hashlib

import corpus_pipeline
import numpy as np

from ledgerflow.llm import queries
from tests.conftest import data_dir


def test_pipeline_keeps_one_of_each_text_and_decodes_it(spark):
    folder = data_dir("sf0.001")
    docs = {r.doc_id: r.text or "" for r in queries.documents(spark, folder).collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == len({docs[r.doc_id] for r in rows})
    assert all(hashlib.sha256(docs[r.doc_id].encode()).hexdigest() == r.decoded_sha256 for r in rows)
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").collect()}
    texts = {docs[r.doc_id] for r in rows}
    # Clean documents stay, but for copies and near copies of others.
    assert np.mean([docs[i] in texts for i in good]) > 0.8


def test_mixed_documents_meet_their_targets(spark):
    folder = data_dir("sf0.001")
    rows = queries.mixed_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in queries.documents(spark, folder).collect())
    tokens = sum(np.array(r.posteriors) * r.rate * r.n_tokens for r in rows)
    assert np.allclose(tokens / tokens.sum(), [queries.TARGETS[d] for d in ("good", "poor", "toxic")], atol=0.002)


def test_toxicity_scores_tell_held_out_documents_apart(spark):
    folder = data_dir("sf0.01")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.toxicity_scores(spark, folder).collect() if r.held_out and toxic.get(r.doc_id) is not None]
    caught = [r.predicted for r in rows if toxic[r.doc_id]]
    alarms = [r.predicted for r in rows if not toxic[r.doc_id]]
    assert np.mean(caught) > 0.5 and np.mean(alarms) < 0.1
