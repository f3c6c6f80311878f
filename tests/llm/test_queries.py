"""The ready-made queries over a small data folder with nulls and repeated rows, against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import corpus_pipeline
from tests.llm.test_centroids import _cluster
from tests.llm.test_filter_audit import _expected as audited
from tests.llm.test_passages import _expected as without_passages
from textlens.llm import queries
from textlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def _documents(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text", "source").collect()]


def test_repeated_passages(spark, odd):
    expected = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in
                without_passages(_documents(spark, odd), 35)]
    found = map(tuple, queries.repeated_passages(spark, odd).collect())
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_filter_interactions(spark, sf0001):
    rows = [(*r, None) for r in _documents(spark, sf0001)]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in read_table(spark, sf0001, "labels").collect()}
    found = queries.filter_interactions(spark, sf0001).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in found} == audited(rows, labels)


def test_vector_clusters(spark, sf0001):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, sf0001, "embeddings").collect()]
    expected = _cluster(rows, 16, 3, 64)
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    found = {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in queries.vector_clusters(spark, sf0001).collect()}
    assert found == {i: (c, d, digest(centroid)) for i, (c, d, centroid) in expected.items()}


def test_mixed_sources_meet_their_targets(spark, sf001):
    rows = queries.mixed_sources(spark, sf001).collect()
    sizes = {i: len(re.findall(WORD, t or "")) for i, t, _ in _documents(spark, sf001)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    source = {i: s for i, _, s in _documents(spark, sf001)}
    taken, target = Counter(), {}
    for r in rows:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) < 0.1 * sum(sizes.values())
    assert sum(target.values()) - 1.5 * sum(sizes.values()) < 1


def test_pipeline_from_documents_to_token_files(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    before, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == before and 0 < docs.count() <= kept
        kept = docs.count()
    found = corpus_pipeline.run(spark, sf0001).orderBy("start").collect()
    assert {r["doc_id"] for r in found} <= {r["doc_id"] for r in docs.collect()}
    assert [r["start"] for r in found] == [sum(x["n_tokens"] for x in found[:i]) for i in range(len(found))]
