"""LDA on documents drawn from disjoint vocabularies, and the steps after a fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlens.operators import topics
from textlens.operators.topics import (
    align_topics, doc_topics, dominant_topics, fit_lda, label_confusion, log_perplexity,
    term_counts, top_terms, topic_terms, vocabulary,
)


@pytest.fixture(scope="module")
def disjoint(spark):
    rng = np.random.default_rng(1)
    labels = ["alpha", "beta", "gamma", "delta"]
    rows = []
    for li, lab in enumerate(labels):
        vocab = [f"{lab}{j}" for j in range(20)]
        for d in range(50):
            doc = li * 1000 + d
            rows += [(doc, lab, w) for w in rng.choice(vocab, size=30)]
    return spark.createDataFrame(rows, "questionID long, label string, word string")


def test_lda_recovers_disjoint_topics(spark, disjoint):
    counts = term_counts(disjoint)
    vocab = vocabulary(counts).cache()
    idx = [r["term_index"] for r in vocab.collect()]
    assert sorted(idx) == list(range(80))
    words = fit_lda(counts, 4, seed=123)
    beta = topic_terms(words, 4)
    sums = beta.groupBy("topic").agg(F.sum("beta").alias("s")).collect()
    assert len(sums) == 4 and all(abs(r["s"] - 1) < 1e-6 for r in sums)
    gamma = doc_topics(words, counts, 4)
    gs = gamma.groupBy("document").agg(F.sum("gamma").alias("s")).collect()
    assert len(gs) == 200 and all(abs(r["s"] - 1) < 1e-6 for r in gs)
    labels = disjoint.select(F.col("questionID").alias("document"), "label").distinct()
    dom = dominant_topics(gamma.join(labels, "document"))
    names = align_topics(dom)
    assert names.count() == 4
    conf = label_confusion(dom, names).collect()
    diag = sum(r["n"] for r in conf if r["label"] == r["calcName"])
    assert diag / sum(r["n"] for r in conf) > 0.9
    # a word has 20 equally likely ones beside it, once the topic is known
    assert log_perplexity(counts, beta, gamma) == pytest.approx(np.log(20), abs=0.1)
    top = top_terms(beta)
    assert top.filter(F.col("position") == 1).count() == 4


def test_alignment_is_greedy_and_one_to_one(spark):
    rows = [(1, 1, "a")] * 5 + [(2, 1, "b")] * 5 + [(3, 2, "a")] * 4 + [(4, 3, "c")] * 2
    dom = spark.createDataFrame(rows, "document long, topic int, label string")
    names = {r["topic"]: (r["calcName"], r["n"]) for r in align_topics(dom).collect()}
    # topic 1 ties between a and b (5 each): the lower label wins; topic 2 cannot reuse a
    assert names == {1: ("a", 5), 3: ("c", 2)}


def test_topic_model_is_fitted_once_per_words_and_settings(spark, odd):
    from textlens.plans.topic_models import fit_topics

    first = fit_topics(spark, odd, 2)
    again = fit_topics(spark, odd, 2, merged=True)
    other_k = fit_topics(spark, odd, 3)
    assert again.path == first.path and other_k.path != first.path
    assert again.terms.count() == first.terms.count() > 0


def test_topics_are_found_from_other_seeds_and_name_new_documents(spark, disjoint):
    counts = term_counts(disjoint)
    for seed in (1, 2):
        words = fit_lda(counts, 4, seed=seed)
        new = spark.createDataFrame(
            [(i, f"{label}{j}", 2) for i, label in enumerate(["alpha", "beta", "gamma", "delta"]) for j in range(5)]
            + [(4, "unknown", 1)], "questionID long, word string, n long")
        best = dominant_topics(doc_topics(words, new, 4)).collect()
        assert sorted(r["document"] for r in best) == [0, 1, 2, 3]
        assert len({r["topic"] for r in best}) == 4


def test_topics_without_documents(spark):
    counts = spark.createDataFrame([], "questionID long, word string, n long")
    words = fit_lda(counts, 2, passes=1)
    assert topic_terms(words, 2).count() == doc_topics(words, counts, 2).count() == 0


def test_each_block_of_documents_gets_a_word_once(spark, monkeypatch):
    monkeypatch.setattr(topics, "BLOCK_ROWS", 100)
    counts = spark.range(60).selectExpr("id AS questionID", "explode(sequence(1, 10)) AS i").selectExpr(
        "questionID", "concat('w', i) AS word", "i AS n")
    numbers = topics._numbered(counts.select("word").distinct())
    docs, block_words = topics._in_blocks(counts, numbers, "questionID")
    assert docs.count() == 60 and docs.selectExpr("sum(size(terms))").first()[0] == 600
    assert block_words.count() == 10 * docs.select("block").distinct().count() > 10
