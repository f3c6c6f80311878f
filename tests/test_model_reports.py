"""Reports on fitted models: numbers that must agree within one fit."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from textlens.plans import classification, topic_models


def test_label_order_and_spread_follow_topic_shares(spark, sf0001):
    order = {r["label"]: r for r in topic_models.lda_label_order_k4(spark, sf0001).collect()}
    gammas, documents = defaultdict(list), defaultdict(set)
    for r in topic_models.lda_doc_topics_k4(spark, sf0001).collect():
        gammas[r["label"]].append(r["gamma"] * r["topic"])
        documents[r["label"]].add(r["document"])
    scores = {label: float(np.mean(values)) for label, values in gammas.items()}
    assert [order[label]["position"] for label in sorted(scores, key=scores.get)] == list(range(1, len(scores) + 1))
    for label, row in order.items():
        assert row["documents"] == len(documents[label]) and abs(row["score"] - scores[label]) < 1e-9

    shares = defaultdict(list)
    for r in topic_models.lda_doc_topics_k2(spark, sf0001).collect():
        shares[r["label"], r["topic"]].append(r["gamma"])
    spread = topic_models.lda_gamma_spread_k2(spark, sf0001).collect()
    assert {(r["label"], r["topic"]) for r in spread} == set(shares)
    for r in spread:
        values = shares[r["label"], r["topic"]]
        assert r["n"] == len(values)
        assert np.allclose([r["q1"], r["median"], r["q3"]], np.quantile(values, [0.25, 0.5, 0.75]))


def test_two_class_error_curve_adds_up(spark, sf0001):
    rows = classification.forest_error_curve_2class(spark, sf0001).collect()
    curve = {(r["trees"], r["label"]): r for r in rows}
    labels = {r["label"] for r in rows} - {"overall"}
    assert len(rows) == len(curve) == 500 * (len(labels) + 1)
    for trees in range(1, 501):
        for count in ("oob_rows", "wrong"):
            assert curve[trees, "overall"][count] == sum(curve[trees, label][count] for label in labels)
        if trees > 1:
            assert all(curve[trees, label]["oob_rows"] >= curve[trees - 1, label]["oob_rows"] for label in labels)
