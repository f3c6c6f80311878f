"""Similar questions, suggested topics and vote drivers against plain Python and NumPy."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from textlens.operators import naive_bayes, regression, similarity
from textlens.plans import answer_reports, explore, question_matching
from textlens.plans.inputs import CounselInputs


def _texts(rng, n):
    # made-up words; low numbers are far more frequent
    return {i: Counter(f"w{int(rng.paretovariate(0.6)) % 200}" for _ in range(rng.randint(1, 30))) for i in range(n)}


def test_most_similar_equals_all_pairs(spark):
    texts = _texts(random.Random(1), 300)
    texts[300], texts[301] = texts[5], texts[5]  # equal texts
    listed = {i: i % 3 > 0 for i in texts}
    rows = [(i, listed[i], w, n) for i, words in texts.items() for w, n in words.items()]
    used = Counter(w for _, _, w, _ in rows)
    unit = {}
    for i, words in texts.items():
        v = {w: n * math.log(len(texts) / used[w]) for w, n in words.items()}
        length = math.sqrt(sum(x * x for x in v.values()))
        unit[i] = {w: x / length for w, x in v.items() if x > 0} if length else {}
    expected = {}
    for i in (i for i in texts if not listed[i]):
        near = {j: round(sum(x * unit[j].get(w, 0) for w, x in unit[i].items()), 10) for j in texts if listed[j]}
        for position, j in enumerate(sorted((j for j in near if near[j] > 0), key=lambda j: (-near[j], j))[:5], 1):
            expected[i, position] = (j, near[j])
    table = spark.createDataFrame(rows, "id long, listed boolean, word string, n long")
    found = {(r["id"], r["position"]): (r["similar_id"], round(r["similarity"], 10)) for r in similarity.most_similar(table, 5).collect()}
    assert found == expected
    assert similarity.most_similar(table.limit(0), 5).count() == 0


def test_most_similar_sends_on_only_the_best_of_each_block(spark, monkeypatch):
    # made-up texts that all share a word
    rows = [(i, i % 2 == 0, w, 1) for i in range(400) for w in ("common", f"w{i % 7}", f"v{i % 11}")] + [(400, True, "else", 1)]
    table = spark.createDataFrame(rows, "id long, listed boolean, word string, n long")
    whole = similarity.most_similar(table, 3).collect()
    assert len(whole) == 600
    monkeypatch.setattr(similarity, "BLOCK_WORDS", 100)
    sent, best = [], similarity._best
    monkeypatch.setattr(similarity, "_best", lambda found, k: sent.append(found.count()) or best(found, k))
    in_blocks = similarity.most_similar(table, 3).collect()
    as_rows = lambda found: sorted((r["id"], r["position"], r["similar_id"], round(r["similarity"], 12)) for r in found)
    assert as_rows(in_blocks) == as_rows(whole)
    assert max(sent) <= 200 * 3 * 7  # 200 texts ask, three of each of seven blocks; 40,000 pairs share a word


def _refit(texts, topics, asked, smoothing):
    """The suggestion for one question by a model of all others."""
    others = [i for i in texts if i != asked]
    counts, questions = defaultdict(Counter), Counter(topics[i] for i in others)
    for i in others:
        counts[topics[i]].update(texts[i])
    known = set().union(*[texts[i] for i in others])
    scores = {}
    for t in set(topics.values()):
        size = sum(counts[t].values()) + smoothing * len(known)
        scores[t] = math.log((questions[t] + 1) / (len(texts) + len(set(topics.values()))))
        scores[t] += sum(n * math.log((counts[t][w] + smoothing) / size) for w, n in texts[asked].items() if w in known)
    best = max(scores, key=lambda t: (scores[t], t))
    return best, 1 / sum(math.exp(s - scores[best]) for s in scores.values())


def test_suggestions_equal_a_refit_without_the_question(spark, tmp_path):
    rng = random.Random(2)
    texts = _texts(rng, 60)
    texts[60] = Counter(["only", "here"])
    topics = {i: rng.choice("aaabbc") for i in texts} | {7: "rare"}
    rows = [(i, topics[i], w, n) for i, words in texts.items() for w, n in words.items()]
    table = spark.createDataFrame(rows, "id long, topic string, word string, n long")
    naive_bayes.fit_topic_words(table, str(tmp_path / "model"))
    model = naive_bayes.load_topic_words(spark, str(tmp_path / "model"))
    found = {r["id"]: (r["suggested"], r["probability"]) for r in naive_bayes.suggest_topics(table, model, 0.1).collect()}
    assert set(found) == set(texts)
    for i in texts:
        topic, probability = _refit(texts, topics, i, 0.1)
        assert found[i] == (topic, pytest.approx(probability))


def test_suggestions_beat_the_most_frequent_topic(spark, sf001):
    found = question_matching.question_topic_suggestions(spark, sf001).collect()
    topics = {r["questionID"]: r["topic"] for r in explore.question_primary_topic(spark, sf001).collect()}
    assert all(topics[r["questionID"]] == r["topic"] and 0 < r["probability"] <= 1 for r in found)
    right = sum(r["topic"] == r["suggested"] for r in found) / len(found)
    assert right > max(Counter(r["topic"] for r in found).values()) / len(found)
    again = question_matching.question_topic_suggestions(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found))


def test_new_questions_are_filed_from_saved_counts(spark, tmp_path):
    # made-up questions
    counts = spark.createDataFrame([(1, "sleep", "tired", 3), (2, "work", "boss", 3)], "id long, topic string, word string, n long")
    naive_bayes.fit_topic_words(counts, str(tmp_path / "model"))
    new = spark.createDataFrame([(8, "So tired, tired!"), (9, "My BOSS."), (10, None)], "questionID long, questionText string")
    stop = spark.createDataFrame([("so",), ("my",)], "word string")
    found = question_matching.file_new_questions(new, stop, str(tmp_path / "model")).collect()
    assert {r["questionID"]: r["suggested"] for r in found} == {8: "sleep", 9: "work"}


def _solve(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
    missed = ((y - x @ coefficients) ** 2).sum()
    errors = np.sqrt(missed / (len(x) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    return coefficients, errors, 1 - missed / ((y - y.mean()) ** 2).sum()


def test_vote_drivers_equal_numpy(spark, sf0001):
    traits = answer_reports.answer_traits(CounselInputs(spark, sf0001)).toPandas()
    found = answer_reports.answer_vote_drivers(spark, sf0001).toPandas()
    names = [c for c in traits if c != "upvotes" and traits[c].nunique() > 1]
    coefficients, errors, fit = _solve(traits[names].to_numpy(float), traits["upvotes"].to_numpy(float))
    got = found.set_index("term").loc[["intercept", *names]]
    assert len(found) == len(names) + 1 and set(found["answers"]) == {len(traits)}
    assert got["coefficient"].to_numpy() == pytest.approx(coefficients, rel=1e-6, abs=1e-9)
    assert got["std_error"].to_numpy() == pytest.approx(errors, rel=1e-6)
    assert got["r_squared"].iloc[0] == pytest.approx(fit, rel=1e-6)


def test_regression_on_dependent_constant_and_few_rows(spark):
    rows = spark.createDataFrame([(float(i), 2.0 * i, 7.0, 3.0 * i + 1) for i in range(9)], "a double, twice double, same double, y double")
    found = {r["term"]: r for r in regression.least_squares(rows, "y", ["a", "twice", "same"]).collect()}
    assert set(found) == {"intercept", "a", "twice"} and found["a"]["std_error"] is None
    assert found["a"]["coefficient"] + 2 * found["twice"]["coefficient"] == pytest.approx(3)
    assert regression.least_squares(rows, "same", ["a"]).first()["r_squared"] is None
    assert regression.least_squares(rows.limit(1), "y", ["a"]).first()["std_error"] is None
    assert regression.least_squares(rows.limit(0), "y", ["a"]).count() == 0
