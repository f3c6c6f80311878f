"""Hand-checked results on the seven-row fixture: ties and the cleaning rules."""

from __future__ import annotations

import pytest

from tests.fixtures import golden_folder
from textlens.plans import (
    explore as E, feature_tables as FT, lexicon_reports as L, token_tables as TT,
)


@pytest.fixture(scope="module")
def folder(spark):
    return golden_folder(spark)


def by_id(df, key="questionID"):
    return {r[key]: r for r in df.collect()}


def test_question_features(spark, folder):
    feats = by_id(FT.question_feature_table(spark, folder))
    totals = by_id(L.question_token_totals(spark, folder))
    assert set(feats) == {1, 2, 3, 5}  # question 4 has no token
    assert {k: v["ttl_words"] for k, v in totals.items()} == {1: 3, 2: 3, 3: 10, 5: 1}
    # depressed is rewritten to depression before scoring, so only "alone" has valence
    assert feats[1]["sentiment_score"] == pytest.approx(-2)
    assert feats[1]["sad_coef"] == pytest.approx(2 / 3)
    assert feats[1]["abs_coef"] == pytest.approx(1 / 3)
    # "all" is a stop word, so it cannot count as absolutist
    assert feats[2]["sentiment_score"] == pytest.approx(-3)
    assert feats[2]["fear_coef"] == pytest.approx(2 / 3)
    assert feats[2]["abs_coef"] == 0
    assert feats[3]["sentiment_score"] == pytest.approx(3)
    assert feats[5]["sentiment_score"] == 0 and feats[5]["fear_coef"] == 0
    for r in feats.values():
        assert r["anger_coef"] == 0 and r["disgust_coef"] == 0


def test_topic_emotion_share_counts_joined_rows(spark, folder):
    share = by_id(L.topic_emotion_share(spark, folder), "topic")
    assert share["anxiety"]["total"] == 4
    assert share["anxiety"]["fear_share"] == pytest.approx(2 / 4)


def test_selected_profile_keeps_fillers(spark, folder):
    rows = TT.clean_selected_tokens(spark, folder).collect()
    counts = {}
    for r in rows:
        counts[r["questionID"]] = counts.get(r["questionID"], 0) + 1
    assert counts[1] == 4 and counts[2] == 4
    assert 5 not in counts  # parenting is not a main topic


def test_leaderboard_keeps_ties(spark, folder):
    top = {r["therapist"]: (r["upvotes"], r["rank"]) for r in E.therapist_vote_leaderboard(spark, folder, n=2).collect()}
    assert top == {"Alex Rivera Counselo": (5, 1), "Sam Lee": (3, 2), "Jo Park": (3, 2)}


def test_topic_leaders_ties(spark, folder):
    leaders = [r for r in E.topic_vote_leaders(spark, folder).collect() if r["topic"] == "depression"]
    assert sorted(r["therapist"] for r in leaders) == ["Alex Rivera Counselo", "Sam Lee"]


def test_labels_take_the_first_topic(spark, folder):
    labelled = by_id(FT.labelled_feature_table(spark, folder))
    assert labelled[3]["topic"] == "intimacy"
    merged = by_id(FT.labelled_feature_table_merged(spark, folder))
    assert merged[3]["topic"] == "relationships"
    assert merged[1]["topic"] == "anxiety+depression"
    for c in ("sentiment_score", "abs_coef", "trust_coef"):
        assert merged[3][c] == labelled[3][c]


def test_token_pattern_examples(spark, folder):
    from pyspark.sql import functions as F
    from textlens.functions.text import token_array
    row = spark.range(1).select(token_array(F.lit("I'm 20s, self-esteem 3.5 I’m 'quoted' 1,000 5.Then café a_b")).alias("t")).first()
    assert row["t"] == ["i'm", "20s", "self", "esteem", "3.5", "i’m", "quoted", "1", "000", "5.then", "café", "a_b"]


def test_profile_of_small_table(spark, folder):
    prof = by_id(E.profile_counsel_table(spark, folder), "column")
    up = prof["upvotes"]
    assert (up["rows"], up["missing"], up["min"], up["max"]) == (7, 0, 0.0, 3.0)
    # sorted votes 0 0 0 2 3 3 3: positions 2.5, 4, 5.5
    assert (up["q1"], up["median"], up["q3"]) == (0.0, 2.0, 3.0)
    assert prof["topic"]["kind"] == "text" and prof["topic"]["min"] is None
