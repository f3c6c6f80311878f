"""The fused feature aggregate equals the step-by-step chain of joins and outer merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_folder
from textlens.config import ABSOLUTIST_WORDS, PROFILE_EMOTIONS, PROFILE_FEATURES
from textlens.operators.features import merge_outer
from textlens.operators.lexicon import join_emotions, join_valence
from textlens.operators.ranking import order_categories
from textlens.plans.feature_tables import question_features
from textlens.plans.inputs import CounselInputs


def test_fused_features_equal_merge_chain(spark):
    inp = CounselInputs(spark, golden_folder(spark))
    tokens = inp.question_tokens
    per = [tokens.groupBy("questionID").agg(F.count(F.lit(1)).alias("ttl"))]
    emo = join_emotions(tokens, inp.emotion)
    for e in PROFILE_EMOTIONS:
        per.append(emo.filter(F.col("sentiment") == e).groupBy("questionID").agg(F.count(F.lit(1)).alias(e)))
    per.append(join_valence(tokens, inp.valence).groupBy("questionID").agg(F.avg("value").alias("sentiment_score")))
    per.append(tokens.filter(F.col("word").isin(list(ABSOLUTIST_WORDS))).groupBy("questionID")
               .agg(F.count(F.lit(1)).alias("abs")))
    chain = merge_outer(per, "questionID")
    names = dict(zip(PROFILE_EMOTIONS, ("anger_coef", "fear_coef", "sad_coef", "disgust_coef")))
    chain = chain.select("questionID", "sentiment_score",
                         *[(F.col(e) / F.col("ttl")).alias(n) for e, n in names.items()],
                         (F.col("abs") / F.col("ttl")).alias("abs_coef"))
    want = {r["questionID"]: r for r in chain.collect()}
    got = {r["questionID"]: r for r in question_features(inp).collect()}
    assert set(got) == set(want)
    for q in got:
        for c in PROFILE_FEATURES:
            assert got[q][c] == pytest.approx(want[q][c])


def test_order_categories(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 5.0), ("b", 1.0), ("c", 2.0), ("c", 2.0)], "t string, v double")
    freq = {r["t"]: r["position"] for r in order_categories(df, "t").collect()}
    assert freq == {"b": 1, "c": 2, "a": 3}
    med = {r["t"]: r["position"] for r in order_categories(df, "t", "v", "median", descending=False).collect()}
    assert med == {"a": 1, "c": 2, "b": 3}
