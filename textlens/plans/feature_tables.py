"""Per-question feature tables for clustering and classification.

The six-feature profile uses the all-questions cleaning profile over every topic; the
eight-feature labelled table uses the selected-questions profile over the four main
topics and carries a four-class or merged two-class label. Both are written as tables:
every model downstream reads the written features instead of re-tokenizing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.config import (
    LABELLED_EMOTIONS, LABELLED_FEATURES, MAIN_TOPICS, MERGED_LABELS, PROFILE_EMOTIONS,
    PROFILE_FEATURES,
)
from textlens.functions.labels import map_values
from textlens.operators.features import feature_columns, token_counts
from textlens.operators.tokens import filter_topics
from textlens.plans.inputs import CounselInputs
from textlens.plans.reference_sql import ABSOLUTIST_LIST, QUESTION_TOKEN_CTES
from textlens.session import persist_table


def question_features(inp: CounselInputs) -> DataFrame:
    """Six features per question id with at least one cleaned token (all rows pooled)."""
    counts = token_counts(inp.scored(inp.question_tokens), ["questionID"], PROFILE_EMOTIONS)
    return counts.select("questionID", *feature_columns(PROFILE_EMOTIONS)).select(
        "questionID", *PROFILE_FEATURES)


def question_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six emotional features per question, written as a table."""
    return persist_table(question_features(CounselInputs(spark, data_dir)), "question_features")


_EMO_WIDE = """
e AS (SELECT word,
             max(CASE WHEN sentiment = 'anger' THEN 1 ELSE 0 END) AS anger,
             max(CASE WHEN sentiment = 'fear' THEN 1 ELSE 0 END) AS fear,
             max(CASE WHEN sentiment = 'sadness' THEN 1 ELSE 0 END) AS sadness,
             max(CASE WHEN sentiment = 'disgust' THEN 1 ELSE 0 END) AS disgust,
             max(CASE WHEN sentiment = 'joy' THEN 1 ELSE 0 END) AS joy,
             max(CASE WHEN sentiment = 'trust' THEN 1 ELSE 0 END) AS trust
      FROM emotion_lexicon GROUP BY word)
"""

QUESTION_FEATURE_TABLE_SQL = f"""
WITH {QUESTION_TOKEN_CTES}, {_EMO_WIDE}
SELECT questionID,
       coalesce(avg(v.value), 0) AS sentiment_score,
       coalesce(sum(e.anger), 0) / count(*) AS anger_coef,
       coalesce(sum(e.fear), 0) / count(*) AS fear_coef,
       coalesce(sum(e.sadness), 0) / count(*) AS sad_coef,
       coalesce(sum(e.disgust), 0) / count(*) AS disgust_coef,
       count_if(clean.word IN ({ABSOLUTIST_LIST})) / count(*) AS abs_coef
FROM clean LEFT JOIN valence_lexicon v USING (word) LEFT JOIN e USING (word)
GROUP BY questionID
"""


def labelled_features(inp: CounselInputs, label_map: Mapping[str, str] | None = None) -> DataFrame:
    """Eight features and a label per question of the four main topics.

    The label is the alphabetically first (mapped) topic among the id's selected question
    rows. Mapping labels never changes a feature, since features pool the id's tokens.
    """
    counts = token_counts(inp.scored(inp.selected_tokens), ["questionID"], LABELLED_EMOTIONS)
    feats = counts.select("questionID", *feature_columns(LABELLED_EMOTIONS))
    rows = filter_topics(inp.questions, MAIN_TOPICS)
    label = map_values("topic", label_map) if label_map else F.col("topic")
    labels = rows.groupBy("questionID").agg(F.min(label).alias("topic"))
    return feats.join(labels, "questionID").select("questionID", *LABELLED_FEATURES, "topic")


def labelled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight features with the four-class topic label, written as a table."""
    return persist_table(labelled_features(CounselInputs(spark, data_dir)), "labelled_features")


def labelled_feature_table_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight features with the merged two-class label, written as a table."""
    feats = labelled_features(CounselInputs(spark, data_dir), MERGED_LABELS)
    return persist_table(feats, "labelled_features_merged")


_LABELLED_BODY = f"""
WITH {QUESTION_TOKEN_CTES}, {_EMO_WIDE},
f AS (
  SELECT questionID,
         coalesce(sum(e.anger), 0) / count(*) AS anger_coef,
         coalesce(sum(e.fear), 0) / count(*) AS fear_coef,
         coalesce(sum(e.sadness), 0) / count(*) AS sad_coef,
         coalesce(sum(e.disgust), 0) / count(*) AS disgust_coef,
         coalesce(sum(e.joy), 0) / count(*) AS joy_coef,
         coalesce(sum(e.trust), 0) / count(*) AS trust_coef,
         coalesce(avg(v.value), 0) AS sentiment_score,
         count_if(selected.word IN ({ABSOLUTIST_LIST})) / count(*) AS abs_coef
  FROM selected LEFT JOIN valence_lexicon v USING (word) LEFT JOIN e USING (word)
  GROUP BY questionID),
l AS (SELECT questionID, min({{label}}) AS topic FROM questions
      WHERE topic IN ('depression', 'relationships', 'intimacy', 'anxiety') GROUP BY questionID)
SELECT f.*, l.topic FROM f JOIN l USING (questionID)
"""

LABELLED_FEATURE_TABLE_SQL = _LABELLED_BODY.replace("{label}", "topic")
LABELLED_FEATURE_TABLE_MERGED_SQL = _LABELLED_BODY.replace(
    "{label}",
    "CASE WHEN topic IN ('depression', 'anxiety') THEN 'anxiety+depression' "
    "WHEN topic IN ('relationships', 'intimacy') THEN 'relationships' ELSE topic END",
)
