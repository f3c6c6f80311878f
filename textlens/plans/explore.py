"""Exploration of the raw export: questions per topic, therapists and their votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.config import MERGED_LABELS
from textlens.functions.labels import map_values
from textlens.operators.explore import (
    ACCEPTED_STATUSES, profile_table, validate_rows, vote_totals, with_therapist,
)
from textlens.operators.ranking import group_leaders, top_with_ties
from textlens.plans.inputs import CounselInputs
from textlens.session import new_output_path, persist_table, write_table


def topic_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct question records per topic, most frequent first."""
    q = CounselInputs(spark, data_dir).questions
    counts = q.groupBy("topic").agg(F.count(F.lit(1)).alias("questions"))
    return counts.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("questions"), "topic")).cast("int"))


TOPIC_QUESTION_COUNTS_SQL = """
WITH q AS (SELECT DISTINCT questionID, questionTitle, questionText, topic FROM counsel_answers),
c AS (SELECT topic, CAST(count(*) AS BIGINT) AS questions FROM q GROUP BY topic)
SELECT topic, questions,
       CAST(row_number() OVER (ORDER BY questions DESC, topic) AS INTEGER) AS position
FROM c
"""

_THERAPIST_CTE = """
t AS (SELECT topic, substring(therapistInfo, 1, 20) AS therapist, upvotes
      FROM counsel_answers WHERE therapistInfo IS NOT NULL)
"""


def therapist_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total upvotes and answers of every therapist over all answer rows."""
    chat = with_therapist(CounselInputs(spark, data_dir).chat)
    return vote_totals(chat, ["therapist"])


THERAPIST_VOTES_SQL = f"""
WITH {_THERAPIST_CTE}
SELECT therapist, CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS upvotes,
       CAST(count(*) AS BIGINT) AS answers
FROM t GROUP BY therapist
"""


def topic_therapist_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total upvotes and answers per topic and therapist."""
    chat = with_therapist(CounselInputs(spark, data_dir).chat)
    return vote_totals(chat, ["topic", "therapist"])


TOPIC_THERAPIST_VOTES_SQL = f"""
WITH {_THERAPIST_CTE}
SELECT topic, therapist, CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS upvotes,
       CAST(count(*) AS BIGINT) AS answers
FROM t GROUP BY topic, therapist
"""


def therapist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each therapist key with its number of distinct descriptions and answer rows."""
    chat = with_therapist(CounselInputs(spark, data_dir).chat)
    per_info = chat.groupBy("therapist", "therapistInfo").agg(F.count(F.lit(1)).alias("n"))
    return per_info.groupBy("therapist").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("answers"))


THERAPIST_KEYS_SQL = """
SELECT substring(therapistInfo, 1, 20) AS therapist,
       CAST(count(DISTINCT therapistInfo) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS answers
FROM counsel_answers WHERE therapistInfo IS NOT NULL GROUP BY 1
"""


def therapist_vote_leaderboard(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` therapists with most upvotes, ties at the cut-off kept."""
    totals = vote_totals(with_therapist(CounselInputs(spark, data_dir).chat), ["therapist"])
    return top_with_ties(totals.select("therapist", "upvotes"), "upvotes", n).select(
        "therapist", "upvotes", "rank")


THERAPIST_VOTE_LEADERBOARD_SQL = f"""
WITH {_THERAPIST_CTE},
s AS (SELECT therapist, CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS upvotes FROM t GROUP BY therapist),
r AS (SELECT therapist, upvotes, CAST(rank() OVER (ORDER BY upvotes DESC) AS INTEGER) AS rank FROM s)
SELECT therapist, upvotes, rank FROM r WHERE rank <= 25
"""


def topic_vote_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, every therapist whose upvote total equals the topic's maximum."""
    totals = vote_totals(with_therapist(CounselInputs(spark, data_dir).chat), ["topic", "therapist"])
    return group_leaders(totals, ["topic"], "upvotes").select("topic", "therapist", "upvotes")


TOPIC_VOTE_LEADERS_SQL = f"""
WITH {_THERAPIST_CTE},
s AS (SELECT topic, therapist, CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS upvotes
      FROM t GROUP BY topic, therapist)
SELECT topic, therapist, upvotes FROM s
WHERE upvotes = (SELECT max(upvotes) FROM s s2 WHERE s2.topic = s.topic)
"""


def question_primary_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per question id: its alphabetically first topic, and how many it has."""
    chat = CounselInputs(spark, data_dir).chat
    pairs = chat.select("questionID", "topic").distinct()
    return pairs.groupBy("questionID").agg(
        F.min("topic").alias("topic"), F.count("topic").alias("n_topics"))


QUESTION_PRIMARY_TOPIC_SQL = """
SELECT questionID, min(topic) AS topic, CAST(count(DISTINCT topic) AS BIGINT) AS n_topics
FROM counsel_answers GROUP BY questionID
"""


def question_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question ids filed under two or more topics, with those topics and their row count."""
    chat = CounselInputs(spark, data_dir).chat
    per_pair = chat.groupBy("questionID", "topic").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_pair.groupBy("questionID").agg(
        F.array_sort(F.collect_list("topic")).alias("topics"),
        F.count("topic").alias("n_topics"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per_id.filter(F.col("n_topics") >= 2)


QUESTION_LABEL_CONFLICTS_SQL = """
SELECT questionID, list_sort(list(DISTINCT topic)) AS topics,
       CAST(count(DISTINCT topic) AS BIGINT) AS n_topics, CAST(count(*) AS BIGINT) AS rows
FROM counsel_answers GROUP BY questionID HAVING count(DISTINCT topic) >= 2
"""


def merged_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (question, topic) pair with its two-class label."""
    chat = CounselInputs(spark, data_dir).chat
    pairs = chat.select("questionID", "topic").distinct()
    return pairs.withColumn("merged_topic", map_values("topic", MERGED_LABELS))


MERGED_TOPIC_LABELS_SQL = """
SELECT DISTINCT questionID, topic,
       CASE WHEN topic IN ('depression', 'anxiety') THEN 'anxiety+depression'
            WHEN topic IN ('relationships', 'intimacy') THEN 'relationships'
            ELSE topic END AS merged_topic
FROM counsel_answers
"""


def validate_counsel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw row with its copies and status.

    Accepted rows (``ok``, ``unanswered``) are written once each to one table and the
    others to a quarantine table, both with their repeat count; the result is the union.
    """
    checked = validate_rows(CounselInputs(spark, data_dir).chat)
    accepted = F.col("status").isin(list(ACCEPTED_STATUSES))
    base = new_output_path(spark, "validated_rows")
    checked = persist_table(checked, "validated_rows_all")
    good = write_table(checked.filter(accepted), f"{base}/accepted")
    bad = write_table(checked.filter(~accepted), f"{base}/quarantine")
    return good.unionByName(bad)


VALIDATE_COUNSEL_ROWS_SQL = r"""
SELECT questionID, questionTitle, questionText, topic, therapistInfo, answerText, upvotes,
       CAST(count(*) AS BIGINT) AS copies,
       CASE WHEN questionID IS NULL THEN 'missing_id'
            WHEN topic IS NULL OR NOT regexp_matches(topic, '[^\s\x0B\x{85}\p{Z}]') THEN 'missing_topic'
            WHEN upvotes < 0 THEN 'negative_upvotes'
            WHEN answerText IS NULL THEN 'unanswered'
            WHEN upvotes IS NULL THEN 'missing_upvotes'
            ELSE 'ok' END AS status
FROM counsel_answers
GROUP BY ALL
"""


def profile_counsel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every column of the export, with exact quartiles."""
    return profile_table(CounselInputs(spark, data_dir).chat)


def profile_counsel_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every column of the export, with approximate quartiles (one pass)."""
    return profile_table(CounselInputs(spark, data_dir).chat, approx=True)


_PROFILE_NUMERIC = """
SELECT '{c}' AS "column", 'numeric' AS kind, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count({c}) AS BIGINT) AS missing, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max
FROM counsel_answers
"""
_PROFILE_TEXT = """
SELECT '{c}' AS "column", 'text' AS kind, CAST(count(*) AS BIGINT) AS rows,
       CAST(NULL AS BIGINT) AS missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1,
       CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3,
       CAST(NULL AS DOUBLE) AS max
FROM counsel_answers
"""
PROFILE_COUNSEL_TABLE_SQL = " UNION ALL ".join(
    [_PROFILE_NUMERIC.format(c=c) for c in ("questionID", "upvotes")]
    + [_PROFILE_TEXT.format(c=c) for c in
       ("questionTitle", "questionText", "topic", "therapistInfo", "answerText")]
)
