"""What a question's wording says about it: similar answered questions, and its likely topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.naive_bayes import fit_topic_words, load_topic_words, suggest_topics
from textlens.operators.similarity import most_similar
from textlens.operators.tokens import ALL_QUESTIONS, profile_tokens
from textlens.plans.inputs import CounselInputs
from textlens.plans.reference_sql import QUESTION_TOKEN_CTES
from textlens.session import (
    checkpoint_dir, content_key, fit_key, mark_complete, new_fit_path, persist_table, saved_fit,
)


def _word_counts(inp: CounselInputs) -> DataFrame:
    """Cleaned words of each question, all its rows pooled: ``id, word, n``."""
    return inp.question_tokens.groupBy(F.col("questionID").alias("id"), "word").agg(F.count("*").alias("n"))


def similar_answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five answered questions closest in wording to each unanswered one.

    An asker who still waits can be shown answers that others got. A question counts as answered if
    any of its rows has an answer text; topics don't matter.
    """
    inp = CounselInputs(spark, data_dir)
    answered = inp.chat.groupBy(F.col("questionID").alias("id")).agg(
        F.max(F.col("answerText").isNotNull()).alias("listed"))
    counts = persist_table(_word_counts(inp).join(answered, "id"), "question-words")
    return most_similar(counts, 5).select(F.col("id").alias("questionID"), "position", "similar_id", "similarity")


SIMILAR_ANSWERED_QUESTIONS_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
c AS (SELECT questionID, word, count(*) AS n FROM clean GROUP BY ALL),
w AS (SELECT questionID, word, n * ln((SELECT count(DISTINCT questionID) FROM c) / count(*) OVER (PARTITION BY word)) AS x FROM c),
u AS (SELECT questionID, word, x / sqrt(sum(x * x) OVER (PARTITION BY questionID)) AS x FROM w WHERE x > 0),
a AS (SELECT questionID FROM counsel_answers GROUP BY questionID HAVING count(answerText) > 0),
s AS (SELECT q.questionID, o.questionID AS similar_id, least(sum(q.x * o.x), 1) AS similarity
      FROM u q JOIN u o USING (word)
      WHERE q.questionID NOT IN (FROM a) AND o.questionID IN (FROM a) GROUP BY ALL)
SELECT questionID, CAST(row_number() OVER p AS INTEGER) AS position, similar_id, similarity
FROM s WINDOW p AS (PARTITION BY questionID ORDER BY round(similarity, 12) DESC, similar_id)
QUALIFY row_number() OVER p <= 5
"""


def question_topic_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A topic for every question from its words alone, beside the one it is filed under.

    Where they differ, the question may be misfiled. Each suggestion comes from the other questions only.
    The counts of all questions are saved under the shared folder, for ``file_new_questions``.
    """
    inp = CounselInputs(spark, data_dir)
    labels = inp.chat.groupBy(F.col("questionID").alias("id")).agg(F.min("topic").alias("topic"))
    counts = persist_table(_word_counts(inp).join(labels, "id"), "labelled-question-words")
    root = os.path.join(checkpoint_dir(spark), "textlens", "topic-words")
    key = fit_key({"rows": content_key(counts, ["id", "topic", "word", "n"])})
    saved = saved_fit(spark, root, key)
    if saved:
        model = load_topic_words(spark, saved["path"])
    else:
        path = new_fit_path(root, key)
        model = fit_topic_words(counts, path)
        mark_complete(spark, path, {})
    found = suggest_topics(counts, model)
    return labels.join(found, "id").select(F.col("id").alias("questionID"), "topic", "suggested", "probability")


def file_new_questions(questions: DataFrame, stop: DataFrame, model_path: str) -> DataFrame:
    """Suggest a topic for each new question (``questionID, questionText``) from saved word counts.

    ``stop`` holds the stop words. Questions without a cleaned word get no row.
    """
    tokens = profile_tokens(questions, stop, ALL_QUESTIONS, keep=("questionID",))
    counts = tokens.groupBy(F.col("questionID").alias("id"), "word").agg(F.count("*").alias("n")).withColumn(
        "topic", F.lit(None).cast("string"))
    model = load_topic_words(questions.sparkSession, model_path)
    return suggest_topics(counts, model).withColumnRenamed("id", "questionID")
