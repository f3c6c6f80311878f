"""How long questions wait for answers, from the log of asked and answered questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.survival import still_waiting
from textlens.sources.tables import read_counsel_answers, read_table

HOUR = 3_600_000_000  # microseconds


def question_waits(log: DataFrame) -> DataFrame:
    """``questionID, wait, ended``: microseconds from asking to the first answer.

    A question without an answer has waited until the log's last event. Answers before the question was first
    asked don't count; late and repeated rows do, and change nothing.
    """
    at = F.unix_micros(F.col("happenedAt").cast("timestamp"))
    events = log.select("questionID", "kind", at.alias("at"))
    asked = F.min(F.when(F.col("kind") == "asked", F.col("at")))
    questions = events.groupBy("questionID").agg(asked.alias("asked")).where("asked is not null")
    answers = (events.where("kind = 'answered'").join(questions, "questionID").where("at >= asked")
               .groupBy("questionID").agg(F.min("at").alias("answered")))
    last = events.agg(F.max("at").alias("last"))
    return questions.join(answers, "questionID", "left").join(F.broadcast(last)).select(  # one row
        "questionID", (F.coalesce("answered", "last") - F.col("asked")).alias("wait"), F.col("answered").isNotNull().alias("ended"))


def topic_answer_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where are therapists lacking? Median wait for a first answer per topic, and the share waiting after a week.

    Questions that still wait count too (Kaplan-Meier), so a topic cannot look fast because
    its hard questions are unanswered. A question filed under several topics counts once in each.
    """
    topics = read_counsel_answers(spark, data_dir).select("questionID", "topic").distinct()
    waits = question_waits(read_table(spark, data_dir, "question_log")).join(topics, "questionID")
    curve = still_waiting(waits, "topic", HOUR)
    ended = F.col("ended") > 0
    return curve.groupBy("topic").agg(
        F.sum("n").alias("questions"), F.sum("ended").alias("answered"),
        (F.min(F.when(ended & (F.col("waiting") <= 0.5 + 1e-9), F.col("wait"))) / HOUR).alias("median_wait_hours"),
        F.coalesce(F.min(F.when(ended & (F.col("wait") <= 168 * HOUR), F.col("waiting"))), F.lit(1.0)).alias("waiting_after_week"))


TOPIC_ANSWER_WAIT_SQL = """
WITH q AS (SELECT questionID, min(happenedAt) AS asked FROM question_log WHERE kind = 'asked' GROUP BY questionID),
a AS (SELECT questionID, min(happenedAt) AS answered FROM question_log JOIN q USING (questionID)
      WHERE kind = 'answered' AND happenedAt >= asked GROUP BY questionID),
w AS (SELECT topic, answered IS NOT NULL AS ended,
             epoch_us(coalesce(answered, (SELECT max(happenedAt) FROM question_log))) - epoch_us(asked) AS wait
      FROM q LEFT JOIN a USING (questionID) JOIN (SELECT DISTINCT questionID, topic FROM counsel_answers) USING (questionID)),
n AS (SELECT topic, wait, count(*) AS n, count(*) FILTER (ended) AS ended FROM w GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY topic ORDER BY wait DESC) AS at_risk FROM n),
s AS (SELECT *, CASE WHEN ended = at_risk THEN 0 ELSE exp(sum(CASE WHEN ended < at_risk THEN ln(1 - ended / at_risk) END)
             OVER (PARTITION BY topic ORDER BY wait)) END AS waiting FROM r)
SELECT topic, CAST(sum(n) AS BIGINT) AS questions, CAST(sum(ended) AS BIGINT) AS answered,
       min(wait) FILTER (ended > 0 AND waiting <= 0.5 + 1e-9) / 3600000000 AS median_wait_hours,
       coalesce(min(waiting) FILTER (ended > 0 AND wait <= 168 * 3600000000), 1) AS waiting_after_week
FROM s GROUP BY topic
"""
