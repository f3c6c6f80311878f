"""Token tables: raw question tokens and the three cleaning profiles, and answer words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.config import MAIN_TOPICS
from textlens.operators.linkage import group_similarities, merge_order
from textlens.operators.ranking import top_n_per_group
from textlens.operators.tokens import ANSWERS, distinct_questions, filter_topics, profile_tokens, tokenize
from textlens.plans.inputs import CounselInputs
from textlens.plans.reference_sql import ANSWER_TOKEN_CTES, QUESTION_TOKEN_CTES, _PATTERN
from textlens.session import persist_table


def distinct_question_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct question record of the answer-level export."""
    return CounselInputs(spark, data_dir).questions


DISTINCT_QUESTIONS_SQL = """
SELECT DISTINCT questionID, questionTitle, questionText, topic FROM counsel_answers
"""


def question_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every question's text, one row per occurrence."""
    inp = CounselInputs(spark, data_dir)
    return tokenize(distinct_questions(inp.chat), "questionText")


QUESTION_TOKENS_SQL = f"""
WITH questions AS (
  SELECT DISTINCT questionID, questionTitle, questionText, topic FROM counsel_answers)
SELECT questionID, topic, unnest(regexp_extract_all(lower(questionText), '{_PATTERN}')) AS word
FROM questions
"""


def clean_question_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question tokens under the all-questions cleaning profile."""
    return CounselInputs(spark, data_dir).question_tokens.select("questionID", "topic", "word")


CLEAN_QUESTION_TOKENS_SQL = f"""
WITH {QUESTION_TOKEN_CTES}
SELECT questionID, topic, word FROM clean
"""


def clean_selected_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question tokens of the four main topics under the selected-questions profile."""
    return CounselInputs(spark, data_dir).selected_tokens.select("questionID", "topic", "word")


CLEAN_SELECTED_TOKENS_SQL = f"""
WITH {QUESTION_TOKEN_CTES}
SELECT questionID, topic, word FROM selected
"""


def clean_answer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer tokens of every answer row, stop words and non-words removed."""
    return CounselInputs(spark, data_dir).answer_tokens.select("questionID", "topic", "word")


CLEAN_ANSWER_TOKENS_SQL = f"""
WITH {ANSWER_TOKEN_CTES}
SELECT questionID, topic, word FROM answer_clean
"""


def answer_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every answer word per topic, and the answer rows using it.

    Rows get an id before tokenizing so that identical repeated answer rows still count
    as separate answers.
    """
    inp = CounselInputs(spark, data_dir)
    rows = inp.chat.withColumn("row_id", F.monotonically_increasing_id())
    tokens = profile_tokens(rows, inp.stop, ANSWERS, keep=("row_id", "topic"))
    per_row = tokens.groupBy("topic", "word", "row_id").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("topic", "word").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("answers"))


ANSWER_WORD_COUNTS_SQL = f"""
WITH {ANSWER_TOKEN_CTES}
SELECT topic, word, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT row_id) AS BIGINT) AS answers
FROM answer_clean GROUP BY topic, word
"""


def answer_top_words(
    spark: SparkSession, data_dir: str, n: int = 100, min_freq: int = 3,
) -> DataFrame:
    """Up to ``n`` most frequent answer words per main topic (at least ``min_freq`` uses)."""
    inp = CounselInputs(spark, data_dir)
    tokens = filter_topics(inp.answer_tokens, MAIN_TOPICS)
    counts = tokens.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.filter(F.col("n") >= min_freq)
    return top_n_per_group(counts, ["topic"], [F.desc("n"), F.col("word")], n)


ANSWER_TOP_WORDS_SQL = f"""
WITH {ANSWER_TOKEN_CTES},
c AS (SELECT topic, word, CAST(count(*) AS BIGINT) AS n FROM answer_clean
      WHERE topic IN ('depression', 'anxiety', 'intimacy', 'relationships')
      GROUP BY topic, word HAVING count(*) >= 3),
r AS (SELECT topic, word, n,
             CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, word) AS INTEGER) AS position
      FROM c)
SELECT topic, word, n, position FROM r WHERE position <= 100
"""


def topic_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each question word marks its topic (tf-idf with topics as documents).

    ``tf`` is the word's share of the topic's cleaned tokens; ``idf`` is the natural logarithm
    of topics over topics that use the word, so a word of every topic weighs 0.
    """
    counts = persist_table(
        CounselInputs(spark, data_dir).question_tokens.groupBy("topic", "word").agg(F.count("*").alias("n")), "topic_words")
    spread = counts.groupBy("word").agg(F.count("*").alias("used_in"))
    sizes = counts.groupBy("topic").agg(F.sum("n").alias("size"))
    # A null topic is a topic of its own, hence the null-safe join.
    return (counts.alias("c").join(spread, "word").join(sizes.alias("s"), F.expr("c.topic <=> s.topic"))
            .select("c.topic", "word", "n", (F.col("n") / F.col("size")).alias("tf"),
                    F.log(F.lit(sizes.count()) / F.col("used_in")).alias("idf"))
            .withColumn("tf_idf", F.col("tf") * F.col("idf")))


TOPIC_DISTINCTIVE_WORDS_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
c AS (SELECT topic, word, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY topic, word),
w AS (SELECT *, n / sum(n) OVER (PARTITION BY topic) AS tf,
             ln((SELECT count(*) FROM (SELECT DISTINCT topic FROM c)) / count(*) OVER (PARTITION BY word)) AS idf
      FROM c)
SELECT topic, word, n, tf, idf, tf * idf AS tf_idf FROM w
"""


def topic_merge_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topics read alike, and in what order to merge them?

    Topics are compared by the words that mark them. One row per merge, from the two most alike to the last
    two groups. Only the similarities of topics reach the driver, never their words.
    """
    words = persist_table(topic_distinctive_words(spark, data_dir).where("topic is not null"), "topic-profiles")
    topics = [r["topic"] for r in words.select("topic").distinct().collect()]
    alike = {(r["a"], r["b"]): r["similarity"] for r in group_similarities(words, "topic", "word", "tf_idf").collect()}
    steps = [(step, a, b, round(distance, 6)) for step, a, b, distance in merge_order(topics, alike)]
    return spark.createDataFrame(steps, "step int, group_a array<string>, group_b array<string>, distance double")
