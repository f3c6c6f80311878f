"""Lexicon scoring of question words: sentiment, emotions, absolutist language.

All reports start from the de-duplicated questions and the all-questions cleaning
profile; a question id filed under two topics contributes its tokens under each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.config import ABSOLUTIST_WORDS, LABELLED_EMOTIONS, PROFILE_EMOTIONS
from textlens.operators.features import token_counts
from textlens.functions.text import token_array
from textlens.operators.lexicon import join_emotions, join_valence
from textlens.operators.tokens import ALL_QUESTIONS, clean_tokens
from textlens.plans.inputs import CounselInputs
from textlens.plans.reference_sql import ABSOLUTIST_LIST, QUESTION_TOKEN_CTES, TOKEN_PATTERN_SQL
from textlens.session import persist_table

NEGATIONS = ("not", "no", "never", "without")


def _position(df: DataFrame, *order) -> DataFrame:
    # Applied to per-topic results only, so the single ordering task sees one row per topic.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def topic_sentiment(tokens: DataFrame, valence: DataFrame) -> DataFrame:
    """Sum of valence over matched tokens per topic, most negative first."""
    sums = join_valence(tokens, valence).groupBy("topic").agg(
        F.sum("value").cast("bigint").alias("sentiment"),
        F.count(F.lit(1)).alias("matched_tokens"),
    )
    return _position(sums.withColumn("method", F.lit("AFINN")), F.col("sentiment"), F.col("topic"))


def topic_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topics are the most negative: summed valence of question words per topic."""
    inp = CounselInputs(spark, data_dir)
    report = topic_sentiment(inp.question_tokens, inp.valence)
    return persist_table(report, "topic_sentiment_report")


TOPIC_SENTIMENT_REPORT_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
s AS (
  SELECT topic, CAST(sum(v.value) AS BIGINT) AS sentiment, CAST(count(*) AS BIGINT) AS matched_tokens
  FROM clean JOIN valence_lexicon v USING (word) GROUP BY topic)
SELECT topic, sentiment, matched_tokens, 'AFINN' AS method,
       CAST(row_number() OVER (ORDER BY sentiment, topic) AS INTEGER) AS position
FROM s
"""


def topic_sentiment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valence over the matched question words of each topic (pooled)."""
    inp = CounselInputs(spark, data_dir)
    return join_valence(inp.question_tokens, inp.valence).groupBy("topic").agg(
        F.avg("value").alias("sentiment"), F.count(F.lit(1)).alias("matched_tokens"))


TOPIC_SENTIMENT_MEAN_SQL = f"""
WITH {QUESTION_TOKEN_CTES}
SELECT topic, avg(v.value) AS sentiment, CAST(count(*) AS BIGINT) AS matched_tokens
FROM clean JOIN valence_lexicon v USING (word) GROUP BY topic
"""


def question_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valence of each question's matched words, all rows of the id pooled."""
    inp = CounselInputs(spark, data_dir)
    return join_valence(inp.question_tokens, inp.valence).groupBy("questionID").agg(
        F.avg("value").alias("sentiment_score"), F.count(F.lit(1)).alias("matched_tokens"))


QUESTION_SENTIMENT_SQL = f"""
WITH {QUESTION_TOKEN_CTES}
SELECT questionID, avg(v.value) AS sentiment_score, CAST(count(*) AS BIGINT) AS matched_tokens
FROM clean JOIN valence_lexicon v USING (word) GROUP BY questionID
"""


def topic_emotion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of four negative emotions among all (token, category) matches per topic.

    The denominator counts joined rows, so a word with several categories counts once per
    category.
    """
    inp = CounselInputs(spark, data_dir)
    joined = join_emotions(inp.question_tokens, inp.emotion)
    names = dict(zip(PROFILE_EMOTIONS, ("anger_share", "fear_share", "sad_share", "disgust_share")))
    return joined.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total"),
        *[(F.count_if(F.col("sentiment") == e) / F.count(F.lit(1))).alias(n) for e, n in names.items()],
    )


TOPIC_EMOTION_SHARE_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
j AS (SELECT topic, e.sentiment FROM clean JOIN emotion_lexicon e USING (word))
SELECT topic, CAST(count(*) AS BIGINT) AS total,
       count_if(sentiment = 'anger') / count(*) AS anger_share,
       count_if(sentiment = 'fear') / count(*) AS fear_share,
       count_if(sentiment = 'sadness') / count(*) AS sad_share,
       count_if(sentiment = 'disgust') / count(*) AS disgust_share
FROM j GROUP BY topic
"""


def question_emotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per question for six emotion categories, plus its cleaned-word total."""
    inp = CounselInputs(spark, data_dir)
    counts = token_counts(inp.scored(inp.question_tokens), ["questionID"], LABELLED_EMOTIONS)
    return counts.select("questionID", "ttl_words", *LABELLED_EMOTIONS)


QUESTION_EMOTION_COUNTS_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
e AS (SELECT word,
             max(CASE WHEN sentiment = 'anger' THEN 1 ELSE 0 END) AS anger,
             max(CASE WHEN sentiment = 'fear' THEN 1 ELSE 0 END) AS fear,
             max(CASE WHEN sentiment = 'sadness' THEN 1 ELSE 0 END) AS sadness,
             max(CASE WHEN sentiment = 'disgust' THEN 1 ELSE 0 END) AS disgust,
             max(CASE WHEN sentiment = 'joy' THEN 1 ELSE 0 END) AS joy,
             max(CASE WHEN sentiment = 'trust' THEN 1 ELSE 0 END) AS trust
      FROM emotion_lexicon GROUP BY word)
SELECT questionID, CAST(count(*) AS BIGINT) AS ttl_words,
       CAST(coalesce(sum(anger), 0) AS BIGINT) AS anger,
       CAST(coalesce(sum(fear), 0) AS BIGINT) AS fear,
       CAST(coalesce(sum(sadness), 0) AS BIGINT) AS sadness,
       CAST(coalesce(sum(disgust), 0) AS BIGINT) AS disgust,
       CAST(coalesce(sum(joy), 0) AS BIGINT) AS joy,
       CAST(coalesce(sum(trust), 0) AS BIGINT) AS trust
FROM clean LEFT JOIN e USING (word) GROUP BY questionID
"""


def question_absolutist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolutist words among each question's cleaned words; ids without a hit absent."""
    inp = CounselInputs(spark, data_dir)
    hits = inp.question_tokens.filter(F.col("word").isin(list(ABSOLUTIST_WORDS)))
    return hits.groupBy("questionID").agg(F.count(F.lit(1)).alias("abs_cnt"))


QUESTION_ABSOLUTIST_COUNTS_SQL = f"""
WITH {QUESTION_TOKEN_CTES}
SELECT questionID, CAST(count(*) AS BIGINT) AS abs_cnt
FROM clean WHERE word IN ({ABSOLUTIST_LIST}) GROUP BY questionID
"""


def topic_absolutist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled share of absolutist words among each topic's cleaned question words."""
    inp = CounselInputs(spark, data_dir)
    counts = inp.question_tokens.groupBy("topic").agg(
        F.count(F.lit(1)).alias("ttl_words"),
        F.count_if(F.col("word").isin(list(ABSOLUTIST_WORDS))).alias("abs_cnt"),
    ).withColumn("abs_index", (F.col("abs_cnt") / F.col("ttl_words")).cast("double"))
    return _position(counts, F.desc("abs_index"), F.col("topic"))


TOPIC_ABSOLUTIST_INDEX_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
c AS (SELECT topic, CAST(count(*) AS BIGINT) AS ttl_words,
             CAST(count_if(word IN ({ABSOLUTIST_LIST})) AS BIGINT) AS abs_cnt
      FROM clean GROUP BY topic)
SELECT topic, ttl_words, abs_cnt, abs_cnt / ttl_words AS abs_index,
       CAST(row_number() OVER (ORDER BY abs_cnt / ttl_words DESC, topic) AS INTEGER) AS position
FROM c
"""


def question_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned words per question id, over all its question rows."""
    inp = CounselInputs(spark, data_dir)
    return inp.question_tokens.groupBy("questionID").agg(F.count(F.lit(1)).alias("ttl_words"))


QUESTION_TOKEN_TOTALS_SQL = f"""
WITH {QUESTION_TOKEN_CTES}
SELECT questionID, CAST(count(*) AS BIGINT) AS ttl_words FROM clean GROUP BY questionID
"""


def topic_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned question words and contributing questions per topic."""
    inp = CounselInputs(spark, data_dir)
    per_question = inp.question_tokens.groupBy("topic", "questionID").agg(
        F.count(F.lit(1)).alias("n"))
    return per_question.groupBy("topic").agg(
        F.sum("n").cast("bigint").alias("ttl_words"), F.count(F.lit(1)).alias("questions"))


TOPIC_TOKEN_TOTALS_SQL = f"""
WITH {QUESTION_TOKEN_CTES}
SELECT topic, CAST(count(*) AS BIGINT) AS ttl_words,
       CAST(count(DISTINCT questionID) AS BIGINT) AS questions
FROM clean GROUP BY topic
"""


def topic_sentiment_with_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed valence of question words per topic, and the same with negated words reversed.

    A word is negated if the token right before it in the text, stop words included, is one
    of ``NEGATIONS`` or ends in n't. Position 1 has the lowest adjusted sum.
    """
    inp = CounselInputs(spark, data_dir)
    words = inp.questions.select("topic", token_array("questionText").alias("words"))
    # The second array lies one place behind, so each word meets the one before it.
    pairs = words.select("topic", F.inline(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words")))).toDF(
        "topic", "word", "before").where(F.col("word").isNotNull())
    negated = F.col("before").isin(*NEGATIONS) | F.col("before").rlike("n['’]t$")
    tokens = clean_tokens(pairs.select("topic", "word", negated.alias("negated")), inp.stop,
                          ALL_QUESTIONS.fillers, ALL_QUESTIONS.rewrites)
    sums = join_valence(tokens, inp.valence).groupBy("topic").agg(
        F.count("*").alias("matched_tokens"), F.count_if("negated").alias("negated_tokens"),
        F.sum("value").cast("bigint").alias("sentiment"),
        F.sum(F.when(F.col("negated"), -F.col("value")).otherwise(F.col("value"))).cast("bigint").alias("adjusted_sentiment"))
    return _position(sums, F.col("adjusted_sentiment"), F.col("topic"))


TOPIC_SENTIMENT_WITH_NEGATION_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
lists AS (SELECT topic, regexp_extract_all(lower(questionText), '{TOKEN_PATTERN_SQL}') AS words FROM questions),
placed AS (SELECT topic, words, unnest(range(1, len(words) + 1)) AS i FROM lists),
pairs AS (SELECT topic, words[i] AS word, CASE WHEN i > 1 THEN words[i - 1] ELSE '' END AS before FROM placed),
cleaned AS (
  SELECT topic, before IN ('not', 'no', 'never', 'without') OR before LIKE '%n''t' OR before LIKE '%n’t' AS negated,
         CASE word WHEN 'depressed' THEN 'depression' WHEN 'relationships' THEN 'relationship' ELSE word END AS word
  FROM pairs
  WHERE word NOT IN (SELECT word FROM stop) AND regexp_matches(word, '[a-z]')
    AND word NOT IN ('feel', 'feeling', 'feelings', 'i''m', 'time')),
s AS (
  SELECT topic, CAST(count(*) AS BIGINT) AS matched_tokens, CAST(count(*) FILTER (negated) AS BIGINT) AS negated_tokens,
         CAST(sum(v.value) AS BIGINT) AS sentiment,
         CAST(sum(CASE WHEN negated THEN -v.value ELSE v.value END) AS BIGINT) AS adjusted_sentiment
  FROM cleaned JOIN valence_lexicon v USING (word) GROUP BY topic)
SELECT *, CAST(row_number() OVER (ORDER BY adjusted_sentiment, topic NULLS FIRST) AS INTEGER) AS position FROM s
"""
