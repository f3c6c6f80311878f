"""How answers are worded: answer sentiment beside question sentiment, therapists'
emotional vocabulary, and question texts posted under several ids.

Answer reports read every answer row (exact repeats of a row count again, as in the
answer word counts); question reports read the de-duplicated questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.config import ALL_EMOTIONS, LABELLED_EMOTIONS, LABELLED_FEATURES
from textlens.functions.keys import therapist_key
from textlens.functions.text import contains_letter, token_array
from textlens.operators.explore import with_therapist
from textlens.operators.features import feature_columns, token_counts
from textlens.operators.lexicon import bounded_broadcast, join_valence, score_tokens, stop_words, word_scores
from textlens.operators.regression import least_squares
from textlens.operators.stats import exact_quantiles
from textlens.operators.tokens import ANSWERS, profile_tokens
from textlens.plans.inputs import CounselInputs
from textlens.plans.reference_sql import QUESTION_TOKEN_CTES, TOKEN_PATTERN_SQL
from textlens.session import persist_table


def _mean_valence(tokens: DataFrame, valence: DataFrame, prefix: str) -> DataFrame:
    return join_valence(tokens, valence).groupBy("topic").agg(
        F.avg("value").alias(f"{prefix}_sentiment"),
        F.count(F.lit(1)).alias(f"{prefix}_matched_tokens"))


def answer_sentiment_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valence of matched answer words per topic, beside that of the question words.

    Both sides are reduced to one row per topic before they meet, so the join is between
    two tables of a few dozen rows. A topic missing on one side has nulls there.
    """
    inp = CounselInputs(spark, data_dir)
    answers = _mean_valence(inp.answer_tokens, inp.valence, "answer")
    questions = _mean_valence(inp.question_tokens, inp.valence, "question")
    both = answers.join(questions, "topic", "full_outer")
    return both.select(
        "topic", "answer_sentiment", "answer_matched_tokens", "question_sentiment",
        "question_matched_tokens",
        (F.col("answer_sentiment") - F.col("question_sentiment")).alias("sentiment_gap"))


ANSWER_SENTIMENT_BY_TOPIC_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
answer_raw AS (
  SELECT topic, unnest(regexp_extract_all(lower(answerText), '{TOKEN_PATTERN_SQL}')) AS word
  FROM counsel_answers),
answer_clean AS (
  SELECT topic, word FROM answer_raw
  WHERE word NOT IN (SELECT word FROM stop) AND regexp_matches(word, '[a-z]')),
a AS (SELECT topic, avg(v.value) AS answer_sentiment, CAST(count(*) AS BIGINT) AS answer_matched_tokens
      FROM answer_clean JOIN valence_lexicon v USING (word) GROUP BY topic),
q AS (SELECT topic, avg(v.value) AS question_sentiment, CAST(count(*) AS BIGINT) AS question_matched_tokens
      FROM clean JOIN valence_lexicon v USING (word) GROUP BY topic)
SELECT coalesce(a.topic, q.topic) AS topic, answer_sentiment, answer_matched_tokens,
       question_sentiment, question_matched_tokens, answer_sentiment - question_sentiment AS sentiment_gap
FROM a FULL OUTER JOIN q ON a.topic = q.topic
"""


def therapist_emotion_profile(
    spark: SparkSession, data_dir: str, min_answers: int = 10,
) -> DataFrame:
    """Share of each emotion category among a therapist's cleaned answer words.

    Only therapists (by key) with at least ``min_answers`` answer rows are kept. A word
    counts once per category it carries, against all of the therapist's cleaned words, so
    shares of different categories may add up to more or less than 1. The busiest
    therapist's rows are summed per task before the shuffle on the therapist key.
    """
    inp = CounselInputs(spark, data_dir)
    rows = with_therapist(inp.chat)
    answers = rows.groupBy("therapist").agg(F.count(F.lit(1)).alias("answers")).filter(
        F.col("answers") >= min_answers)
    tokens = profile_tokens(rows, inp.stop, ANSWERS, keep=("therapist",))
    scored = score_tokens(tokens, word_scores(inp.valence, inp.emotion, ALL_EMOTIONS))
    words = scored.groupBy("therapist").agg(
        F.count(F.lit(1)).alias("words"),
        *[F.sum(F.coalesce(F.col(f"is_{e}"), F.lit(0))).alias(f"_{e}") for e in ALL_EMOTIONS])
    joined = answers.join(words, "therapist", "left")
    n_words = F.coalesce(F.col("words"), F.lit(0))
    return joined.select(
        "therapist", "answers", n_words.alias("words"),
        *[(F.col(f"_{e}") / F.col("words")).alias(f"{e}_share") for e in ALL_EMOTIONS])


def _flag(e: str) -> str:
    return f"max(CASE WHEN sentiment = '{e}' THEN 1 ELSE 0 END) AS {e}"


THERAPIST_EMOTION_PROFILE_SQL = f"""
WITH stop AS (SELECT DISTINCT word FROM stop_lexicon),
r AS (SELECT substring(therapistInfo, 1, 20) AS therapist, answerText
      FROM counsel_answers WHERE therapistInfo IS NOT NULL),
n AS (SELECT therapist, CAST(count(*) AS BIGINT) AS answers FROM r GROUP BY therapist HAVING count(*) >= 10),
raw AS (SELECT therapist, unnest(regexp_extract_all(lower(answerText), '{TOKEN_PATTERN_SQL}')) AS word FROM r),
clean AS (SELECT therapist, word FROM raw
          WHERE word NOT IN (SELECT word FROM stop) AND regexp_matches(word, '[a-z]')),
e AS (SELECT word, {", ".join(_flag(e) for e in ALL_EMOTIONS)} FROM emotion_lexicon GROUP BY word),
w AS (SELECT therapist, count(*) AS words,
             {", ".join(f"sum(coalesce({e}, 0)) AS _{e}" for e in ALL_EMOTIONS)}
      FROM clean LEFT JOIN e USING (word) GROUP BY therapist)
SELECT therapist, answers, CAST(coalesce(words, 0) AS BIGINT) AS words,
       {", ".join(f"_{e} / words AS {e}_share" for e in ALL_EMOTIONS)}
FROM n LEFT JOIN w USING (therapist)
"""


def question_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question ids whose text is identical to the text of at least one other id.

    Texts compare exactly by their SHA-256; null and empty texts are left out. One row per
    (id, text) with the number of ids sharing the text and the smallest of them. Texts are
    grouped by hash with partial aggregation; the groups of shared texts then meet the
    (id, hash) rows in a hash-keyed join, which adaptive execution broadcasts when the
    groups are small and splits when one text is shared by very many ids.
    """
    q = CounselInputs(spark, data_dir).questions
    # Written once (one short row per question): the grouping and the join below both
    # read it, so the texts are scanned and hashed a single time.
    has_text = F.col("questionText").isNotNull() & (F.col("questionText") != "")
    texts = persist_table(q.filter(has_text).select(
        "questionID", F.sha2("questionText", 256).alias("text_hash"),
        F.length("questionText").alias("text_chars")).distinct(), "question_text_hashes")
    shared = texts.groupBy("text_hash").agg(
        F.countDistinct("questionID").alias("n_ids"), F.min("questionID").alias("first_id")
    ).filter(F.col("n_ids") > 1)
    return texts.join(shared, "text_hash").select(
        "questionID", "text_hash", "text_chars", "n_ids", "first_id")


QUESTION_DUPLICATE_TEXTS_SQL = """
WITH t AS (SELECT DISTINCT questionID, sha256(questionText) AS text_hash,
                  CAST(length(questionText) AS INTEGER) AS text_chars
           FROM counsel_answers WHERE questionText IS NOT NULL AND questionText <> ''),
s AS (SELECT text_hash, CAST(count(DISTINCT questionID) AS BIGINT) AS n_ids, min(questionID) AS first_id
      FROM t GROUP BY text_hash HAVING count(DISTINCT questionID) > 1)
SELECT questionID, text_hash, text_chars, n_ids, first_id FROM t JOIN s USING (text_hash)
"""


def topic_answer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each topic is answered: questions, share answered, answers per question
    and mean upvotes per answer.

    Answer rows count as delivered (an exact repeat counts again); upvotes are averaged
    over answer rows that carry a vote. Rows are first reduced per (topic, question),
    which the export's grouping by question makes almost entirely map-side, so the large
    topics reach the per-topic aggregate as one row per question.
    """
    chat = CounselInputs(spark, data_dir).chat
    answered = F.col("answerText").isNotNull()
    per_question = chat.groupBy("topic", "questionID").agg(
        F.count_if(answered).alias("answers"),
        F.sum(F.when(answered, F.col("upvotes"))).alias("votes"),
        F.count(F.when(answered, F.col("upvotes"))).alias("voted"))
    per_topic = per_question.groupBy("topic").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("answers") > 0).alias("answered"),
        F.sum("answers").cast("bigint").alias("answers"),
        F.sum("votes").alias("votes"), F.sum("voted").alias("voted"))
    return per_topic.select(
        "topic", "questions", "answered", (F.col("answered") / F.col("questions")).alias("answered_share"),
        "answers", (F.col("answers") / F.col("questions")).alias("answers_per_question"),
        (F.col("votes") / F.col("voted")).alias("mean_upvotes"))


TOPIC_ANSWER_COVERAGE_SQL = """
WITH p AS (
  SELECT topic, questionID, count(answerText) AS answers,
         sum(CASE WHEN answerText IS NOT NULL THEN upvotes END) AS votes,
         count(CASE WHEN answerText IS NOT NULL THEN upvotes END) AS voted
  FROM counsel_answers GROUP BY topic, questionID)
SELECT topic, CAST(count(*) AS BIGINT) AS questions,
       CAST(count_if(answers > 0) AS BIGINT) AS answered, count_if(answers > 0) / count(*) AS answered_share,
       CAST(sum(answers) AS BIGINT) AS answers, sum(answers) / count(*) AS answers_per_question,
       sum(votes) / sum(voted) AS mean_upvotes
FROM p GROUP BY topic
"""


def therapist_topic_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each therapist answers: answer rows, topics answered in, and the topic
    holding most of their answers (ties to the alphabetically first) with its share.

    Rows are counted per (therapist, topic) first, with map-side partial sums, so the
    busiest therapist reaches the per-therapist step as one row per topic.
    """
    rows = with_therapist(CounselInputs(spark, data_dir).chat)
    per_pair = rows.groupBy("therapist", "topic").agg(F.count(F.lit(1)).alias("n"))
    per_therapist = per_pair.groupBy("therapist").agg(
        F.sum("n").cast("bigint").alias("answers"), F.count(F.lit(1)).alias("topics"),
        F.min_by("topic", F.struct(-F.col("n"), F.col("topic"))).alias("top_topic"),
        F.max("n").alias("top_topic_answers"))
    return per_therapist.withColumn(
        "top_topic_share", F.col("top_topic_answers") / F.col("answers"))


THERAPIST_TOPIC_BREADTH_SQL = """
WITH t AS (SELECT substring(therapistInfo, 1, 20) AS therapist, topic
           FROM counsel_answers WHERE therapistInfo IS NOT NULL),
p AS (SELECT therapist, topic, count(*) AS n FROM t GROUP BY therapist, topic),
r AS (SELECT therapist, topic, n, row_number() OVER (PARTITION BY therapist ORDER BY n DESC, topic) AS rk FROM p)
SELECT therapist, CAST(sum(n) AS BIGINT) AS answers, CAST(count(*) AS BIGINT) AS topics,
       max(CASE WHEN rk = 1 THEN topic END) AS top_topic,
       CAST(max(CASE WHEN rk = 1 THEN n END) AS BIGINT) AS top_topic_answers,
       max(CASE WHEN rk = 1 THEN n END) / sum(n) AS top_topic_share
FROM r GROUP BY therapist
"""


def answer_lengths(chat: DataFrame, stop: DataFrame, keep: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Cleaned length in words of every answer row (exact repeats count again), with ``keep``.

    One pass per row: tokens are exploded keeping rows without any (``explode_outer``),
    stop words are flagged by a broadcast left join rather than dropped, and kept tokens
    are counted per row. All tokens of a row stay in its partition, so the per-row count
    is complete before its shuffle; a row of stop words only has length 0.
    """
    rows = chat.filter(F.col("answerText").isNotNull()).select(
        F.monotonically_increasing_id().alias("_row"), *keep, "answerText")
    tokens = rows.select("_row", *keep, F.explode_outer(token_array("answerText")).alias("word"))
    flagged = tokens.join(bounded_broadcast(stop_words(stop).withColumn("_stop", F.lit(True))), "word", "left")
    kept = F.col("word").isNotNull() & F.col("_stop").isNull() & contains_letter("word")
    return flagged.groupBy("_row", *keep).agg(F.count_if(kept).alias("words")).select(*keep, "words")


def answer_length_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of cleaned answer length in words per topic: answer rows, mean, and
    exact quartiles (linear interpolation between order statistics)."""
    inp = CounselInputs(spark, data_dir)
    lengths = persist_table(answer_lengths(inp.chat, inp.stop), "answer_lengths")
    quart = exact_quantiles(lengths, ["topic"], "words", (0.25, 0.5, 0.75)).toDF(
        "topic", "answers", "q1", "median", "q3")
    means = lengths.groupBy("topic").agg(F.avg("words").alias("mean_words"))
    return quart.join(means, "topic").select("topic", "answers", "mean_words", "q1", "median", "q3")


ANSWER_LENGTH_BY_TOPIC_SQL = f"""
WITH stop AS (SELECT DISTINCT word FROM stop_lexicon),
r AS (SELECT row_number() OVER () AS row_id, topic, answerText FROM counsel_answers WHERE answerText IS NOT NULL),
t AS (SELECT row_id, unnest(regexp_extract_all(lower(answerText), '{TOKEN_PATTERN_SQL}')) AS word FROM r),
k AS (SELECT row_id, count(*) AS words FROM t
      WHERE word NOT IN (SELECT word FROM stop) AND regexp_matches(word, '[a-z]') GROUP BY row_id),
l AS (SELECT r.topic, coalesce(k.words, 0) AS words FROM r LEFT JOIN k USING (row_id))
SELECT topic, CAST(count(*) AS BIGINT) AS answers, avg(words) AS mean_words,
       quantile_cont(words, 0.25) AS q1, quantile_cont(words, 0.5) AS median, quantile_cont(words, 0.75) AS q3
FROM l GROUP BY topic
"""


def question_answer_valence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, the mean valence of its cleaned words beside the mean valence of its
    answers' cleaned words, to see whether negative questions draw negative answers.

    Both sides are per-question aggregates (partial sums before their shuffles) joined on
    the question id; a question with no matched word on one side has nulls there. Rows of
    an id filed under two topics count under each, on both sides alike.
    """
    inp = CounselInputs(spark, data_dir)

    def per_question(tokens: DataFrame, prefix: str) -> DataFrame:
        return join_valence(tokens, inp.valence).groupBy("questionID").agg(
            F.avg("value").alias(f"{prefix}_sentiment"), F.count(F.lit(1)).alias(f"{prefix}_matched_tokens"))

    pairs = per_question(inp.question_tokens, "question").join(
        per_question(inp.answer_tokens, "answer"), "questionID", "full_outer")
    return pairs.select("questionID", "question_sentiment", "question_matched_tokens",
                        "answer_sentiment", "answer_matched_tokens")


QUESTION_ANSWER_VALENCE_PAIRS_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
answer_raw AS (
  SELECT questionID, unnest(regexp_extract_all(lower(answerText), '{TOKEN_PATTERN_SQL}')) AS word
  FROM counsel_answers),
answer_clean AS (
  SELECT questionID, word FROM answer_raw
  WHERE word NOT IN (SELECT word FROM stop) AND regexp_matches(word, '[a-z]')),
q AS (SELECT questionID, avg(v.value) AS question_sentiment, CAST(count(*) AS BIGINT) AS question_matched_tokens
      FROM clean JOIN valence_lexicon v USING (word) GROUP BY questionID),
a AS (SELECT questionID, avg(v.value) AS answer_sentiment, CAST(count(*) AS BIGINT) AS answer_matched_tokens
      FROM answer_clean JOIN valence_lexicon v USING (word) GROUP BY questionID)
SELECT coalesce(q.questionID, a.questionID) AS questionID, question_sentiment, question_matched_tokens,
       answer_sentiment, answer_matched_tokens
FROM q FULL OUTER JOIN a ON q.questionID = a.questionID
"""


def topic_valence_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the Pearson correlation between question and answer mean valence over
    its questions that have both, summarising the valence pairs.

    The correlation is null unless the topic has at least three such questions and both
    sides vary. A question filed under two topics counts under each.
    """
    pairs = question_answer_valence_pairs(spark, data_dir).filter(
        F.col("question_sentiment").isNotNull() & F.col("answer_sentiment").isNotNull())
    topics = CounselInputs(spark, data_dir).chat.select("questionID", "topic").distinct()
    # Written once: both aggregates below read it, so the text is tokenized once.
    joined = persist_table(pairs.join(topics, "questionID"), "topic_valence_pairs")
    per_topic = joined.groupBy("topic").agg(
        F.count(F.lit(1)).alias("questions"),
        F.stddev_samp("question_sentiment").alias("_sq"), F.stddev_samp("answer_sentiment").alias("_sa"))
    # The correlation is taken only where it is defined (a constant side has none).
    defined = per_topic.filter((F.col("questions") >= 3) & (F.col("_sq") > 0) & (F.col("_sa") > 0))
    r = joined.join(defined.select("topic"), "topic").groupBy("topic").agg(
        F.corr("question_sentiment", "answer_sentiment").alias("valence_correlation"))
    return per_topic.join(r, "topic", "left").select("topic", "questions", "valence_correlation")


TOPIC_VALENCE_CORRELATION_SQL = f"""
WITH p AS ({QUESTION_ANSWER_VALENCE_PAIRS_SQL}),
t AS (SELECT DISTINCT questionID, topic FROM counsel_answers),
j AS (SELECT topic, question_sentiment AS q, answer_sentiment AS a FROM p JOIN t USING (questionID)
      WHERE question_sentiment IS NOT NULL AND answer_sentiment IS NOT NULL)
SELECT topic, CAST(count(*) AS BIGINT) AS questions,
       CASE WHEN count(*) >= 3 AND stddev_samp(q) > 0 AND stddev_samp(a) > 0 THEN corr(q, a) END
         AS valence_correlation
FROM j GROUP BY topic
"""


def therapist_vote_trend_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do a therapist's longer answers draw more votes? Mean upvotes per therapist and band.

    The bands are the quartiles of cleaned answer length over all answers with a therapist,
    a text and votes; they are the same for every therapist, and equal lengths share one.
    """
    inp = CounselInputs(spark, data_dir)
    used = inp.chat.where("therapistInfo is not null and answerText is not null and upvotes is not null")
    used = used.withColumn("therapist", therapist_key("therapistInfo"))
    lengths = persist_table(answer_lengths(used, inp.stop, ("therapist", "upvotes")), "answer_votes").withColumn(
        "all", F.lit("all"))
    cuts = exact_quantiles(lengths, ["all"], "words", (0.25, 0.5, 0.75)).toDF("all", "n", "q1", "median", "q3")
    band = F.lit(1) + sum((F.col("words") > F.col(cut)).cast("int") for cut in ("q1", "median", "q3"))
    return (lengths.join(F.broadcast(cuts), "all")  # a single row
            .groupBy("therapist", band.alias("band"))
            .agg(F.count("*").alias("answers"), F.avg("upvotes").alias("mean_upvotes")))


THERAPIST_VOTE_TREND_BY_LENGTH_SQL = f"""
WITH stop AS (SELECT DISTINCT word FROM stop_lexicon),
r AS (SELECT row_number() OVER () AS row_id, left(therapistInfo, 20) AS therapist, answerText, upvotes FROM counsel_answers
      WHERE therapistInfo IS NOT NULL AND answerText IS NOT NULL AND upvotes IS NOT NULL),
t AS (SELECT row_id, unnest(regexp_extract_all(lower(answerText), '{TOKEN_PATTERN_SQL}')) AS word FROM r),
k AS (SELECT row_id, count(*) AS words FROM t
      WHERE word NOT IN (SELECT word FROM stop) AND regexp_matches(word, '[a-z]') GROUP BY row_id),
l AS (SELECT therapist, upvotes, coalesce(k.words, 0) AS words FROM r LEFT JOIN k USING (row_id)),
q AS (SELECT quantile_cont(words, 0.25) AS q1, quantile_cont(words, 0.5) AS q2, quantile_cont(words, 0.75) AS q3 FROM l)
SELECT therapist, CASE WHEN words <= q1 THEN 1 WHEN words <= q2 THEN 2 WHEN words <= q3 THEN 3 ELSE 4 END AS band,
       CAST(count(*) AS BIGINT) AS answers, avg(upvotes) AS mean_upvotes
FROM l, q GROUP BY ALL
"""


def answer_traits(inp: CounselInputs) -> DataFrame:
    """Upvotes, length and the eight lexicon features of every distinct answer with a cleaned word."""
    key = ["questionID", "upvotes", "answer"]
    answers = inp.chat.where("answerText is not null and upvotes is not null").select(
        "questionID", "upvotes", F.xxhash64("therapistInfo", "answerText").alias("answer"), "answerText").dropDuplicates(key)
    tokens = profile_tokens(answers, inp.stop, ANSWERS, keep=key)
    counts = token_counts(inp.scored(tokens), key, LABELLED_EMOTIONS)
    return counts.select("upvotes", "ttl_words", *feature_columns(LABELLED_EMOTIONS))


def answer_vote_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which traits of an answer go with upvotes: least squares on length, valence and emotions.

    A coefficient is the change in upvotes with one more unit of its trait, the others being equal.
    Repeated rows and copies under a second topic count once.
    """
    traits = persist_table(answer_traits(CounselInputs(spark, data_dir)), "answer-traits")
    return least_squares(traits, "upvotes", ["ttl_words", *LABELLED_FEATURES]).withColumnRenamed("n", "answers")
