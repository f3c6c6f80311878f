"""Topics suggested from words alone: multinomial naive Bayes on distributed word counts.

The model is two tables of counts, so one question's own words and label can be taken out
again while that question is judged. That gives every question a model fitted on all others
at the price of one fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.session import write_table


@dataclass(frozen=True)
class TopicWords:
    """Word counts per topic (``topic, word, n``), and questions and words of each topic."""

    words: DataFrame
    topics: DataFrame


def fit_topic_words(counts: DataFrame, path: str) -> TopicWords:
    """Count the words of labelled questions and save the counts in ``path``.

    ``counts`` has one row for each ``id, topic, word`` with the word's count ``n``; an id has one topic.
    """
    words = write_table(counts.groupBy("topic", "word").agg(F.sum("n").alias("n")), f"{path}/words")
    sizes = counts.groupBy("topic").agg(F.countDistinct("id").alias("questions"), F.sum("n").alias("size"))
    return TopicWords(words, write_table(sizes, f"{path}/topics"))


def load_topic_words(spark: SparkSession, path: str) -> TopicWords:
    """The counts that ``fit_topic_words`` saved."""
    return TopicWords(spark.read.parquet(f"{path}/words"), spark.read.parquet(f"{path}/topics"))


def suggest_topics(counts: DataFrame, model: TopicWords, smoothing: float = 0.1) -> DataFrame:
    """The most probable topic of each question: ``id, suggested, probability``.

    ``counts`` has ``id, topic, word, n``. Where ``topic`` is not null, the question is one of those the model
    was fitted on, and its own words and label are taken out of the counts first. Words that
    no other question has say nothing. Equally probable topics: the last by name.
    """
    topics = model.topics.orderBy("topic").collect()  # one row for each label
    spread = model.words.groupBy("word").agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("topic", "n")).alias("topics"))
    vocabulary = spread.count()
    own = F.when(F.col("topic").isNotNull(), F.col("n")).otherwise(0)
    met = counts.join(spread.withColumnRenamed("topics", "uses"), "word").withColumn("known", F.col("total") > own)
    sizes = met.groupBy("id").agg(
        F.max("topic").alias("topic"), F.sum("n").alias("size"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known_size"),
        F.count_if(~F.col("known")).alias("unknown"))
    # Only topics that use a word gain from it, so the other topics need no row.
    use = met.where("known").select("id", "topic", "n", F.explode("uses").alias("use"))
    left = F.col("use.n") - F.when(F.col("use.topic") == F.col("topic"), F.col("n")).otherwise(0)
    gains = use.groupBy("id", "use.topic").agg(F.sum(F.col("n") * F.log(left / smoothing + 1)).alias("gain")).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("topic", "gain"))).alias("gains"))
    all_questions = sum(t["questions"] for t in topics)
    scores = []
    for t in topics:
        mine = F.coalesce(F.col("topic") == t["topic"], F.lit(False)).cast("int")
        words = t["size"] - mine * F.col("size") + smoothing * F.greatest(vocabulary - F.col("unknown"), F.lit(1))
        prior = F.log((t["questions"] - mine + 1) / (all_questions + F.lit(len(topics))))
        gain = F.coalesce(F.try_element_at("gains", F.lit(t["topic"])), F.lit(0.0))
        scores.append(F.struct((prior + gain - F.col("known_size") * F.log(words)).alias("score"), F.lit(t["topic"]).alias("topic")))
    scored = (counts.select("id").distinct().join(sizes, "id", "left").join(gains, "id", "left")
              .fillna(0, ["size", "known_size", "unknown"]).select("id", F.array(*scores).alias("scores")))
    best = F.array_max("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda s, t: s + F.exp(t["score"] - F.col("best.score")))
    return scored.withColumn("best", best).select("id", F.col("best.topic").alias("suggested"), (1 / total).alias("probability"))
