"""Lexicon joins: stop-word removal, valence and emotion lookups.

Lexicons are word lists of fixed size, so their joins are broadcast; the size is checked
first and a lexicon above the limit is joined by a shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lexicon, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stop_words(stop: DataFrame) -> DataFrame:
    """Distinct stop words over all source lists (duplicate entries have no effect)."""
    return stop.select("word").distinct()


def remove_stop_words(tokens: DataFrame, stop: DataFrame, word_col: str = "word") -> DataFrame:
    """Anti join: drop tokens whose word is a stop word; words compare exactly."""
    words = bounded_broadcast(stop_words(stop).withColumnRenamed("word", word_col))
    return tokens.join(words, on=word_col, how="left_anti")


def word_scores(valence: DataFrame, emotion: DataFrame, emotions: Sequence[str]) -> DataFrame:
    """One row per lexicon word: its valence and a 0/1 flag per emotion category.

    ``value`` is null for a word without valence; ``n_emotions`` counts all of the word's
    distinct categories, listed or not. Built as one aggregate over the union of the two
    lexicons (no join), so joining tokens to it once replaces one join per category.
    """
    both = valence.select("word", F.col("value").cast("int").alias("value"),
                          F.lit(None).cast("string").alias("sentiment")).unionByName(
        emotion.select("word", F.lit(None).cast("int").alias("value"), "sentiment"))
    return both.groupBy("word").agg(
        F.first("value", ignorenulls=True).alias("value"),
        *[F.max(F.when(F.col("sentiment") == e, 1).otherwise(0)).alias(f"is_{e}") for e in emotions],
        F.countDistinct("sentiment").cast("bigint").alias("n_emotions"),
    )


def score_tokens(tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join of tokens to ``word_scores``: every token kept, unmatched words get nulls."""
    return tokens.join(bounded_broadcast(scores), on="word", how="left")


def join_valence(tokens: DataFrame, valence: DataFrame) -> DataFrame:
    """Inner join adding ``value``; tokens without a valence drop out."""
    return tokens.join(bounded_broadcast(valence.select("word", "value")), on="word", how="inner")


def join_emotions(tokens: DataFrame, emotion: DataFrame) -> DataFrame:
    """Many-to-many inner join: one row per token and emotion category of its word."""
    return tokens.join(bounded_broadcast(emotion.select("word", "sentiment")), on="word", how="inner")
