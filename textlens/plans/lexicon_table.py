"""One checked lookup table over the three word lexicons."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.sources.lexicons import duplicate_keys, read_lexicons


def combined_lexicon(lexicons: dict[str, DataFrame]) -> DataFrame:
    """One row per word of any lexicon: stop flag, valence, sorted distinct emotions."""
    stop = lexicons["stop"].select("word").distinct().withColumn("is_stop", F.lit(True))
    val = lexicons["valence"].groupBy("word").agg(F.min("value").alias("value"))
    emo = lexicons["emotion"].groupBy("word").agg(
        F.array_sort(F.collect_set("sentiment")).alias("emotions"))
    words = stop.join(val, "word", "full").join(emo, "word", "full")
    return words.select(
        "word",
        F.coalesce(F.col("is_stop"), F.lit(False)).alias("is_stop"),
        F.col("value").cast("int").alias("value"),
        F.coalesce(F.col("emotions"), F.array().cast("array<string>")).alias("emotions"),
    )


def lexicon_report(lexicons: dict[str, DataFrame]) -> dict[str, int]:
    """Number of duplicated keys per lexicon (0 means its key is unique)."""
    return {kind: duplicate_keys(df, kind).count() for kind, df in lexicons.items()}


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three lexicons with declared schemas into one word lookup table.

    Duplicated lexicon keys are counted and logged; they do not change the table, since
    each word's stop flag, valence and emotion set are taken over all its rows.
    """
    lexicons = read_lexicons(spark, data_dir)
    dups = lexicon_report(lexicons)
    if any(dups.values()):
        logging.getLogger("textlens").warning("duplicate lexicon keys: %s", dups)
    return combined_lexicon(lexicons)


LEXICON_LOAD_SQL = """
WITH w AS (SELECT word FROM stop_lexicon UNION SELECT word FROM valence_lexicon
           UNION SELECT word FROM emotion_lexicon),
e AS (SELECT word, list_sort(list(DISTINCT sentiment)) AS emotions FROM emotion_lexicon GROUP BY word)
SELECT w.word, w.word IN (SELECT word FROM stop_lexicon) AS is_stop,
       CAST(v.value AS INTEGER) AS value,
       coalesce(e.emotions, CAST([] AS VARCHAR[])) AS emotions
FROM w LEFT JOIN valence_lexicon v USING (word) LEFT JOIN e USING (word)
"""
