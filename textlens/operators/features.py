"""Per-document and per-topic lexicon features, computed in one aggregate.

Tokens are joined once to a word-score table (valence plus one flag per emotion), and a
single ``groupBy(...).agg(...)`` yields every count, so no per-emotion join or outer
merge is needed. Ratios are divided by cleaned tokens, which the left join never
multiplies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.config import ABSOLUTIST_WORDS, EMOTION_COEF


def token_counts(
    scored: DataFrame,
    by: Sequence[str],
    emotions: Sequence[str] = (),
    abs_words: Sequence[str] = ABSOLUTIST_WORDS,
) -> DataFrame:
    """Counts per group of scored tokens (output of ``score_tokens``).

    ``ttl_words`` = tokens; ``valence_sum`` / ``matched_tokens`` over tokens with a
    valence; one count per emotion; ``abs_cnt`` = tokens in ``abs_words``.
    """
    aggs = [
        F.count(F.lit(1)).alias("ttl_words"),
        F.sum("value").alias("valence_sum"),
        F.count("value").alias("matched_tokens"),
        *[F.coalesce(F.sum(f"is_{e}"), F.lit(0)).cast("bigint").alias(e) for e in emotions],
        F.count_if(F.col("word").isin(list(abs_words))).alias("abs_cnt"),
    ]
    return scored.groupBy(*by).agg(*aggs)


def mean_valence(sum_col: str = "valence_sum", n_col: str = "matched_tokens"):
    """Mean valence of matched tokens, 0 when no token matched."""
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col)).otherwise(F.lit(0.0))


def ratio(count_col: str, total_col: str = "ttl_words"):
    return (F.col(count_col) / F.col(total_col)).cast("double")


def feature_columns(emotions: Sequence[str]) -> list:
    """Feature expressions over ``token_counts`` output: mean valence, emotion ratios,
    absolutist ratio."""
    return [
        mean_valence().alias("sentiment_score"),
        *[ratio(e).alias(EMOTION_COEF[e]) for e in emotions],
        ratio("abs_cnt").alias("abs_coef"),
    ]


def merge_outer(frames: Sequence[DataFrame], key: str, fill: float | int | None = 0) -> DataFrame:
    """Full outer joins of several per-key tables on ``key``, missing measures set to ``fill``.

    This is the step-by-step form of a feature table (one count table per lexicon
    category, merged); ``token_counts`` computes the same numbers in one aggregate and is
    what the analyses use.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on=key, how="full")
    return out.fillna(fill) if fill is not None else out
