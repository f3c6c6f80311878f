"""Questions, tokens and the three cleaning profiles.

Cleaning runs in one narrow stage after the question de-duplication: tokenize, drop stop
words (broadcast anti join), keep tokens with a letter, drop filler words, rewrite words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.config import (
    ALL_QUESTIONS_FILLERS, MAIN_TOPICS, SELECTED_QUESTIONS_FILLERS, TOKEN_PATTERN, WORD_REWRITES,
)
from textlens.functions.labels import map_values
from textlens.functions.text import contains_letter, token_array
from textlens.operators.lexicon import remove_stop_words

QUESTION_COLUMNS = ("questionID", "questionTitle", "questionText", "topic")


@dataclass(frozen=True)
class CleaningProfile:
    """Which text is tokenized and how its tokens are cleaned."""

    text_col: str
    topics: tuple[str, ...] | None = None
    fillers: tuple[str, ...] = ()
    rewrites: Mapping[str, str] = field(default_factory=dict)


# Question text of every topic; fillers dropped and two words rewritten.
ALL_QUESTIONS = CleaningProfile("questionText", None, ALL_QUESTIONS_FILLERS, WORD_REWRITES)
# Question text of the four main topics; only "i'm" dropped.
SELECTED_QUESTIONS = CleaningProfile("questionText", MAIN_TOPICS, SELECTED_QUESTIONS_FILLERS, WORD_REWRITES)
# Answer text of every answer row; nothing dropped beyond stop words, nothing rewritten.
ANSWERS = CleaningProfile("answerText")


def distinct_questions(chat: DataFrame) -> DataFrame:
    """One row per distinct (questionID, questionTitle, questionText, topic).

    Null equals null and text compares exactly. Answer rows repeat their question, and the
    export arrives grouped by question, so the map-side partial aggregate removes most
    repeats before the shuffle.
    """
    return chat.select(*QUESTION_COLUMNS).distinct()


def filter_topics(df: DataFrame, topics: Sequence[str] | None, col: str = "topic") -> DataFrame:
    return df if topics is None else df.filter(F.col(col).isin(list(topics)))


def tokenize(
    df: DataFrame,
    text_col: str,
    keep: Sequence[str] = ("questionID", "topic"),
    pattern: str = TOKEN_PATTERN,
    fold_apostrophes: bool = False,
) -> DataFrame:
    """One row per token occurrence of ``text_col``, with the ``keep`` columns.

    The text column is dropped; null or empty text gives no rows.
    """
    return df.select(
        *keep, F.explode(token_array(text_col, pattern, fold_apostrophes)).alias("word")
    )


def clean_tokens(
    tokens: DataFrame,
    stop: DataFrame,
    fillers: Sequence[str] = (),
    rewrites: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stop words removed, tokens without an ASCII letter dropped, fillers dropped, then
    whole-token rewrites applied (in that order, so a rewritten word is never re-filtered)."""
    out = remove_stop_words(tokens, stop).filter(contains_letter("word"))
    if fillers:
        out = out.filter(~F.col("word").isin(list(fillers)))
    if rewrites:
        out = out.withColumn("word", map_values("word", rewrites))
    return out


def profile_tokens(
    source: DataFrame,
    stop: DataFrame,
    profile: CleaningProfile,
    keep: Sequence[str] = ("questionID", "topic"),
) -> DataFrame:
    """Cleaned tokens of ``source`` (distinct questions, or answer rows) under ``profile``."""
    rows = filter_topics(source, profile.topics)
    return clean_tokens(
        tokenize(rows, profile.text_col, keep), stop, profile.fillers, profile.rewrites
    )
