"""Loading and cleaning shared by the analyses of a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from textlens.config import LABELLED_EMOTIONS
from textlens.operators.lexicon import score_tokens, word_scores
from textlens.operators.tokens import (
    ALL_QUESTIONS, ANSWERS, SELECTED_QUESTIONS, distinct_questions, profile_tokens,
)
from textlens.sources.lexicons import read_lexicons
from textlens.sources.tables import read_counsel_answers, spread


class CounselInputs:
    """The export and lexicons of one data folder, and the token tables derived from them.

    Everything is lazy: a property only builds a plan, nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def chat(self) -> DataFrame:
        return spread(read_counsel_answers(self.spark, self.data_dir))

    @cached_property
    def lexicons(self) -> dict[str, DataFrame]:
        return read_lexicons(self.spark, self.data_dir)

    @property
    def stop(self) -> DataFrame:
        return self.lexicons["stop"]

    @property
    def valence(self) -> DataFrame:
        return self.lexicons["valence"]

    @property
    def emotion(self) -> DataFrame:
        return self.lexicons["emotion"]

    @cached_property
    def questions(self) -> DataFrame:
        return distinct_questions(self.chat)

    @cached_property
    def question_tokens(self) -> DataFrame:
        """Cleaned question tokens, all-questions profile: (word, questionID, topic)."""
        return profile_tokens(self.questions, self.stop, ALL_QUESTIONS)

    @cached_property
    def selected_tokens(self) -> DataFrame:
        """Cleaned tokens of the four main topics, selected-questions profile."""
        return profile_tokens(self.questions, self.stop, SELECTED_QUESTIONS)

    @cached_property
    def answer_tokens(self) -> DataFrame:
        """Cleaned answer tokens of every answer row."""
        return profile_tokens(self.chat, self.stop, ANSWERS)

    @cached_property
    def scores(self) -> DataFrame:
        """Valence and emotion flags per lexicon word."""
        return word_scores(self.valence, self.emotion, LABELLED_EMOTIONS)

    def scored(self, tokens: DataFrame) -> DataFrame:
        return score_tokens(tokens, self.scores)
