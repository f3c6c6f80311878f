"""Borderline values with results worked out by hand; all rows are made up for these tests."""

from __future__ import annotations

import pytest
from textlens.operators.explore import row_status
from textlens.operators.split import stratified_split, train_size


@pytest.mark.parametrize("topic", ["\t", "\n ", " ", " ", "", None])
def test_blank_topics_are_missing(spark, topic):
    rows = spark.createDataFrame([(1, topic, 0, "text")], "questionID long, topic string, upvotes long, answerText string")
    assert rows.select(row_status()).first()[0] == "missing_topic"


def test_split_rounds_halves_up(spark):
    assert [train_size(n, 0.7) for n in (3, 45, 85, 165)] == [2, 32, 60, 116]
    rows = spark.range(45).selectExpr("id", "'a' AS label")
    assert stratified_split(rows, "id", "label").where("split = 'train'").count() == 32
