"""Refreshing stored answers from partial deliveries."""

from __future__ import annotations

import os
import tempfile

from textlens.sources.store import read_current, refresh, write_version
from textlens.sources.tables import COUNSEL_SCHEMA


def _rows(spark, rows):
    """Made-up answer rows ``(question, answer, upvotes)``."""
    return spark.createDataFrame([(q, "title", None, "stress", "A. Person", text, votes) for q, text, votes in rows], COUNSEL_SCHEMA)


def _content(table):
    return sorted((r["questionID"], r["answerText"] or "", r["upvotes"] or 0) for r in table.collect())


def test_delivered_questions_replace_stored_ones(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "answers")
    write_version(_rows(spark, [(1, "a", 1), (1, "b", None), (2, "a", 1), (2, "a", 1), (3, "x", 5), (4, None, None), (5, "e", 2)]), store)
    delivery = _rows(spark, [(1, "b", None), (1, "a", 1), (2, "a", 1), (3, "x", 6), (3, "y", 1), (4, "", None), (6, "n", None)])
    got = {r["questionID"]: tuple(r)[1:] for r in refresh(spark, store, delivery).collect()}
    assert got == {1: ("same", 2, 1), 2: ("changed", 1, 1), 3: ("changed", 2, 7), 4: ("changed", 1, 0),
                   5: ("kept", 1, 2), 6: ("new", 1, 0)}
    after = _content(read_current(spark, store))
    assert after == sorted(_content(delivery) + [(5, "e", 2)])
    again = {r["status"] for r in refresh(spark, store, delivery).collect()}
    assert again == {"same", "kept"} and _content(read_current(spark, store)) == after


def test_an_unfinished_refresh_leaves_the_store_readable(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "answers")
    write_version(_rows(spark, [(1, "a", 1)]), store)
    broken = _rows(spark, [(1, "b", 2)]).selectExpr("* except (upvotes)", "raise_error('stopped')::bigint as upvotes")
    try:
        refresh(spark, store, broken)
    except Exception as stopped:
        assert "stopped" in str(stopped)
    else:
        raise AssertionError("the delivery should have failed")
    assert _content(read_current(spark, store)) == [(1, "a", 1)]
