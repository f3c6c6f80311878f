"""Unanswered questions from a stream of events: bounds, repeats, late events and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from textlens.streaming.waiting_stream import run_waiting_questions

START = datetime(2024, 3, 1)


def _deliver(source, name, events):
    """Write made-up events ``(kind, question, happened, arrived)``, times in hours, as one arriving file."""
    at = [[START + timedelta(hours=e[i]) for e in events] for i in (2, 3)]
    columns = {"eventID": list(range(len(events))), "kind": [e[0] for e in events], "questionID": [e[1] for e in events]}
    times = {c: pa.array(v, pa.timestamp("us", "UTC")) for c, v in zip(("happenedAt", "arrivedAt"), at)}
    pq.write_table(pa.table({**columns, **times}), os.path.join(source, f"{name}.parquet"))


def _reported(table):
    return sorted((r["questionID"], r["hours"]) for r in table.selectExpr(
        "questionID", "(unix_seconds(asked_at) - unix_seconds(timestamp '2024-03-01')) / 3600 as hours").collect())


def test_unanswered_questions_are_reported_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="waiting-")
    source = os.path.join(base, "in")
    os.makedirs(source)
    where = (source, os.path.join(base, "checkpoint"), os.path.join(base, "table"))
    _deliver(source, "a", [
        ("asked", 1, 0, 0), ("asked", 1, 0, 1),  # delivered twice, never answered
        ("asked", 2, 0, 0), ("asked", 3, 0, 0), ("asked", 4, 0, 0), ("asked", 5, 0, 0),
        ("answered", 2, 48, 48),  # just in time
        ("answered", 3, 49, 49),  # too late
        ("asked", 6, 5, 4), ("asked", 7, 1, 74), ("Asked", 8, 0, 0)])  # arrived early, very late, unknown kind
    assert _reported(run_waiting_questions(spark, *where)) == []
    # An answer in time arrives 72 hours after it was given; exactly 120 hours have passed since the askings.
    _deliver(source, "b", [("answered", 4, 48, 120), ("answered", 9, 120, 120), ("answered", 1, 500, 499)])
    assert _reported(run_waiting_questions(spark, *where)) == []
    _deliver(source, "c", [("answered", 9, 121, 121), ("asked", 1, 100, 121)])
    assert _reported(run_waiting_questions(spark, *where)) == [(1, 0), (3, 0), (5, 0)]
    _deliver(source, "d", [("asked", 10, 300, 300), ("asked", 3, 0, 300)])
    assert _reported(run_waiting_questions(spark, *where)) == [(1, 0), (1, 100), (3, 0), (5, 0)]
