"""Repeated passages against a brute-force search, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from textlens.llm import passages

SCHEMA = "doc_id long, text string, start string, prefix string"


def _expected(rows, window):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    often = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    found = []
    for (doc_id, *_), w in zip(rows, texts):
        gone = {i + k for i in range(len(w) - window + 1) if often[tuple(w[i:i + window])] > 1 for k in range(window)}
        found.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(found, key=str)


def _rows(rng, long):
    word = lambda: f"w{rng.randrange(60)}"
    passages_ = [[word() for _ in range(rng.randint(5, 60))] for _ in range(12)]
    rows = [(None, None, "x", "x"), (1, "", "x", None), (2, " \t\n", None, None), (3, "a " * 100, None, None),
            (4, "a b c d " * 40, None, None), (None, "x y " * 30, None, None), (None, "x y " * 30, None, None),
            (5, " ".join(f"u{i % 900}" for i in range(long)), None, None), (6, "Ünï 漢字\x0b😀 " * 9, None, None)]
    for i in range(10, 150):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choice(passages_)[rng.randint(0, 5):] + [word() for _ in range(rng.randint(0, 20))]
        rows.append((i, "\n".join(text), None, None))
    return rows + [(i + 1000, *r[1:]) for i, r in enumerate(rows[20:30])] + rows[40:42]


@pytest.mark.parametrize("window, prefix, crowded", [(35, 8, 2000), (12, 4, 2), (5, 5, 2000)])
def test_passages_equal_brute_force(spark, monkeypatch, window, prefix, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    rows = _rows(random.Random(window), 20_000)
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(7), window, prefix)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows, window)


def test_no_documents(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
