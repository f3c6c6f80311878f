"""The filter audit against filters run one after the other, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from textlens.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, good string"


def _rows():
    rng = random.Random(3)
    texts = [None, "", "short", "a b " * 150, "ABC def " * 120, "x# y " * 10, " ".join(f"w{i}" for i in range(250)),
             " ".join(f"W{i}&" for i in range(250)), "é\x0b漢字 😀", " ".join(f"w{i}" for i in range(20_000)), "SHOUT " * 5]
    return [(i, rng.choice(texts), rng.choice(["a", "b", "", None]), "clash") for i in range(120)]


def _expected(rows, labels):
    """Every filter applied to what the filters before it left."""
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    first = {}
    for doc_id, text, _, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails = {}
    for doc_id, text, _, _ in rows:
        t, w = text or "", words(text or "")
        fails[doc_id] = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w),
                         "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                         "D": bool(re.search(r"[#$%&*|]", t)), "E": first[t] < doc_id}
    found = {}
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                kept = [i for i in left if not fails[i][f]]
                removed_by[f] += len(gone)
                found[part, order, step] = [
                    len(kept), len(gone), sum(fails[i][f] for i in ids) - len(gone),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
                left = kept
        for (p, order, step), row in found.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return found


def test_audit_equals_filters_run_in_turn(spark):
    rows = _rows()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)}
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(999, 1, 1), (1, None, None), (0, 0, 0)],
                                  "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.count_failures(docs, marks)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in got} == _expected(rows, labels)
    assert len(got) == 600 * len({r[2] or "" for r in rows})


def test_repeated_and_missing_ids(spark):
    rows = [(None, "same", "a", ""), (None, "same", "a", ""), (4, "same", "b", ""), (4, "same", "b", ""), (5, "other", "b", "")]
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(spark.createDataFrame(rows, SCHEMA), marks)
    copies = {(r["part"], bool(r["failed"] & 16)): r["docs"] for r in counts.where("docs > 0").collect()}
    assert copies == {("a", True): 2, ("b", True): 1, ("b", False): 2}
    empty = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit_orders(filter_audit.count_failures(empty, marks)).count() == 0


def test_intervals_remove_every_document_once():
    for failed in range(1, 32):
        ranks = sorted(r for f, _, start, end in filter_audit.removal_intervals() if f == failed for r in range(start, end))
        assert ranks == list(range(120))
