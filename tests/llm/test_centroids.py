"""Exact clustering against plain Python integers, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from textlens.llm import centroids


def _cluster(rows, k, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    ends = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min(range(len(ends)), key=lambda c: (apart(v, ends[c]), c))
    for _ in range(rounds):
        mine = [near(v) for _, v in kept]
        ends = [[sum(x) // mine.count(c) for x in zip(*[v for (_, v), m in zip(kept, mine) if m == c])] if c in mine else ends[c]
                for c in range(len(ends))]
    return {i: (near(v), apart(v, ends[near(v)]), ends[near(v)]) for i, v in kept}


@pytest.mark.parametrize("size, spread, kind", [(4, 1.0, "float"), (2, 0.02, "double"), (3, 5e5, "double")])
def test_clusters_equal_plain_integers(spark, size, spread, kind):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(0, 1) * spread for _ in range(size)]) for i in range(300)]
    rows += [(300 + i, [spread * (i % 2)] * size) for i in range(40)]  # ties and repeated vectors
    rows += [(400, None), (401, []), (402, [1.0] * (size + 1)), (403, [None] * size), (404, [math.nan] * size),
             (405, [math.inf] + [0.0] * (size - 1))]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").repartition(5)
    expected = _cluster([(r[0], r[1]) for r in table.collect()], 8, 3, size)
    found = centroids.cluster_vectors(table, 8, 3, size).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"], [int(x) for x in r["centroid"]]) for r in found} == expected
    assert {r["inertia"] for r in found} == {sum(d for _, d, _ in expected.values())}
    assert sum({r["cluster"]: r["cluster_inertia"] for r in found}.values()) == found[0]["inertia"]


def test_few_repeated_or_no_vectors(spark):
    rows = [(1, [0.5, 0.5], "a"), (1, [0.5, 0.5], "b"), (None, [2.0, 2.0], "c")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    found = centroids.cluster_vectors(table, 16, 3, 2).collect()
    assert len(found) == 3 and {r["inertia"] for r in found} == {0}
    assert centroids.cluster_vectors(table.limit(0), 16, 3, 2).count() == 0
