"""Order in which topics merge, against distances computed anew for every pair of groups."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tests.compare import duck
from textlens.operators.linkage import merge_order
from textlens.plans.token_tables import TOPIC_DISTINCTIVE_WORDS_SQL, topic_merge_order


def test_ties_merge_the_first_names():
    steps = merge_order(["d", "c", "b", "a"], {("a", "b"): 0.5, ("c", "d"): 0.5 + 1e-12, ("b", "c"): 0.2})
    assert [(s, a, b) for s, a, b, _ in steps] == [(1, ["a"], ["b"]), (2, ["c"], ["d"]), (3, ["a", "b"], ["c", "d"])]
    assert np.allclose([d for *_, d in steps], [0.5, 0.5, (3 + 0.8) / 4])
    assert merge_order(["a"], {}) == merge_order([], {}) == []


def test_topics_merge_by_mean_distance(spark, sf0001):
    table = duck(sf0001).sql(TOPIC_DISTINCTIVE_WORDS_SQL).df().pivot(index="topic", columns="word", values="tf_idf").fillna(0)
    profiles = {topic: row.to_numpy() for topic, row in table.iterrows()}

    def distance(a, b):
        length = np.linalg.norm(profiles[a]) * np.linalg.norm(profiles[b])
        return 1 - profiles[a] @ profiles[b] / length if length else 1.0

    groups = [[topic] for topic in sorted(profiles)]
    got = topic_merge_order(spark, sf0001).orderBy("step").collect()
    assert len(got) == len(groups) - 1 > 0
    for row in got:
        mean = {(i, j): np.mean([distance(a, b) for a in groups[i] for b in groups[j]])
                for i, j in combinations(range(len(groups)), 2)}
        i, j = min(pair for pair, d in mean.items() if d <= min(mean.values()) + 1e-9)
        assert (row["group_a"], row["group_b"]) == (groups[i], groups[j])
        assert abs(row["distance"] - mean[i, j]) < 1e-6
        groups = sorted([g for n, g in enumerate(groups) if n not in (i, j)] + [sorted(groups[i] + groups[j])])
