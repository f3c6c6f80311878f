"""Merge groups step by step, always the two that are closest on average."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distances this close count as equal, since sums differ in their last digits.
TIE = 1e-9


def group_similarities(weights: DataFrame, group: str, item: str, weight: str) -> DataFrame:
    """Cosine of the weights of every two groups that share an item: ``a, b, similarity``, with a before b.

    ``weights`` has one row per group and item. Groups should be few: an item gives a row for each two that hold it.
    """
    used = weights.where(F.col(weight) > 0).select(F.col(group).alias("a"), F.col(item).alias("item"), F.col(weight).alias("x"))
    lengths = used.groupBy("a").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"))
    unit = used.join(lengths, "a").select("a", "item", (F.col("x") / F.col("length")).alias("x"))
    other = unit.toDF("b", "item", "y")
    return unit.join(other, "item").where("a < b").groupBy("a", "b").agg(F.sum(F.col("x") * F.col("y")).alias("similarity"))


def merge_order(names: Sequence[str], similarity: Mapping[tuple[str, str], float]) -> list[tuple[int, list[str], list[str], float]]:
    """Average linkage: ``(step, group_a, group_b, distance)`` until one group is left.

    A distance is 1 minus the similarity of two names, 0 where none is given. A group goes by its first name;
    of equally close pairs, the one with the first names merges.
    """
    groups = {name: [name] for name in sorted(names)}
    # Sums over all pairs of members; a mean is the sum divided by the number of pairs.
    apart = {(a, b): 1 - similarity.get((a, b), 0.0) for a, b in combinations(groups, 2)}
    steps = []
    while len(groups) > 1:
        mean = {(a, b): total / (len(groups[a]) * len(groups[b])) for (a, b), total in apart.items()}
        closest = min(mean.values())
        a, b = min(pair for pair, distance in mean.items() if distance <= closest + TIE)
        steps.append((len(steps) + 1, groups[a], groups[b], mean[a, b]))
        del apart[a, b]
        for other in groups.keys() - {a, b}:
            apart[min(a, other), max(a, other)] += apart.pop((min(b, other), max(b, other)))
        groups[a] = sorted(groups[a] + groups.pop(b))
    return steps
