"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.session import both_large, content_key, persist_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: columns ``node, component``.

    ``links`` has two columns of node ids, in any direction; links to null or to itself
    don't count. Each pass hangs all neighbours of a node, then all smaller ones, on the
    smallest of them (large-star and small-star). It ends when every node hangs on the
    smallest of its component. Passes are written tables, so no lineage builds up.
    """
    a, b = links.columns
    stars = persist_table(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before, now = None, content_key(stars, ["high", "low"])
    while now != before:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("next")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("next")).alias("root"))
        large = both.join(both_large(smallest), "node").where("next > node").select(
            F.col("next").alias("high"), F.col("root").alias("low")).distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(both_large(roots), "high").where("low <> root").select(
            F.col("low").alias("high"), F.col("root").alias("low"))
        hung = roots.select("high", F.col("root").alias("low"))
        stars = persist_table(small.unionByName(hung).distinct(), "links")
        before, now = now, content_key(stars, ["high", "low"])
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
