"""Top-k and leader selection, ties handled explicitly.

Orders are over aggregated tables (one row per therapist, topic or word); a global rank
is computed from a small table of distinct totals, never by sorting all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators.lexicon import bounded_broadcast


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` rows per group by ``order`` (which must break ties), with ``position``.

    Catalyst plans the ``row_number() <= n`` filter as a per-group limit before the
    window's shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= n)


def top_with_ties(df: DataFrame, value: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank`` (1 + rows with a larger ``value``) is at most ``n``.

    The n-th largest value is found with a distributed top-n, then the qualifying
    distinct values (at most n of them) get their rank from a running count.
    """
    cut = df.select(value).orderBy(F.desc(value)).limit(n)
    threshold = cut.agg(F.min(value).alias("t"))
    kept = df.join(F.broadcast(threshold), F.col(value) >= F.col("t")).drop("t")
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = per_value.select(
        value,
        (F.sum("_n").over(Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1))),
    ).toDF(value, "_above")
    ranks = ranks.select(value, (F.coalesce(F.col("_above"), F.lit(0)) + 1).cast("int").alias(rank_col))
    return kept.join(bounded_broadcast(ranks), on=value).filter(F.col(rank_col) <= n)


def group_leaders(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum (ties give several rows)."""
    best = df.groupBy(*group).agg(F.max(value).alias("_best"))
    return (df.join(best, on=list(group))
            .filter(F.col(value) == F.col("_best")).drop("_best"))


def rank_le(df: DataFrame, group: Sequence[str], value: str, n: int) -> DataFrame:
    """Rows with ``rank() <= n`` within each group by ``value`` descending (ties kept)."""
    w = Window.partitionBy(*group).orderBy(F.desc(value))
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def order_categories(df: DataFrame, col: str, by: str | None = None, agg: str = "count",
                     descending: bool = True, position: str = "position") -> DataFrame:
    """Categories of ``col`` ranked by a statistic, with a 1-based ``position``.

    ``agg`` is ``count`` (frequency), ``median`` or ``mean`` of ``by``; ties go to the
    category name. The ranking runs over the aggregated table, one row per category.
    """
    if agg == "count":
        stat = F.count(F.lit(1))
    elif agg == "median":
        stat = F.median(by)
    elif agg == "mean":
        stat = F.avg(by)
    else:
        raise ValueError(f"unknown statistic {agg!r}")
    per = df.groupBy(col).agg(stat.alias("value"))
    order = F.desc("value") if descending else F.asc("value")
    return per.withColumn(position, F.row_number().over(Window.orderBy(order, F.col(col))).cast("int"))
