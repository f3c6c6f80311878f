"""Running totals over a whole table, without bringing the table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.session import persist_table

_BEFORE = Window.unboundedPreceding, -1


def with_running_totals(df: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new column: summed column``, the sum over all rows that come before.

    ``order`` should tell all rows apart; rows that it leaves equal come in any order.
    The rows are sorted into ranges and written once. Each range then sums its own rows,
    and only one total per range is summed in a single task. An empty table stays empty.
    """
    ranged = persist_table(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("_range").agg(*[F.sum(c).alias(c) for c in set(totals.values())])
    ranges = Window.orderBy("_range").rowsBetween(*_BEFORE)
    ahead = sums.select("_range", *[
        F.coalesce(F.sum(c).over(ranges), F.lit(0)).alias(f"_ahead_{new}") for new, c in totals.items()])
    rows = Window.partitionBy("_range").orderBy(*order).rowsBetween(*_BEFORE)
    return ranged.join(F.broadcast(ahead), "_range").select(*df.columns, *[
        (F.col(f"_ahead_{new}") + F.coalesce(F.sum(c).over(rows), F.lit(0))).alias(new)
        for new, c in totals.items()])
