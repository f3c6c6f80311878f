"""How five document filters interact, for every order in which they could run.

Each document leaves one thing behind: the set of filters that it fails. Orders are numbered
as in a dictionary (Lehmer ranks), so all orders that begin alike are neighbours. A document
goes at the first of its filters; which step that is depends only on how the order begins.
So each set of failed filters adds its count to whole intervals of orders: up where an
interval starts, down where it ends. Running sums over the ranks give every order's totals.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.session import persist_table

#: Filters in the order of their bits. The last one, repeated text, needs the whole table.
FILTERS = "ABCDE"
_COUNTS = ["docs", "good", "toxic"]


def _failed_alone() -> Column:
    """Bits of the filters that a text fails by itself; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((fail.cast("int") * (1 << i) for i, fail in enumerate(fails)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents for each set of failed filters: ``part, failed, docs, good, toxic``.

    ``failed`` has bit 0 for filter A to bit 4 for E. A: under 200 words. B: under half of the
    words are distinct. C: over 2% capitals A to Z. D: a symbol of ``#$%&*|``. E: the text of a
    smaller ``doc_id``. ``part`` is the source; a missing one counts as the empty string, like a
    missing text. ``good`` and ``toxic`` count documents labelled so; of several labels the
    higher counts. Of rows with one text and one ``doc_id``, or none at all, one counts as
    the first; rows without ``doc_id`` come after all others.
    """
    marks = labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = persist_table(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _failed_alone().alias("failed"),
                    F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key"))
        .join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]), "failed-filters")
    # Copies fail A to D alike. So it is enough to know which one comes first.
    first = rows.groupBy("text_key").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")).alias("first"))
    copy = F.lit(1 << FILTERS.index("E"))
    every = rows.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", F.lit(1).alias("n"))
    moved = first.select("first.*").select("part", "failed", "good", "toxic", F.explode(F.array(F.lit(1), F.lit(-1))).alias("n"))
    moved = moved.withColumn("failed", F.when(F.col("n") == 1, F.col("failed")).otherwise(F.col("failed") + copy))
    count = lambda which: F.sum(F.col("n") * which.cast("int")).alias
    return every.unionByName(moved).groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), count(F.col("good"))("good"), count(F.col("toxic"))("toxic"))


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """``(failed, step, start, end)``: the orders, by rank, that remove such documents in a step.

    An order that begins with ``step - 1`` filters a document passes, then one it fails,
    removes it in that step, however the order goes on.
    """
    found = []
    for step in range(1, len(filters) + 1):
        span = factorial(len(filters) - step)
        for i, begins in enumerate(permutations(range(len(filters)), step)):
            later = [f for f in range(len(filters)) if f not in begins]
            for n in range(len(later) + 1):
                for others in combinations(later, n):
                    failed = sum(1 << f for f in (begins[-1], *others))
                    found.append((failed, step, i * span, (i + 1) * span))
    return found


def _orders(spark: SparkSession) -> DataFrame:
    """Every order of the filters with its rank, and the filter of each step."""
    return spark.createDataFrame(
        [(rank, "".join(order), step, 1 << FILTERS.index(name))
         for rank, order in enumerate(permutations(FILTERS)) for step, name in enumerate(order, 1)],
        "rank int, filter_order string, step int, filter int")


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each step of each order removes, from the result of ``count_failures``.

    One row for each ``part, filter_order, step``: documents ``kept`` after the step, ``removed``
    in it, ``redundant`` (fail its filter, but went earlier), ``unique_fails`` (fail its filter
    only), ``good_lost`` and ``toxic_lost`` (removed here, by label), and ``shapley``: what its
    filter removes, summed over all orders. An empty table gives no rows.
    """
    spark = counts.sparkSession
    intervals = spark.createDataFrame(removal_intervals(), "failed int, step int, start int, end int")
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))).alias("edge")
    changes = (counts.join(F.broadcast(intervals), "failed").select("part", "step", ends, *_COUNTS)
               .groupBy("part", "step", "edge.rank").agg(*[F.sum(F.col("edge.sign") * F.col(c)).alias(c) for c in _COUNTS]))
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    each = F.explode(F.array(*[F.lit(1 << i) for i in range(len(FILTERS))])).alias("filter")
    parts = counts.select("*", each).groupBy("part", "filter").agg(
        F.sum("docs").alias("all_docs"), F.sum(F.when(fails, F.col("docs")).otherwise(0)).alias("fail"),
        F.sum(F.when(F.col("failed") == F.col("filter"), F.col("docs")).otherwise(0)).alias("unique_fails"))
    up_to = Window.partitionBy("part", "step").orderBy("rank")
    steps = (parts.join(F.broadcast(_orders(spark)), "filter").join(changes, ["part", "step", "rank"], "left")
             .withColumns({c: F.coalesce(F.sum(c).over(up_to), F.lit(0)) for c in _COUNTS}))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return steps.select(
        "part", "filter_order", "step", (F.col("all_docs") - F.sum("docs").over(so_far)).alias("kept"),
        F.col("docs").alias("removed"), (F.col("fail") - F.col("docs")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"))
