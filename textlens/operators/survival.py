"""Share still waiting after any time, counting those whose wait has not ended (Kaplan and Meier, 1958)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def still_waiting(waits: DataFrame, by: str, span: int) -> DataFrame:
    """The curve of each group: ``by, wait, n, ended, waiting``, one row for each different wait.

    ``waits`` has a number ``wait`` and a boolean ``ended``; ``waiting`` is the share that waits longer
    than ``wait``. Waits are summed within spans of ``span`` first, so a large group is
    spread over tasks and only one row for each span is summed in order.
    """
    times = waits.groupBy(by, "wait").agg(F.count("*").alias("n"), F.count_if("ended").alias("ended")).withColumn(
        "span", F.floor(F.col("wait") / span))
    whole, part = Window.partitionBy(by).orderBy("span"), Window.partitionBy(by, "span")
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    after = whole.rowsBetween(1, Window.unboundedFollowing)

    def with_spans(rows: DataFrame, value: str, window, name: str) -> DataFrame:
        sums = rows.groupBy(by, "span").agg(F.sum(value).alias("sum")).select(
            F.col(by).alias("group"), F.col("span").alias("span_of"), F.coalesce(F.sum("sum").over(window), F.lit(0)).alias(name))
        return rows.join(sums, rows[by].eqNullSafe(sums["group"]) & (rows["span"] == sums["span_of"])).drop("group", "span_of")

    at_risk = with_spans(times, "n", after, "later").withColumn(
        "at_risk", F.col("later") + F.sum("n").over(part.orderBy(F.desc("wait"))))
    # Everyone's wait can end only at the last time; the share is 0 there.
    all_ended = F.col("ended") == F.col("at_risk")
    logs = at_risk.withColumn("log", F.when(all_ended, 0.0).otherwise(F.log1p(-F.col("ended") / F.col("at_risk"))))
    found = with_spans(logs, "log", before, "earlier")
    share = F.exp(F.col("earlier") + F.sum("log").over(part.orderBy("wait")))
    return found.select(by, "wait", "n", "ended", F.when(all_ended, 0.0).otherwise(share).alias("waiting"))
