"""Seeded, stratified train/test split that needs no sort of a whole class.

Each row gets a 53-bit key from a seeded hash of its id. Per label the training rows are
the ``round(ratio × n)`` smallest keys; the key at that rank is found with the distributed
order-statistics search, and only rows tied with it are ranked (by id). Membership
therefore depends on the seed and the id alone, never on partitioning or row order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators.stats import exact_order_statistics

_MASK53 = (1 << 53) - 1


def split_key(id_col: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit(_MASK53)).cast("double")


def train_size(n: int, ratio: float) -> int:
    """``ratio * n``, halves rounded up, in exact arithmetic (0.7 * 45 is 31.5, not less)."""
    return math.floor(Fraction(str(ratio)) * n + Fraction(1, 2))


def stratified_split(df: DataFrame, id_col: str, label_col: str, ratio: float = 0.7,
                     seed: int = 123, split_col: str = "split") -> DataFrame:
    """``df`` with ``split`` = 'train' for exactly round(ratio × n) rows of each label."""
    keyed = df.withColumn("_key", split_key(id_col, seed))
    counts = {r[label_col]: r["count"] for r in keyed.groupBy(label_col).count().collect()}
    wanted = {(lab,): [train_size(n, ratio)] for lab, n in counts.items() if train_size(n, ratio) > 0}
    stats = exact_order_statistics(keyed.select(label_col, "_key"), [label_col], "_key", wanted)
    thresholds = [(lab, stats[((lab,), rs[0])], rs[0]) for (lab,), rs in wanted.items()]
    spark = df.sparkSession
    schema = f"{label_col} {df.schema[label_col].dataType.simpleString()}, _thr double, _take long"
    thr = F.broadcast(spark.createDataFrame(thresholds, schema)) if thresholds else None
    if thr is None:
        return df.withColumn(split_col, F.lit("test"))
    j = keyed.join(thr, label_col, "left")
    below = j.filter(F.col("_key") < F.col("_thr")).groupBy(label_col).agg(F.count(F.lit(1)).alias("_below"))
    ties = (j.filter(F.col("_key") == F.col("_thr")).join(F.broadcast(below), label_col, "left")
            .withColumn("_pos", F.row_number().over(Window.partitionBy(label_col).orderBy(id_col)))
            .filter(F.col("_pos") <= F.col("_take") - F.coalesce(F.col("_below"), F.lit(0)))
            .select(id_col, F.lit(True).alias("_tie_train")))
    out = j.join(ties, id_col, "left").withColumn(
        split_col,
        F.when(F.col("_key") < F.col("_thr"), "train")
        .when(F.col("_tie_train"), "train").otherwise("test"))
    return out.drop("_key", "_thr", "_take", "_tie_train")
