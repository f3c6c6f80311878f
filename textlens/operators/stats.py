"""Distributed order statistics: exact quantiles without sorting a whole column in one task.

Exact quantiles are found by histogram refinement. Each round counts the values of every
wanted rank's current interval in equal-width bins (one pass, partial aggregation), keeps
the bin that holds the rank and narrows the interval to that bin's smallest and largest
value. A rank is settled when its interval holds a single distinct value or few enough
values to rank directly in a bounded window. Only per-bin counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 1024
MAX_BAND = 200_000
MAX_ROUNDS = 16


def _group_key(row, group_cols):
    return tuple(row[c] for c in group_cols)


def exact_order_statistics(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: dict[tuple, list[int]],
    bins: int = BINS,
    max_band: int = MAX_BAND,
) -> dict[tuple[tuple, int], float]:
    """The ``r``-th smallest non-null value (1-based) for each group and wanted rank.

    ``ranks`` maps a group key to its wanted ranks; ``values`` holds ``group_cols`` and a
    double ``value_col`` without nulls. Returns ``{(group_key, r): value}``.
    """
    spark = values.sparkSession
    group_cols = list(group_cols)
    bounds = {
        _group_key(r, group_cols): (r["_lo"], r["_hi"])
        for r in values.groupBy(*group_cols).agg(
            F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi")).collect()
    }
    # state: rank id -> [group key, r, lo, hi, offset]
    state = {}
    for g, rs in ranks.items():
        for r in sorted(set(rs)):
            lo, hi = bounds[g]
            state[len(state)] = [g, r, lo, hi, 0]
    found: dict[tuple[tuple, int], float] = {}
    gfields = [values.schema[c] for c in group_cols]
    tschema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in gfields]
        + [T.StructField("_rid", T.LongType()), T.StructField("_lo", T.DoubleType()),
           T.StructField("_hi", T.DoubleType()), T.StructField("_k", T.LongType())]
    )

    def targets(ids):
        rows = [tuple(state[i][0]) + (i, float(state[i][2]), float(state[i][3]),
                                        state[i][1] - state[i][4]) for i in ids]
        return F.broadcast(spark.createDataFrame(rows, tschema))

    def in_band(t):
        # Range join of values to the open rank intervals (a few per group, broadcast):
        # each value meets only the intervals of its own group that contain it.
        cond = [values[c].eqNullSafe(t[c]) for c in group_cols] + [
            values[value_col] >= t["_lo"], values[value_col] <= t["_hi"]]
        j = values.join(t, on=cond, how="inner")
        return j.select(*[values[c] for c in group_cols], values[value_col], t["_rid"], t["_lo"],
                        t["_hi"], t["_k"])

    for _ in range(MAX_ROUNDS):
        open_ids = [i for i, s in state.items() if (s[0], s[1]) not in found and s[2] < s[3]]
        for i, s in state.items():
            if s[2] == s[3]:
                found[(s[0], s[1])] = s[2]
        if not open_ids:
            break
        banded = in_band(targets(open_ids))
        width = (F.col("_hi") - F.col("_lo")) / bins
        hist = banded.withColumn(
            "_bin", F.least(F.floor((F.col(value_col) - F.col("_lo")) / width), F.lit(bins - 1))
        ).groupBy("_rid", "_bin").agg(
            F.count(F.lit(1)).alias("_n"), F.min(value_col).alias("_min"), F.max(value_col).alias("_max"))
        per_rank: dict[int, list] = {}
        for row in hist.collect():
            per_rank.setdefault(row["_rid"], []).append((row["_bin"], row["_n"], row["_min"], row["_max"]))
        small = []
        for i in open_ids:
            s = state[i]
            k = s[1] - s[4]
            cum = 0
            for _, n, mn, mx in sorted(per_rank.get(i, [])):
                if cum + n >= k:
                    s[2], s[3], s[4] = mn, mx, s[4] + cum
                    if mn == mx:
                        found[(s[0], s[1])] = mn
                    elif n <= max_band:
                        small.append(i)
                    break
                cum += n
        if small:
            banded = in_band(targets(small))
            w = Window.partitionBy("_rid").orderBy(value_col)
            picked = (banded.withColumn("_pos", F.row_number().over(w))
                      .filter(F.col("_pos") == F.col("_k")).select("_rid", value_col).collect())
            for row in picked:
                s = state[row["_rid"]]
                found[(s[0], s[1])] = row[value_col]
    missing = [(s[0], s[1]) for s in state.values() if (s[0], s[1]) not in found]
    if missing:
        raise RuntimeError(f"order statistics not settled for {missing[:5]}")
    return found


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Ranks around position 1 + p(n - 1) and the interpolation weight of the upper one."""
    h = 1 + p * (n - 1)
    lo = int(math.floor(h))
    return lo, min(lo + 1, n), h - lo


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float],
) -> DataFrame:
    """Linear-interpolation quantiles (position 1 + p(n-1)) per group, exact.

    Returns one row per group with ``n`` and a column ``q_<i>`` per probability; groups
    with no non-null value are absent.
    """
    group_cols = list(group_cols)
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull())
    counts = {_group_key(r, group_cols): r["n"] for r in values.groupBy(*group_cols).count()
              .withColumnRenamed("count", "n").collect()}
    wanted = {}
    for g, n in counts.items():
        rs = []
        for p in probs:
            lo, hi, _ = interpolation_ranks(n, p)
            rs += [lo, hi]
        wanted[g] = rs
    stats = exact_order_statistics(values, group_cols, "_v", wanted) if wanted else {}
    rows = []
    for g, n in counts.items():
        qs = []
        for p in probs:
            lo, hi, w = interpolation_ranks(n, p)
            a, b = stats[(g, lo)], stats[(g, hi)]
            qs.append(a + w * (b - a))
        rows.append(tuple(g) + (n, *qs))
    schema = T.StructType(
        [T.StructField(c, df.schema[c].dataType) for c in group_cols]
        + [T.StructField("n", T.LongType())]
        + [T.StructField(f"q_{i}", T.DoubleType()) for i in range(len(probs))]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers within 1.5 IQR, outlier count."""
    group_cols = list(group_cols)
    q = exact_quantiles(df, group_cols, value_col, (0.25, 0.5, 0.75)).toDF(
        *group_cols, "n", "q1", "median", "q3")
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    v = F.col(value_col)
    # q and whiskers hold one row per group, and the groups were counted on the driver above.
    j = df.join(F.broadcast(q), on=group_cols)
    whiskers = j.groupBy(*group_cols).agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * F.col("_iqr"), v)).alias("lower"),
        F.max(F.when(v <= F.col("q3") + 1.5 * F.col("_iqr"), v)).alias("upper"),
    )
    out = j.join(F.broadcast(whiskers), on=group_cols).groupBy(
        *group_cols, "n", "q1", "median", "q3", "lower", "upper"
    ).agg(F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers"))
    return out
