"""Confusion tables: dense counts over a label grid, and shares of a row or of the total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Sparse counts: one row per (actual, predicted) pair that occurs."""
    return df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str, labels: Sequence[str]) -> DataFrame:
    """Dense counts over every (actual, predicted) label pair, zero cells included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    counts = confusion_counts(df, actual, predicted)
    return grid.join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def with_total_share(counts: DataFrame, name: str = "share") -> DataFrame:
    """Adds n / (sum of n over the whole table)."""
    return counts.withColumn(name, F.col("n") / F.sum("n").over(Window.partitionBy()))


def with_row_share(counts: DataFrame, row: str = "actual", name: str = "pct") -> DataFrame:
    """Adds n / (sum of n over the rows with the same ``row`` value)."""
    return counts.withColumn(name, F.col("n") / F.sum("n").over(Window.partitionBy(row)))


def accuracy(counts: DataFrame) -> float:
    row = counts.agg(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("hit"),
                     F.sum("n").alias("all")).first()
    return (row["hit"] or 0) / row["all"] if row["all"] else float("nan")
