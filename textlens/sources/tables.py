"""Parquet tables of a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw export: one row per answer, question columns repeated on every answer row.
COUNSEL_SCHEMA = T.StructType([
    T.StructField("questionID", T.LongType()),
    T.StructField("questionTitle", T.StringType()),
    T.StructField("questionText", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("therapistInfo", T.StringType()),
    T.StructField("answerText", T.StringType()),
    T.StructField("upvotes", T.LongType()),
])

COUNSEL_COLUMNS = [f.name for f in COUNSEL_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks.

    A large input already arrives in many splits and is returned as it is; only a scan
    of fewer splits than the session's parallelism (one small file) is redistributed,
    so the per-row text work that follows runs on every core.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_counsel_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export ``counsel_answers`` with its declared column types."""
    df = read_table(spark, data_dir, "counsel_answers")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in COUNSEL_SCHEMA.fields])
