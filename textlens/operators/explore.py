"""Profiling, counting and validation of the raw export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.functions.keys import therapist_key
from textlens.operators.stats import exact_quantiles

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                 T.DecimalType)
PROFILE_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("missing", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("min", "q1", "median", "mean", "q3", "max")],
])


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value) rows, one per numeric cell: a narrow unpivot, no shuffle."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.column", "p.value")


def profile_table(df: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row per column: row count, kind, and for numeric columns missing values,
    min, quartiles, mean and max.

    Exact quartiles interpolate between order statistics (position 1 + p(n-1)) and are
    found by distributed histogram refinement; ``approx=True`` uses ``percentile_approx``
    instead (one pass, rank error about 1/accuracy).
    """
    spark = df.sparkSession
    numeric = _numeric_columns(df)
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"miss_{c}") for c in numeric],
        *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in numeric],
        *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in numeric],
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in numeric],
        *([F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q_{c}")
           for c in numeric] if approx else []),
    ).first()
    if approx:
        quart = {c: base[f"q_{c}"] for c in numeric}
    elif numeric:
        q = exact_quantiles(_long_values(df, numeric), ["column"], "value", (0.25, 0.5, 0.75))
        quart = {r["column"]: [r["q_0"], r["q_1"], r["q_2"]] for r in q.collect()}
    else:
        quart = {}
    rows = []
    for f in df.schema.fields:
        c = f.name
        if c in numeric:
            qs = quart.get(c) or [None, None, None]
            rows.append((c, "numeric", base["rows"], base[f"miss_{c}"], base[f"min_{c}"],
                         qs[0], qs[1], base[f"mean_{c}"], qs[2], base[f"max_{c}"]))
        else:
            rows.append((c, "text", base["rows"], None, None, None, None, None, None, None))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def with_therapist(chat: DataFrame, length: int = 20) -> DataFrame:
    """Answer rows with a therapist key; rows without therapist information dropped."""
    return chat.filter(F.col("therapistInfo").isNotNull()).withColumn(
        "therapist", therapist_key("therapistInfo", length))


def vote_totals(chat: DataFrame, by: Sequence[str]) -> DataFrame:
    """Upvotes and answer rows per group; null votes skipped, 0 when all are null."""
    return chat.groupBy(*by).agg(
        F.coalesce(F.sum("upvotes"), F.lit(0)).cast("bigint").alias("upvotes"),
        F.count(F.lit(1)).alias("answers"),
    )


def row_status(cols=None):
    """Status of one raw row: the first failed check, else ``ok``."""
    return (F.when(F.col("questionID").isNull(), "missing_id")
            .when(F.col("topic").isNull() | ~F.col("topic").rlike(r"(?U)\S"), "missing_topic")
            .when(F.col("upvotes") < 0, "negative_upvotes")
            .when(F.col("answerText").isNull(), "unanswered")
            .when(F.col("upvotes").isNull(), "missing_upvotes")
            .otherwise("ok"))


ACCEPTED_STATUSES = ("ok", "unanswered")


def validate_rows(chat: DataFrame) -> DataFrame:
    """Distinct raw rows (nulls equal) with their number of copies and a status."""
    cols = chat.columns
    return chat.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).withColumn("status", row_status())
