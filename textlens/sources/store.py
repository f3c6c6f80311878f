"""A store of answer rows that partial deliveries bring up to date.

Each refresh writes the whole store to a folder of its own and then lists it in a small table of versions.
Readers take the newest listed one, so a refresh that fails midway changes nothing for them.
One refresh may run at a time. Older versions stay until someone deletes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.sources.tables import COUNSEL_COLUMNS, COUNSEL_SCHEMA


def write_version(rows: DataFrame, store: str) -> None:
    """Make ``rows`` the current content of the store at the path ``store``."""
    version = time.time_ns()
    rows.select(COUNSEL_COLUMNS).write.parquet(f"{store}/rows-{version}")
    rows.sparkSession.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{store}/versions")


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The rows of the newest complete version."""
    version = spark.read.schema("version bigint").parquet(f"{store}/versions").agg(F.max("version")).first()[0]
    return spark.read.schema(COUNSEL_SCHEMA).parquet(f"{store}/rows-{version}")


def refresh(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Replace the rows of every delivered question, and tell what changed: ``questionID, status, row_count, upvotes``.

    A delivery holds all current rows of each question that it names. ``status`` is new, changed, same
    (delivered, but equal in all columns, repeats counted) or kept (not delivered). ``row_count`` and the
    sum of ``upvotes`` are those of the refreshed store.
    """
    stored, delivery = read_current(spark, store), delivery.select(COUNSEL_COLUMNS)
    named = delivery.select(F.col("questionID").alias("named")).distinct()
    untouched = stored.join(named, F.col("questionID").eqNullSafe(F.col("named")), "left_anti")
    write_version(untouched.unionByName(delivery), store)

    both = stored.withColumn("delivered", F.lit(False)).unionByName(delivery.withColumn("delivered", F.lit(True)))
    # Repeats are counted before rows meet by question, so a question with very many equal rows sends few.
    rows = both.groupBy(COUNSEL_COLUMNS).agg(F.count_if(~F.col("delivered")).alias("old"), F.count_if("delivered").alias("new"))
    found = rows.groupBy("questionID").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("differs"),
        F.sum(F.col("old") * F.col("upvotes")).alias("old_votes"), F.sum(F.col("new") * F.col("upvotes")).alias("new_votes"))
    kept = F.col("new") == 0
    status = F.when(kept, "kept").when(F.col("old") == 0, "new").when(F.col("differs"), "changed").otherwise("same")
    votes = F.when(kept, F.col("old_votes")).otherwise(F.col("new_votes"))
    return found.select("questionID", status.alias("status"), F.when(kept, F.col("old")).otherwise(F.col("new")).alias("row_count"),
                        F.coalesce(votes, F.lit(0)).alias("upvotes"))
