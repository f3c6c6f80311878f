"""Session helpers: where intermediate tables, models and stream state are written.

Results that must survive the loss of an executor, or that cut a long lineage, are
written under the shared folder named by ``spark.checkpoint.dir``. On a cluster that
setting must name shared storage. A local session without it gets a fresh folder of its
own, created once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Paths handed out by ``new_output_path``: the only ones that may be deleted.
_own_paths: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, read from the session."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; set it to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="textlens-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one written table or model."""
    path = os.path.join(checkpoint_dir(spark), "textlens", f"{name}-{uuid.uuid4().hex[:12]}")
    _own_paths.add(path)
    return path


def remove_own_table(spark: SparkSession, path: str) -> None:
    """Delete a table whose path ``new_output_path`` made in this process; other paths are refused."""
    if path not in _own_paths:
        raise ValueError(f"{path} was not made by this process")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _own_paths.remove(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame that reads it back.

    Reading back cuts the lineage: later stages, and a recomputation after a lost
    executor, start from the written files rather than from the raw input.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def persist_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh path under the checkpoint folder and read it back."""
    return write_table(df, new_output_path(df.sparkSession, name))


def both_large(df: DataFrame) -> DataFrame:
    """``df`` for a join whose two sides both grow with the input, so that neither is broadcast.

    Spark judges a side by the size of its files. Well packed columns, and rows that are
    multiplied after reading, take many times that in the memory of the driver.
    """
    return df.hint("merge")


def content_key(df: DataFrame, cols: list[str]) -> str:
    """Order-independent checksum of the rows of ``df`` over ``cols``: row count and the
    sums of two 64-bit row hashes, from one distributed aggregate. Repeated rows count."""
    from pyspark.sql import functions as F

    h1 = F.xxhash64(F.lit(1), *[F.col(c) for c in cols]).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit(2), *[F.col(c) for c in cols]).cast("decimal(20,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("a"), F.sum(h2).alias("b")).first()
    return f"{row['n']}-{row['a']}-{row['b']}"


def fit_key(settings: dict) -> str:
    """A short stable key for a model's settings and input checksum."""
    import hashlib
    import json

    return hashlib.sha256(json.dumps(settings, sort_keys=True, default=str).encode()).hexdigest()[:24]


def saved_fit(spark: SparkSession, root: str, key: str) -> dict | None:
    """Metadata of a completed fit saved under ``root/key``, or None if there is none.

    A fit counts as complete only once its marker table is committed, so a fit that was
    cut short is never returned.
    """
    import json

    try:
        return json.loads(spark.read.text(f"{root}/{key}/*/_complete").first()[0])
    except Exception:
        return None


def new_fit_path(root: str, key: str) -> str:
    """A fresh folder for one fit under its key (concurrent fits never share a folder)."""
    return f"{root}/{key}/{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, path: str, meta: dict) -> None:
    """Commit the marker of a finished fit at ``path``, holding ``meta`` (with the path)."""
    import json

    spark.createDataFrame([(json.dumps({**meta, "path": path}),)], "value string").coalesce(1).write.text(
        f"{path}/_complete")
