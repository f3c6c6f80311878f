"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("counsel_answers", "question_log", "stop_lexicon", "valence_lexicon", "emotion_lexicon")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, digits) + 0.0)
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (5, str(v))


def rows_of_spark(df, digits=9):
    return sorted(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_duck(con, sql, digits=9):
    return sorted(tuple(_norm(x, digits) for x in r) for r in con.sql(sql).fetchall())


def assert_same(spark_df, con, sql, digits=9):
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    assert got == want, next((g, w) for g, w in zip(got, want) if g != w)
    names = [c.lower() for c in spark_df.columns]
    ref_names = [c.lower() for c in con.sql(sql).columns]
    assert names == ref_names, (names, ref_names)
    return len(got)
