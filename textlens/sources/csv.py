"""CSV source for the raw export.

The export quotes text fields, doubles quotes inside them, keeps newlines inside quoted
fields and writes a missing value as an unquoted ``NA``. A line may therefore start inside a
field. Whether it does follows from the number of quotes before it, so the quotes of every
file block are counted first; then each task cuts its own blocks into records, and one
large file is read by many tasks. Only records that cross a block's end are sent on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a missing value while a record is parsed; text files hold no such character.
_MISSING = "\x00"


def _cut_records():
    """Joins the lines of each block to records. The first and last piece may belong to other blocks."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def out(kind, file, block, records):
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * n, pa.string()), pa.array([file] * n, pa.string()), pa.array([block] * n, pa.int64()), records],
            ["kind", "file", "block", "record"])

    def cut(batches):
        at, rest, kind = None, [], None  # block, pieces of the record that is still open, and what it is
        last = lambda: out(kind, *at, pa.array(["\n".join(rest)], pa.string()))
        for batch in batches:
            files, blocks = batch.column("file").to_pylist(), batch.column("block").to_numpy()
            new = [0, *(i for i in range(1, len(batch)) if blocks[i] != blocks[i - 1] or files[i] != files[i - 1]), len(batch)]
            for a, b in zip(new, new[1:]):
                if b == a:
                    continue
                if (files[a], int(blocks[a])) != at:
                    if at:
                        yield last()
                    at, rest, kind = (files[a], int(blocks[a])), [], "head"
                    quotes = int(batch.column("quotes_before")[a].as_py())
                lines = batch.column("value").slice(a, b - a)
                counts = pc.count_substring(lines, '"').to_numpy()
                before = quotes + np.cumsum(counts) - counts
                quotes += int(counts.sum())
                starts = np.flatnonzero(before % 2 == 0)
                if not len(starts):
                    rest += lines.to_pylist()
                    continue
                rest += lines.slice(0, starts[0]).to_pylist()
                if rest:
                    yield last() if kind == "head" else out("whole", *at, pa.array(["\n".join(rest)], pa.string()))
                whole = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), lines)  # all but the last start
                yield out("whole", *at, pc.binary_join(whole, "\n"))
                rest, kind = lines.slice(starts[-1]).to_pylist(), "tail"
        if at:
            yield last()

    return cut


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, with their ``file``; newlines inside quotes are kept."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file", "block", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("quotes_before"))
    # One row for each block of a file, so the table is small beside the files.
    pieces = lines.join(F.broadcast(blocks), ["file", "block"]).select("value", "file", "block", "quotes_before").mapInArrow(
        _cut_records(), "kind string, file string, block long, record string")
    # A tail takes the heads of the blocks after it, up to the next tail.
    order = Window.partitionBy("file").orderBy("block", F.col("kind") == "tail")
    ends = pieces.where("kind <> 'whole'").withColumn("number", F.sum((F.col("kind") == "tail").cast("int")).over(order))
    crossing = ends.groupBy("file", "number").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("block", (F.col("kind") == "tail").alias("last"), "record"))), lambda p: p["record"]), "\n").alias("record"))
    return pieces.where("kind = 'whole'").select("file", "record").unionByName(crossing.select("file", "record"))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA") -> DataFrame:
    """Read headed CSV files (a file, a folder or a pattern) into a DataFrame with the given columns.

    Every file starts with the schema's column names. An unquoted ``null_value`` is missing; in quotes
    it is text. Blank lines between records are skipped. A malformed record fails the job.
    """
    header = [",".join(q + name + q for name in schema.fieldNames()) for q in ("", '"')]
    records = read_records(spark, path).select(F.regexp_replace("record", r"\r\z", "").alias("record"))
    # What lies between an even and an odd quote is outside of all fields' text.
    missing = F.transform(F.split("record", '"'), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, rf"(^|,)\Q{null_value}\E(?=,|$)", f"$1{_MISSING}")).otherwise(part))
    options = {"quote": '"', "escape": '"', "nullValue": _MISSING, "emptyValue": "", "mode": "FAILFAST",
               "maxCharsPerColumn": "-1"}
    row = F.from_csv(F.array_join(missing, '"'), F.lit(schema.simpleString()[7:-1].replace(":", " ")), options)
    return records.where(~F.col("record").isin(header) & (F.col("record") != "")).select(row.alias("r")).select("r.*")
