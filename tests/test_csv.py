"""CSV source: quoted multi-line fields, doubled quotes, NA as null, empty strings kept."""

from __future__ import annotations

import os
import random
import tempfile

from textlens.sources.csv import csv_scan, read_records
from textlens.sources.tables import COUNSEL_SCHEMA

# Made-up records for the test: a header, a quoted field spanning lines, doubled quotes,
# an unquoted NA, a quoted empty string, blanks and non-ASCII text inside quotes.
CSV = (
    "questionID,questionTitle,questionText,topic,therapistInfo,answerText,upvotes\n"
    '1,"Low","I said ""hello""\nand left","depression"," Alex Rivera ","Rest, then talk.",3\n'
    '2,"","NA inside text","anxiety",NA,NA,NA\n'
    '9223372036854775807,"Café ☕","  spaced  ","intimacy","Jo","Line1\r\nLine2",120\n'
)


def test_csv_round_trip_rules(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(CSV)
    rows = {r["questionID"]: r for r in csv_scan(spark, folder, COUNSEL_SCHEMA).collect()}
    assert len(rows) == 3
    assert rows[1]["questionText"] == 'I said "hello"\nand left'
    assert rows[1]["therapistInfo"] == " Alex Rivera "
    assert rows[1]["answerText"] == "Rest, then talk."
    assert rows[2]["questionTitle"] == ""
    assert rows[2]["questionText"] == "NA inside text"
    assert rows[2]["therapistInfo"] is None and rows[2]["answerText"] is None and rows[2]["upvotes"] is None
    big = rows[9223372036854775807]
    assert big["questionTitle"] == "Café ☕" and big["questionText"] == "  spaced  "
    assert big["answerText"] == "Line1\r\nLine2" and big["upvotes"] == 120


def test_one_file_is_cut_by_many_tasks(spark):
    rng = random.Random(4)
    parts = ["NA", '"', ",", "\n", "\r\n", "text ", "é", ",NA,", "\n1,2\n", "''", '"",', "x" * 300]
    rows = [(i, *["".join(rng.choices(parts, k=rng.randint(0, 12))) if rng.random() > 0.1 else None for _ in range(5)],
             rng.choice([None, i])) for i in range(2000)]  # made-up, deliberately awkward texts
    field = lambda v: "NA" if v is None else str(v) if isinstance(v, int) else '"' + v.replace('"', '""') + '"'
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, some in (("a.csv", rows[:1500]), ("b.csv", rows[1500:])):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join([",".join(COUNSEL_SCHEMA.fieldNames()), *[",".join(map(field, r)) for r in some]]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = csv_scan(spark, folder, COUNSEL_SCHEMA)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
        assert read_records(spark, folder).rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
