"""Near-duplicate lines: a segment-partition join under edit distance.

A line is cut into one segment more than the edits allowed. A line within that many edits
holds at least one segment unchanged, near its old place. So segments are indexed with the
line's length, and each line probes the few substrings that could be such a segment.

Lines that meet at a segment are first compared with two of them, which ties a group of near
copies together in linear time. Lines still in different groups are split further: beside an
equal segment, the rest of both lines is within the same edits, so it holds an equal segment
too. Only lines that meet in every such split, and hold some letters about as often, are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.components import connected_components
from textlens.session import persist_table

# Times that lines are split. Results are the same for each number.
SPLITS = 3
# Letters whose numbers are compared before two lines are: frequent ones tell most lines apart.
COUNTED = "etaoinshrdlcumwf"


def _letter_counts() -> Column:
    """The number of each of ``COUNTED`` in a line, modulo 4, in two bits of Gray code.

    One letter more or less changes one bit. So an edit changes two bits at most.
    """
    found = F.lit(0).cast("long")
    for i, letter in enumerate(COUNTED):
        n = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(letter), F.lit("")))
        low = n.bitwiseAND(F.lit(3))
        found = found.bitwiseOR(F.shiftleft(low.bitwiseXOR(F.shiftright(low, 1)).cast("long"), 2 * i))
    return found


def _segment(i: Column, parts: int, length: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of segment ``i`` of a line; the last segments take what is over."""
    size = F.floor(length / parts)
    longer = length - size * parts
    return size * i + F.greatest(F.lit(0), longer - (parts - i)), size + (parts - i <= longer).cast("int")


def _whole(lines: DataFrame) -> DataFrame:
    """Lines before the first split, with nothing taken out."""
    return lines.select("*", F.lit(0).cast("long").alias("key"), F.col("line").alias("rest"))


def _split(rows: DataFrame, edits: int) -> DataFrame:
    """A row for each substring of ``rest`` that a segment of another line's rest could equal.

    The new ``key`` is a hash of the old one, segment number, that rest's length and the
    substring, which is then taken out of ``rest``. ``own`` marks a row's own segments;
    ``shorter`` is the number of characters that the other line has less. The first split
    adds both columns.
    """
    parts = edits + 1
    places = [F.struct(F.lit(i).alias("i"), F.lit(shorter).alias("shorter"), F.lit(shift).alias("shift"))
              for shorter in range(edits + 1) for i in range(parts)
              for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)]
    placed = rows.withColumn("p", F.explode(F.array(*places)))
    if "shorter" in rows.columns:
        placed = placed.where("p.shorter = shorter")
    else:
        placed = placed.withColumns({"shorter": F.col("p.shorter"), "own": F.col("p.shorter") == 0})
    i, length = F.col("p.i"), F.length("rest") - F.col("shorter")
    start, size = _segment(i, parts, length)
    at, size = (start + F.col("p.shift")).cast("int"), size.cast("int")
    return placed.withColumns({
        "own": F.col("own") & (F.col("p.shift") == 0),
        "key": F.xxhash64("key", i, length, F.substring("rest", at + 1, size)),
        "rest": F.concat(F.substring("rest", F.lit(1), at), F.substring("rest", at + size + 1, F.length("rest"))),
    }).drop("p")


def _within(pairs: DataFrame, lines: DataFrame, edits: int, spacing: int) -> DataFrame:
    """Those of the pairs ``a, b`` of line ids whose lines are within the edits allowed."""
    allowed = f"least({edits}, least(length(line_a), length(line_b)) div {spacing})"
    pairs = persist_table(pairs.distinct(), "line-pairs")
    return (pairs.join(lines.toDF("a", "line_a"), "a").join(lines.toDF("b", "line_b"), "b")
            .where(f"levenshtein(line_a, line_b, int({allowed})) >= 0").select("a", "b"))


def similar_line_groups(lines: DataFrame, edits: int, spacing: int = 1) -> DataFrame:
    """Groups of lines linked by steps of at most ``edits``: ``node, component``.

    A step may take one edit for each ``spacing`` characters of the shorter line.

    ``lines`` has distinct ``id, line``. Lines without a similar one are left out;
    ``component`` is the smallest id of a group.
    """
    keys = _split(_whole(lines.select("id", "line")), edits).select("id", "own", "key")
    # Nearly all keys belong to one line, so they are first counted without carrying ids.
    shared = persist_table(keys.groupBy("key").agg(F.count("*").alias("n"), F.max("own").alias("own"))
                           .where("own and n > 1").select("key"), "shared-segments")
    meeting = persist_table(keys.join(shared, "key", "left_semi"), "line-meetings")
    own_id = F.when(F.col("own"), F.col("id"))
    hubs = meeting.groupBy("key").agg(F.min(own_id).alias("low"), F.max(own_id).alias("high"), F.min("id").alias("a"),
                                      F.max("id").alias("b")).where("a < b and low is not null").select("key", "low", "high")
    met = persist_table(meeting.join(hubs, "key").select("id", "low", "high").distinct(), "line-hubs")
    texts = persist_table(lines.select("id", "line").join(met.select("id").distinct(), "id", "left_semi"), "met-lines")
    to_hubs = met.select(F.col("id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b")
    groups = connected_components(_within(to_hubs, texts, edits, spacing))

    rows = _whole(texts.join(groups.toDF("id", "group"), "id", "left").select(
        "id", F.coalesce("group", "id").alias("group"), "line", _letter_counts().alias("letters"))).drop("line")
    for _ in range(SPLITS):
        split = _split(rows, edits)
        apart = split.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("own").alias("own"))
        rows = persist_table(split.join(apart.where("own and low < high"), "key", "left_semi"), "split-lines")
    members = rows.select("key", "own", "id", "group", "letters").distinct()
    main = members.groupBy("key").agg(F.min_by("group", F.struct(~F.col("own"), "id")).alias("main"))
    outside = members.join(main, "key").where(F.col("group") != F.col("main"))
    pairs = outside.alias("x").join(members.alias("y"), F.expr(
        "x.key = y.key and x.group <> y.group and (x.own or y.own)"
        f" and bit_count(x.letters ^ y.letters) <= {2 * edits}"))
    rest = _within(pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")), texts, edits, spacing)
    return connected_components(groups.toDF("a", "b").unionByName(rest))


def deduplicate_lines(docs: DataFrame, edits: int = 2, spacing: int = 20) -> DataFrame:
    """Per document ``doc_id, text, n_lines, n_removed``: its text without repeated lines.

    Lines are equal if they match exactly or are linked by lines within ``edits`` edits, and
    within one edit for each ``spacing`` characters of the shorter line. The first of equal lines stays: the one in the smallest
    ``doc_id``, then the earliest. Blank lines stay. A null text stays null. Rows with the
    same ``doc_id`` and text give one row.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    places = docs.select(doc, F.posexplode(F.split("text", "\n")).alias("place", "line")).where(
        F.trim("line", F.lit(" \t\r\v\f")) != "").withColumn("id", F.xxhash64("line"))
    # Different lines with one id are told apart by a second hash; they all stay.
    check = F.xxhash64(F.lit(1), "line")
    lines = persist_table(places.groupBy("id").agg(
        F.min(F.struct("doc", "place")).alias("first"), F.min("line").alias("line"), F.count("*").alias("n"),
        F.min(check).alias("low"), F.max(check).alias("high")).where("low = high").drop("low", "high"), "lines")
    groups = similar_line_groups(lines.where(F.length("line") >= spacing), edits, spacing).withColumnRenamed("node", "id")
    firsts = (lines.select("id", "first").join(groups, "id")
              .groupBy("component").agg(F.min("first").alias("group_first")))
    repeated = persist_table(
        lines.select("id", "first", "n").join(groups, "id", "left").where("n > 1 or component is not null")
        .join(firsts, "component", "left").select("id", F.coalesce("group_first", "first").alias("first")), "repeated-lines")
    removed = (places.select("doc", "place", "id").join(repeated, "id").where(F.struct("doc", "place") != F.col("first"))
               .groupBy("doc").agg(F.collect_set("place").alias("removed")))
    whole = docs.select(doc, "text").groupBy("doc").agg(F.first("text").alias("text")).withColumn(
        "lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    text = F.array_join(F.transform(left, lambda place: F.get("lines", place)), "\n")
    return whole.join(removed, "doc", "left").select(
        "doc.doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))
