"""Benchmark decontamination: find test items' word windows in documents, remove what they hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.words import quoted
from textlens.session import persist_table

# Words are runs of digits, letters and all signs beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Windows that one pass over the documents holds in memory; more take more passes.
WINDOWS_PER_PASS = 500_000


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _window_hash(length: int) -> Column:
    """Hash of ``length`` words from position ``pos`` on."""
    return F.xxhash64(F.lit(length), *[F.get("words", F.col("pos") + i) for i in range(length)])


def _window_text(length: Column) -> Column:
    return F.array_join(F.slice("words", F.col("pos") + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Each different window of the items: ``hash, length, window, items`` (ids as strings).

    An item of fewer than ``width`` words is one window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    placed = (items.withColumn("n", F.size("words")).where("n > 0")
              .withColumn("length", F.least("n", F.lit(width)))
              .withColumn("pos", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("length")))))
    hashed = F.coalesce(*[F.when(F.col("length") == k, _window_hash(k)) for k in range(1, width + 1)])
    return (placed.select(hashed.alias("hash"), "length", _window_text(F.col("length")).alias("window"), "item")
            .groupBy("hash", "length", "window").agg(F.collect_set("item").alias("items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Per document ``doc_id, text_hash, n_words, n_hit, items, spans``.

    ``n_hit`` counts words inside any occurrence of a benchmark window, ``items`` lists the
    items found (sorted) and ``spans`` where they lie (first word, words). The windows are
    broadcast as a hash set in blocks of bounded size; each hit is verified on its words.
    Rows with the same ``doc_id`` and text give one row. Null counts as an empty text.
    """
    windows = persist_table(benchmark_windows(benchmark, width), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect()) or [width]
    passes = -(-windows.count() // WINDOWS_PER_PASS) or 1
    places = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
              .select("*", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "word")))
    if len(lengths) == 1:
        probes = places.withColumn("hash", _window_hash(lengths[0]))
    else:
        probes = places.withColumn("hash", F.explode(F.array(*[_window_hash(k) for k in lengths])))
    found = None
    for block in range(passes):
        part = windows.where(F.pmod("hash", F.lit(passes)) == block).withColumnRenamed("hash", "key")
        same = (F.col("hash") == F.col("key")) & (_window_text(F.col("length")) == F.col("window"))
        hits = probes.join(F.broadcast(part), same, "left").where(
            "window IS NOT NULL OR pos = 0 OR pos IS NULL").select(
            "doc_id", "text_hash", "n_words", "items", F.when(F.col("window").isNotNull(), F.struct("pos", "length"))
            .alias("span"))
        found = hits if found is None else found.unionByName(hits)
    grouped = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["pos"] + s["length"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["pos"] + s["length"] - F.greatest(done["end"], s["pos"]))).alias("n")),
        lambda done: done["n"])
    return grouped.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), "items", "spans")


def contaminated(percent: int = 5) -> Column:
    """True if hits make up at least ``percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def _found(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    return find_contamination(docs, benchmark, width).select(
        F.col("doc_id").alias("found_id"), "text_hash", "n_words", "n_hit", "spans")


def _join(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, how)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """``docs`` without its contaminated documents, columns unchanged."""
    return _join(docs, _found(docs, benchmark, width).where(contaminated(percent)), "left_anti")


def cut_spans(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` with every hit word cut from its text, along with what follows up to the next word."""
    found = _found(docs, benchmark, width).where("n_hit > 0")
    word = BETWEEN_WORDS.replace("[", "[^", 1)
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"{word}(?:{BETWEEN_WORDS})?"), F.lit(0))
    left = F.filter(pieces, lambda _, i: ~F.exists(
        found["spans"], lambda s: (i >= s["pos"]) & (i < s["pos"] + s["length"])))
    text = F.concat(F.regexp_extract(docs["text"], f"^(?:{BETWEEN_WORDS})?", 0), F.array_join(left, ""))
    cut = F.when(found["n_hit"].isNull(), docs["text"]).otherwise(text).alias("text")
    return _join(docs, found, "left").select(*[cut if c == "text" else docs[quoted(c)] for c in docs.columns])
