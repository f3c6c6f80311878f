"""Secret scans: keys and passwords by pattern, and random strings by their entropy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed: pattern, group that
# holds the secret, and the fewest characters that the group needs.
PATTERNS = {
    "assign": (r"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
    "random": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", 0, 20),
}

# Bits of entropy per character that some 20 characters in a row need, by the characters
# that the string has; letters of one case only are taken for words.
WINDOW = 20
ENTROPY = {r"^[0-9a-fA-F]+$": 3.0, r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]": 3.8, r"[a-z].*[A-Z]|[A-Z].*[a-z]": 3.9}

# Random strings that are no secrets: placeholders, numbers with dashes, UUIDs, and file names, which
# have lower-case words between their slashes.
ALLOWED = (r"(?i:example|sample|placeholder|x{12})|^[0-9=_/+-]+$"
           r"|^(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$|(^|/)[a-z]{2,}/[a-z]{2,}/")


def _found(kind: str, order: int) -> Column:
    """All matches of a kind in ``text``, each with the characters between it and the one before."""
    pattern, group, least = PATTERNS[kind]
    both = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                        F.transform(F.split("text", pattern, -1), F.length).alias("gap"))
    matches = F.transform(F.filter(both, lambda m: m["match"].isNotNull()), lambda m, i: F.struct(
        F.lit(order).alias("kind"), i.alias("i"), m["gap"].alias("gap"), F.length(m["match"]).alias("length"),
        (F.length(F.regexp_extract(m["match"], pattern, group)) >= least).alias("holds"),
        F.when(F.lit(kind == "random"), m["match"]).alias("value")))
    return F.when(F.col("text").rlike(pattern), matches)


def highest_entropy(value: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of ``WINDOW`` characters in a row.

    The sum of ``c * log2(c)`` over the character counts ``c`` is kept while the window
    slides: only the counts of the character that leaves and the one that enters change.
    """
    part = lambda start, length: F.substring(value, start, F.lit(length))
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, sign, F.lit("")))
    share = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))
    first = part(F.lit(1), WINDOW)
    total = F.aggregate(F.sequence(F.lit(1), F.lit(WINDOW)), F.lit(0.0),
                        lambda s, i: s + F.log2(count(first, part(i, 1)).cast("double")))

    def slide(state: Column, i: Column) -> Column:
        rest = part(i + 1, WINDOW - 1)
        leaves, enters = count(rest, part(i, 1)), count(rest, part(i + WINDOW, 1))
        now = state["now"] - share(leaves + 1) + share(leaves) + share(enters + 1) - share(enters)
        return F.struct(now.alias("now"), F.least(state["least"], now).alias("least"))

    steps = F.when(F.length(value) > WINDOW, F.sequence(F.lit(1), F.length(value) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(total.alias("now"), total.alias("least")), slide, lambda s: s["least"])
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans`` (start, order, end, kind), sorted.

    Positions are code points, end exclusive; null counts as empty. Matches of the patterns
    ``assign``, ``access`` and ``hex`` always count. A ``random`` string counts if it is
    random enough, not on the allow-list, and clear of those matches.
    """
    found = F.flatten(F.array_compact(F.array(*[_found(kind, order) for order, kind in enumerate(PATTERNS)])))
    limit = reduce(lambda other, c: F.when(F.col("value").rlike(c[0]), F.lit(c[1])).otherwise(other),
                   reversed(ENTROPY.items()), F.lit(99.0))
    is_random = F.col("kind") == list(PATTERNS).index("random")
    counts = F.when(~is_random, F.col("holds")).when(F.col("value").rlike(ALLOWED) | (limit == 99), F.lit(False)).otherwise(
        highest_entropy(F.col("value")) >= limit)
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
            .select("doc_id", "row", F.explode_outer(found).alias("m")).select("doc_id", "row", "m.*")
            .select("doc_id", "row", "kind", "i", "gap", "length", counts.alias("counts")).repartition("row"))
    by_kind = Window.partitionBy("row", "kind").orderBy("i")
    spans = (rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(by_kind))
             .withColumn("start", F.col("end") - F.col("length")))
    in_row = Window.partitionBy("row").orderBy("start", "kind")
    certain = F.col("counts") & ~is_random
    before = F.max(F.when(certain, F.col("end"))).over(in_row.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(certain, F.col("start"))).over(in_row.rowsBetween(0, Window.unboundedFollowing))
    clear = ~(F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False)))
    kinds = F.array(*map(F.lit, PATTERNS))
    return (spans.withColumn("clear", clear).groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(
        F.when(F.col("counts") & (~is_random | F.col("clear")), F.struct(
            "start", F.col("kind").alias("order"), "end", F.get(kinds, F.col("kind")).alias("kind"))))).alias("spans"))
        .select("doc_id", "spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
