"""Mixing sources to target weights by Pareto order sampling.

A source's target in words fixes how often each of its documents is taken: some whole
copies for certain, and one more copy for a part of the documents. That part is drawn by
Pareto order sampling: documents rank by their random odds divided by their inclusion
odds, and the first ones are taken until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.running import with_running_totals
from textlens.session import persist_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space (blank, tab and line breaks); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: columns ``source, source_size, position, words_ahead, target``.

    ``sources`` has one row per source (null is a source too) with its ``source_size``.
    Sources in code-point order, null last, get the ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's size; what
    lies above is shared again by weight among the others. That ends at one level: each
    target is the smaller of its limit and the level times its weight.
    """
    placed = with_running_totals(
        sources.withColumn("_last", F.col("source").isNull()).withColumn("_one", F.lit(1)),
        ["_last", "source"], {"position": "_one", "words_ahead": "source_size"})
    turn = (F.col("position") % len(weights) + 1).cast("int")
    limits = (placed.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn))
              .withColumn("_limit", F.col("source_size") * float(most))
              .withColumn("_fills_at", F.col("_limit") / F.col("_weight")))
    filling = with_running_totals(limits, ["_fills_at", "position"],
                                  {"_full": "_limit", "_weight_full": "_weight"})
    all_of = limits.agg(F.sum("source_size").alias("words"), F.sum("_weight").alias("weight")).first()
    level = ((F.lit(float(share * (all_of["words"] or 0))) - F.col("_full"))
             / F.greatest(F.lit(float(all_of["weight"] or 0)) - F.col("_weight_full"), F.lit(1e-9)))
    reached = filling.withColumn("_level", level).where("_level <= _fills_at").agg(
        F.min_by("_level", F.struct("_fills_at", "position"))).first()[0]
    target = F.col("_limit") if reached is None else F.least("_limit", F.col("_weight") * F.lit(reached))
    return limits.select("source", "source_size", "position", "words_ahead", target.alias("target"))


def _random_odds(seed: int) -> Column:
    """Odds of a number drawn evenly from (0, 1) for each ``doc_id``; the same in every run."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
    return drawn / (F.lit(1.0) - drawn)


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds: the source's odds times the document's preference."""
    return _random_odds(seed) / (F.col("_odds") * F.col("preference"))


def _preference(name: str | None) -> Column:
    wish = F.lit(1.0) if name is None else F.greatest(F.coalesce(F.col(name), F.lit(1.0)), F.lit(1e-9))
    return wish.cast("double").alias("preference")


def _sized(docs: DataFrame, preference: str | None) -> DataFrame:
    return persist_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                     _preference(preference)), "mix-sizes")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
             most: float = 2.0, seed: int = 17) -> DataFrame:
    """How to take each source: ``source, source_size, target, _whole, _odds, _cut``.

    ``docs`` has ``doc_id, source, size, preference``. Every document is taken ``_whole``
    times, and once more if its rank is at most ``_cut``. The cut lies where the words
    taken come nearest to the target, so they miss it by half a document at most.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = source_targets(sources, weights, share, most)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    part = F.least(F.greatest(copies - F.floor(copies), F.lit(1e-9)), F.lit(1 - 1e-9))
    plan = persist_table(wanted.withColumn("_whole", F.floor(copies)).withColumn("_odds", part / (1 - part)),
                         "mix-targets")
    ranked = (docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
              .withColumn("_rank", _rank(seed))
              .select("position", "_rank", "doc_id", "size", "words_ahead",
                      (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_rest")))
    summed = with_running_totals(ranked, ["position", "_rank", "doc_id"], {"_before": "size"})
    taken = F.col("_before") - F.col("words_ahead") + F.col("size") / 2 <= F.col("_rest")
    cuts = summed.where(taken).groupBy("position").agg(F.max("_rank").alias("_cut"))
    return persist_table(plan.join(cuts, "position", "left").select(
        "source", "source_size", "target", "_whole", "_odds", "_cut"), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add to ``docs`` how often the mix takes each row (``copies``) and its source's
    ``source_size`` and ``target``. Use the seed of the plan. Rows of a source that share
    a ``doc_id`` share their draw."""
    again = F.coalesce(_rank(seed) <= F.col("_cut"), F.lit(False)).cast("long")
    rows = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return rows.select("d.*", "source_size", "target", (F.col("_whole") + again).alias("copies"))


def mix(docs: DataFrame, preference: str | None = None, seed: int = 17, **targets) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, same columns.

    ``preference`` names a column that multiplies a document's inclusion odds (null: 1).
    ``targets`` are the settings of ``source_targets``.
    """
    sizes = _sized(docs, preference)
    plan = plan_mix(sizes, seed=seed, **targets)
    fields = {f"c{i}": c for i, c in enumerate(docs.columns)}
    rows = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`").alias(n) for n, c in fields.items()]).alias("row"),
                       _preference(preference))
    taken = with_copies(rows, plan, seed).where("copies > 0")
    return (taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col(f"row.{n}").alias(c) for n, c in fields.items()]))


def mixed_word_counts(docs: DataFrame, preference: str | None = None, seed: int = 17, **targets) -> DataFrame:
    """What a mix takes from each document: ``doc_id, size, source_size, target, taken, copies``.

    Sizes are in words; a null text has none. An empty table gives an empty result.
    """
    sizes = _sized(docs, preference)
    taken = with_copies(sizes, plan_mix(sizes, seed=seed, **targets), seed)
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")
