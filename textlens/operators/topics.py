"""Topic models: document-term counts, vocabulary, LDA and its tidy outputs.

LDA runs over the table of word counts. Neither the vocabulary nor the words of a topic are ever
collected, so both may grow with the corpus. Documents and topics come back as long tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.operators.lexicon import bounded_broadcast
from textlens.session import new_output_path, persist_table, remove_own_table, write_table

# Word counts in a block of documents, which one task holds at a time. Each pass sends a word once to each block.
BLOCK_ROWS = 400_000
# Steps on each document's mixture in a pass, and for the mixtures that a finished fit gives.
STEPS, FINAL_STEPS = 3, 50
# Random starts that share the first passes.
STARTS = 5


def term_counts(tokens: DataFrame, doc_col: str = "questionID") -> DataFrame:
    """Occurrences ``n`` per (document, word)."""
    return tokens.groupBy(doc_col, "word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(counts: DataFrame, doc_col: str = "questionID") -> DataFrame:
    """Every word with its total count, its documents and a gap-free index:
    0 for the highest total, ties by word in code-point order."""
    words = counts.groupBy(F.col("word").alias("term")).agg(
        F.sum("n").cast("bigint").alias("total"), F.count(F.lit(1)).alias("documents"))
    ordered = words.orderBy(F.desc("total"), F.col("term"))
    schema = T.StructType(ordered.schema.fields + [T.StructField("term_index", T.LongType())])
    indexed = ordered.rdd.zipWithIndex().map(lambda ri: (*ri[0], ri[1]))
    return ordered.sparkSession.createDataFrame(indexed, schema).select(
        "term", F.col("term_index").cast("int"), "total", "documents")


def topic_columns(k: int) -> list[str]:
    """Columns that hold a word's or a document's part in each topic."""
    return [f"topic_{i}" for i in range(1, k + 1)]


def _infer(k: int, totals: list[float], prior: float, steps: int, give: str) -> Callable:
    """A function that infers the mixtures of a block of documents, for each start by itself.

    It gives each word's expected count per topic in the block (``words``), how likely the block's
    words are (``fit``), or the mixtures themselves (``mixtures``). ``totals`` has ``k`` values for each start.
    """
    names, totals = topic_columns(len(totals)), np.array(totals)

    def digamma(x):
        far = x + 6
        near = sum(1 / (x + i) for i in range(6))
        return np.log(far) - 1 / (2 * far) - 1 / (12 * far**2) + 1 / (120 * far**4) - near

    def infer(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        docs, known = docs.sort_values("document"), known.sort_values("term")
        n = np.concatenate(docs["n"].to_list()).astype(float)[:, None]
        sizes = docs["terms"].map(len).to_numpy()
        first = np.cumsum(sizes) - sizes
        at = np.searchsorted(known["term"].to_numpy(), np.concatenate(docs["terms"].to_list()))
        words = np.exp(digamma(known[names].to_numpy() + prior) - digamma(totals))
        shares, mixtures, fits = [], [], []
        for start in range(0, len(names), k):
            of_start = words[at, start:start + k]
            mixture = prior + np.repeat(np.add.reduceat(n, first) / k, k, axis=1)
            for _ in range(steps):
                share = of_start * np.repeat(np.exp(digamma(mixture)), sizes, axis=0)
                share *= n / share.sum(axis=1, keepdims=True)
                mixture = prior + np.add.reduceat(share, first)
            mixture /= mixture.sum(axis=1, keepdims=True)
            shares.append(share)
            mixtures.append(mixture)
            fits.append(float((n[:, 0] * np.log((of_start * np.repeat(mixture, sizes, axis=0)).sum(axis=1))).sum()))
        if give == "fit":
            return pd.DataFrame({"start": range(len(fits)), "fit": fits})
        if give == "words":
            expected = {c: np.bincount(at, share, len(known)) for c, share in zip(names, np.hstack(shares).T)}
            return pd.DataFrame({"term": known["term"].to_numpy(), **expected})
        found = pd.DataFrame(np.hstack(mixtures), columns=names)
        found.insert(0, "document", docs["document"].to_numpy())
        return found
    return infer


def _totals(words: DataFrame, prior: float) -> list[float]:
    """Expected number of words of each topic, with the prior of every word."""
    *sums, n = words.agg(*[F.sum(c) for c in words.columns[1:]], F.count("*")).first()
    return [(total or 0.0) + prior * n for total in sums]


def _numbered(words: DataFrame) -> DataFrame:
    # Written, because numbers may change when rows are computed again.
    return persist_table(words.withColumn("term", F.monotonically_increasing_id()), "topic-word-numbers")


def _in_blocks(counts: DataFrame, numbers: DataFrame, doc_col: str) -> tuple[DataFrame, DataFrame]:
    """One row for each document, ``block, document, terms, n``, and the words of each block, ``block, term``.

    A block has about ``BLOCK_ROWS`` word counts.
    """
    blocks = counts.count() // BLOCK_ROWS + 1
    docs = persist_table(
        counts.join(numbers.select("word", "term"), "word").groupBy(F.col(doc_col).alias("document"))
        .agg(F.array_sort(F.collect_list(F.struct("term", "n"))).alias("words"))
        .select(F.pmod(F.xxhash64("document"), F.lit(blocks)).alias("block"), "document",
                F.col("words.term").alias("terms"), F.col("words.n").alias("n")), "topic-documents")
    return docs, persist_table(docs.select("block", F.explode("terms").alias("term")).distinct(), "topic-block-words")


def _by_block(docs: DataFrame, block_words: DataFrame, words: DataFrame, infer: Callable, schema: str) -> DataFrame:
    """``infer`` over each block's documents and the rows of ``words`` that occur there."""
    known = block_words.join(words, "term")
    return docs.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(infer, schema)


def _random_words(docs: DataFrame, k: int, seed: int) -> DataFrame:
    """Expected counts of each word if every document had a random mixture, for each of ``STARTS`` draws."""
    names, sums = topic_columns(k * STARTS), []
    # Logarithms of uniform numbers, divided by their sum, are an even draw from all mixtures.
    draws = [-F.log((F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "document"), F.lit(1 << 30)) + 1) / ((1 << 30) + 1))
             for i in range(len(names))]
    for start in range(0, len(names), k):
        of_start = names[start:start + k]
        sums += [F.sum(F.col("w.n") * F.col(c) / sum(map(F.col, of_start))).alias(c) for c in of_start]
    return (docs.withColumns(dict(zip(names, draws))).withColumn("w", F.explode(F.arrays_zip("terms", "n")))
            .groupBy(F.col("w.terms").alias("term")).agg(*sums))


def fit_lda(counts: DataFrame, k: int, seed: int = 123, passes: int = 12, doc_col: str = "questionID") -> DataFrame:
    """LDA by variational inference over all documents: ``word, topic_1 .. topic_k``, expected counts.

    ``counts`` has one row per document and word, with its count ``n``. The words of all topics stay a
    distributed table. Each pass sends every block of documents the words it has, once, and adds up what
    the blocks expect; only totals per topic reach the driver.

    Each document starts with a random mixture, so topics start nearly equal, and a pass takes only a few steps
    on a document: quick decisions often merge two groups. ``STARTS`` draws from the seed share the first
    ``passes``; the one that fits the words best gets as many again.
    """
    spark, prior = counts.sparkSession, 1 / k
    numbers = _numbered(counts.select("word").distinct())
    docs, block_words = _in_blocks(counts, numbers, doc_col)
    path = new_output_path(spark, "topic-words")
    words = write_table(_random_words(docs, k, seed), path)

    def infer(give: str, schema: str) -> DataFrame:
        return _by_block(docs, block_words, words, _infer(k, _totals(words, prior), prior, STEPS, give), schema)

    for i in range(2 * passes):
        if i == passes:
            best = infer("fit", "start int, fit double").groupBy("start").agg(F.sum("fit").alias("fit")).orderBy(
                F.desc("fit"), "start").first()
            chosen = topic_columns(k * STARTS)[best["start"] * k:][:k] if best else topic_columns(k)
            words = words.select("term", *[F.col(c).alias(name) for c, name in zip(chosen, topic_columns(k))])
        names = words.columns[1:]
        expected = infer("words", ", ".join(["term long", *[f"{c} double" for c in names]]))
        before, path = path, new_output_path(spark, "topic-words")
        words = write_table(expected.groupBy("term").agg(*[F.sum(c).alias(c) for c in names]), path)
        remove_own_table(spark, before)
    return numbers.join(words, "term").select("word", *topic_columns(k))


def _long(rows: DataFrame, key: str, k: int, value: str) -> DataFrame:
    parts = F.posexplode(F.array(*topic_columns(k))).alias("i", value)
    return rows.select(key, parts).select(key, (F.col("i") + 1).cast("int").alias("topic"), value)


def topic_terms(words: DataFrame, k: int) -> DataFrame:
    """``(topic, term, beta)`` for every topic 1..k and word of a fit; beta sums to 1 per topic."""
    prior = 1 / k
    shares = [((F.col(c) + prior) / total).alias(c) for c, total in zip(topic_columns(k), _totals(words, prior))]
    return _long(words.select(F.col("word").alias("term"), *shares), "term", k, "beta").select("topic", "term", "beta")


def doc_topics(words: DataFrame, counts: DataFrame, k: int, doc_col: str = "questionID") -> DataFrame:
    """``(document, topic, gamma)``: each document's topic mixture under a fit, topics from 1.

    The documents may be new ones. Words that the fit doesn't know are ignored, and documents without
    a known word get no row.
    """
    infer = _infer(k, _totals(words, 1 / k), 1 / k, FINAL_STEPS, "mixtures")
    schema = ", ".join([f"document {counts.schema[doc_col].dataType.simpleString()}", *[f"{c} double" for c in topic_columns(k)]])
    known = _numbered(words)
    docs, block_words = _in_blocks(counts, known, doc_col)
    found = _by_block(docs, block_words, known.drop("word"), infer, schema)
    return _long(found, "document", k, "gamma")


def log_perplexity(counts: DataFrame, beta: DataFrame, gamma: DataFrame, doc_col: str = "questionID") -> float:
    """Mean negative log probability of a word, given its document's mixture and the topics."""
    words = counts.select(F.col(doc_col).alias("document"), F.col("word").alias("term"), "n")
    by_topic = lambda rows, key, value: rows.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("topic", value))).alias(value))
    # One row for each word of a document, not one for each topic as well.
    joined = words.join(by_topic(gamma, "document", "gamma"), "document").join(by_topic(beta, "term", "beta"), "term")
    parts = F.transform(F.array_sort(F.map_keys("beta")), lambda t: F.col("beta")[t] * F.coalesce(F.col("gamma")[t], F.lit(0.0)))
    chance = joined.select("n", F.aggregate(parts, F.lit(0.0), lambda a, b: a + b).alias("p"))
    return chance.agg(-F.sum(F.col("n") * F.log("p")) / F.sum("n")).first()[0]


def top_terms(beta: DataFrame, n: int = 10) -> DataFrame:
    """Terms with beta rank <= n per topic (ties kept), ``position`` by beta then term."""
    w_rank = Window.partitionBy("topic").orderBy(F.desc("beta"))
    w_pos = Window.partitionBy("topic").orderBy(F.desc("beta"), F.col("term"))
    ranked = beta.withColumn("_rank", F.rank().over(w_rank)).filter(F.col("_rank") <= n)
    return ranked.withColumn("position", F.row_number().over(w_pos).cast("int")).drop("_rank")


def dominant_topics(gamma: DataFrame) -> DataFrame:
    """Each document's topics with maximal gamma (ties give several rows)."""
    best = gamma.groupBy("document").agg(F.max("gamma").alias("_best"))
    return gamma.join(best, "document").filter(F.col("gamma") == F.col("_best")).drop("_best")


def align_topics(dominant: DataFrame, label_col: str = "label") -> DataFrame:
    """Name topics one to one after labels, greedily by largest (topic, label) count.

    Ties go to the lower topic, then the lower label. The count table has topics × labels
    rows, so the matching itself runs on the driver.
    """
    counts = dominant.groupBy("topic", label_col).agg(F.count(F.lit(1)).alias("n")).collect()
    cells = sorted(((r["n"], r["topic"], r[label_col]) for r in counts), key=lambda c: (-c[0], c[1], c[2]))
    used_t, used_l, rows = set(), set(), []
    for n, t, lab in cells:
        if t in used_t or lab in used_l:
            continue
        used_t.add(t)
        used_l.add(lab)
        rows.append((t, lab, n))
    return dominant.sparkSession.createDataFrame(rows, "topic int, calcName string, n bigint")


def label_confusion(dominant: DataFrame, names: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per (label, calcName) of dominant topics, with the share of the label."""
    joined = dominant.join(bounded_broadcast(names.select("topic", "calcName")), "topic")
    counts = joined.groupBy(label_col, "calcName").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", F.col("n") / F.sum("n").over(Window.partitionBy(label_col)))


def misassigned(dominant: DataFrame, names: DataFrame, label_col: str = "label") -> DataFrame:
    """Dominant (document, topic) rows whose topic name differs from the document's label."""
    joined = dominant.join(bounded_broadcast(names.select("topic", "calcName")), "topic")
    return joined.filter(F.col("calcName") != F.col(label_col)).select(
        "document", "topic", "gamma", label_col, "calcName")
