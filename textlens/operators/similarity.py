"""The most similar texts by cosine of their tf-idf words, exactly.

Texts are dealt into blocks. A task takes a block of texts that ask and a block of listed ones, adds up
what each pair shares word by word, and sends on only the best few of each text. So what is
sent grows with the number of blocks, not with the number of texts that share a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.session import persist_table

# Words of all texts in a block, about; a task holds two blocks.
BLOCK_WORDS = 2_000_000
# Similarities that differ by less are equal: sums can differ in their last digits, by their order.
_DIGITS = 12


def word_vectors(counts: DataFrame) -> DataFrame:
    """Unit tf-idf vectors of ``id, listed, word, n``: ``id, listed, terms, weights``, one row for each text.

    The weight of a word is its count times ln(texts / texts with the word), then divided by the
    vector's length. Words of every text weigh nothing and drop out. ``terms`` has the words' numbers.
    """
    texts = counts.select("id").distinct().count()
    # Written once, because word numbers may change when rows are computed again.
    words = persist_table(counts.groupBy("word").agg(F.count("*").alias("used_in")).where(F.col("used_in") < texts)
                          .withColumn("term", F.monotonically_increasing_id()), "word-numbers")
    weight = F.col("n") * F.log(F.lit(texts) / F.col("used_in"))
    vectors = counts.join(words, "word").groupBy("id", "listed").agg(
        F.array_sort(F.collect_list(F.struct("term", weight.alias("weight")))).alias("v"), F.sqrt(F.sum(weight * weight)).alias("length"))
    return vectors.select("id", "listed", F.col("v.term").alias("terms"),
                          F.transform("v.weight", lambda w: w / F.col("length")).alias("weights"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.round("similarity", _DIGITS).desc(), "similar_id")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def _words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, number and weight of every word of a block."""
    sizes = texts["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    flat = [texts[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("terms", "weights")]
    return np.repeat(np.arange(len(sizes)), sizes), *flat


def _best_of_blocks(k: int, schema: pa.Schema):
    parts = 16 * k

    def compare(asked: pa.Table, listed: pa.Table) -> pa.Table:
        if not len(asked) or not len(listed):
            return schema.empty_table()
        row, term, weight = _words(listed)
        order = np.argsort(term, kind="stable")
        row, term, weight = row[order], term[order], weight[order]
        ids = listed["id"].to_numpy()
        of, asked_term, asked_weight = _words(asked)
        first, end = np.searchsorted(term, asked_term), np.searchsorted(term, asked_term, "right")
        bounds = np.searchsorted(of, np.arange(len(asked) + 1))
        width = -(-len(ids) // parts)
        found = []
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            sizes = end[a:b] - first[a:b]
            total = int(sizes.sum())
            if not total:
                continue
            # where the asked text's words stand among those of the listed texts
            at = np.arange(total) + np.repeat(first[a:b] - (np.cumsum(sizes) - sizes), sizes)
            shared = np.bincount(row[at], weight[at] * np.repeat(asked_weight[a:b], sizes), parts * width)
            # At least k texts reach the k-th highest peak of the parts.
            bar = np.partition(shared.reshape(parts, width).max(axis=1), -k)[-k]
            near = np.flatnonzero((shared >= bar - 10.0 ** -(_DIGITS - 1)) & (shared > 0))
            near = near[np.lexsort((ids[near], -np.round(np.minimum(shared[near], 1.0), _DIGITS)))[:k]]
            found.append((np.full(len(near), i), ids[near], np.minimum(shared[near], 1.0)))
        if not found:
            return schema.empty_table()
        i, similar, similarity = map(np.concatenate, zip(*found))
        return pa.table([asked["id"].to_numpy()[i], similar, similarity], schema=schema)

    return compare


def most_similar(counts: DataFrame, k: int) -> DataFrame:
    """For each text not listed, the ``k`` listed texts with the highest cosine above 0.

    ``counts`` has one row for each ``id, listed, word`` with the word's count ``n``; ids are whole numbers. Returns
    ``id, position, similar_id, similarity``; position 1 is the most similar, ties go to the smaller id.
    """
    vectors = persist_table(word_vectors(counts), "word-vectors")
    # Written apart, because a cogroup mixes up columns that both sides took from one table.
    asked, listed = persist_table(vectors.where("not listed"), "asked-vectors"), vectors.where("listed")
    blocks = [(rows.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_WORDS + 1 for rows in (asked, listed)]

    def dealt(rows: DataFrame, own: int) -> DataFrame:
        """Each text in a block of its own side, once for every block of the other."""
        sides = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
        sides[own] = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        return rows.select(F.col("id").cast("long"), "terms", "weights", sides[0].alias("asked_block"), sides[1].alias("listed_block"))

    keys = ["asked_block", "listed_block"]
    schema = pa.schema([("id", pa.int64()), ("similar_id", pa.int64()), ("similarity", pa.float64())])
    found = dealt(asked, 0).groupBy(keys).cogroup(dealt(listed, 1).groupBy(keys)).applyInArrow(
        _best_of_blocks(k, schema), "id long, similar_id long, similarity double")
    return _best(found, k).select("id", "position", "similar_id", "similarity")
