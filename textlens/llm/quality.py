"""Quality rules with a ledger: every rule is evaluated once per document, its failure is a
bit, and policies are masks over those bits.

A policy can change, or a new one be compared, without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.llm.words import send_small_batches, slices, split_words

SYMBOLS = "#*$%&|<>"

# Measurements of one text, all whole numbers. Words lie between ASCII white space.
MEASURES = (
    "n_words",         # words
    "word_chars",      # code points in words
    "n_symbols",       # characters of SYMBOLS
    "n_dup_lines",     # lines with a word that equal an earlier line of the text
    "n_repeat_words",  # words in three-word windows that the text has twice or more
    "n_lines",         # lines with a word
    "n_capitals",      # letters A to Z
    "n_stressed",      # words that end in "!!"
)

# Rules by name, as SQL over the measurements; true means that the text fails. A rule's
# place is its bit, so rules are only ever added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "stressed_words": "10 * n_stressed > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

# A document is kept if it fails none of its policy's rules.
POLICIES = {
    "length-1": ("few_words", "repeated_words"),
    "web-1": ("few_words", "repeated_words", "many_symbols", "capitals", "stressed_words", "repeated_lines",
              "word_length"),
}


def _repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice; ``words`` are numbers."""
    if len(words) < 4:
        return 0
    _, words = np.unique(words, return_inverse=True)
    n = int(words.max()) + 1
    pairs = words[:-1] * n + words[1:]
    if n > 2_000_000:  # else three numbers fit in 64 bits
        _, pairs = np.unique(pairs, return_inverse=True)
    windows = pairs[:-1] * n + words[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    if len(count) == len(windows):
        return 0
    twice = count[place] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= twice
    return int(inside.sum())


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """``MEASURES`` of each text of a batch."""
    words, ends = split_words(texts)
    starts = np.append(0, ends[:-1])
    per_text = lambda x: np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[np.append(0, ends)])
    count = lambda signs: sum(pc.count_substring(texts, s).to_numpy().astype(np.int64) for s in signs)
    coded = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    lists = pc.split_pattern(texts, "\n")
    lines, owner = lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    filled = pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)
    line = lines.dictionary_encode().indices.to_numpy().astype(np.int64)[filled]
    owner = owner[filled]
    different = np.unique(owner * (len(lines) + 1) + line) // (len(lines) + 1)
    n_lines = np.bincount(owner, minlength=len(texts))
    capitals = pc.binary_length(pc.replace_substring_regex(texts, "[A-Z]+", "")).to_numpy()
    return {
        "n_words": ends - starts,
        "word_chars": per_text(pc.utf8_length(words).to_numpy()),
        "n_symbols": count(SYMBOLS),
        "n_dup_lines": n_lines - np.bincount(different, minlength=len(texts)),
        "n_repeat_words": np.array([_repeated_words(coded[a:b]) for a, b in zip(starts, ends)], np.int64),
        "n_lines": n_lines,
        "n_capitals": pc.binary_length(texts).to_numpy().astype(np.int64) - capitals,
        "n_stressed": per_text(pc.ends_with(words, "!!").to_numpy(zero_copy_only=False)),
    }


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """All measurements of a text column as one struct; null counts as empty."""
    for batch in texts:
        parts = [_measure(part) for part in slices(pa.array(batch.fillna(""), pa.string()))]
        yield pd.DataFrame({m: np.concatenate([np.zeros(0, np.int64), *[p[m] for p in parts]]) for m in MEASURES})


def failed_rules() -> Column:
    """The failure bits over columns named as the measurements."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return total.cast("long")


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, all measurements and ``failed``, the failure bits.

    A null or empty text has no words and fails ``few_words``. Repeated rows each get a row.
    """
    send_small_batches(docs.sparkSession)
    return docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*").withColumn(
        "failed", failed_rules())


def passes(policy: str, failed: Column) -> Column:
    """True where a document fails none of the policy's rules."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def keep_good(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` that pass a policy, columns unchanged."""
    send_small_batches(docs.sparkSession)
    names = [f"c{i}" for i in range(len(docs.columns))]
    judged = docs.toDF(*names).withColumn("m", measures(names[docs.columns.index("text")]))
    fields = judged.select(*names, "m.*").where(passes(policy, failed_rules()))
    return fields.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule, fails, fails_alone, kept_without``.

    ``fails_alone`` counts documents that only this rule rejects; without the rule,
    ``kept_without`` documents would be kept. The ledger is first counted by failure bits,
    so the comparison reads at most one row per combination of rules.
    """
    combinations = (ledger.select(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits"))
                    .groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    part = combinations.withColumn("r", rules).select("bits", "n", "r.*")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return part.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("fails"),
        total(F.col("bits") == F.col("bit")).alias("fails_alone"),
        total(F.col("bits").bitwiseAND(F.bitwise_not("bit")) == 0).alias("kept_without"))
