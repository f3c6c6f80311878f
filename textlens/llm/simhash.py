"""SimHash near-duplicates: fingerprints within a few bits, found by generalised pigeonholes.

The 64 bits are dealt into parts, each with its own threshold. When the thresholds plus one
add up to more than the allowed distance, two fingerprints within that distance must be
within the threshold of at least one part. So each part is a bucket to probe, and every
pair that meets in a bucket is checked on all bits.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.components import connected_components
from textlens.llm.words import quoted, send_small_batches, slices, split_words
from textlens.session import both_large, persist_table

BITS = 64

# Relative costs of one row sent to a bucket and of one pair checked there.
ROW_COST, PAIR_COST = 1.0, 0.05

# A bucket with more fingerprints than this is searched by midpoints, not by pairs.
CROWDED = 2_000


def _fingerprint(joined: bytes, lengths: np.ndarray, width: int) -> int:
    """The fingerprint of one text: its words joined by blanks, and their lengths in bytes."""
    import xxhash

    n = max(len(lengths) - width + 1, 1 if len(lengths) else 0)
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:n].tolist()
    ends = ends[width - 1:].tolist() if len(lengths) >= width else [len(joined)] * n
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the memory for very long texts
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(width: int):
    """A pandas UDF: the 64-bit SimHash of a text over runs of ``width`` words.

    Letters A to Z count as lower case. A text with fewer words is one run; a text
    without words (or null) has fingerprint 0.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = []
            for part in slices(pa.array(batch.fillna(""), pa.string())):
                words, ends = split_words(pc.ascii_lower(part))
                lengths = pc.binary_length(words).to_numpy().astype(np.int64)
                joined = pc.binary_join(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), words), " ")
                found += [_fingerprint(text, lengths[a:b], width) for text, a, b in
                          zip(joined.cast(pa.binary()).to_pylist(), np.append(0, ends[:-1]), ends)]
            yield pd.Series(found, dtype="int64")

    return fingerprint


def _bits_together(fingerprints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set (64 by 64), over all of them."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
        yield pd.DataFrame({"place": np.arange(BITS * BITS), "n": together.ravel()})

    counts = (fingerprints.select("fingerprint").mapInPandas(partial, "place long, n double")
              .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    together = np.zeros(BITS * BITS)
    together[counts["place"]] = counts["n"]
    return together.reshape(BITS, BITS)


def _group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of like size that each hold bits which correlate."""
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = (BITS * (part + 1)) // parts - (BITS * part) // parts
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _signed(bits: Iterable[int]) -> int:
    """The mask of ``bits`` as a signed 64-bit number."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(bits: list[int], most: int) -> list[int]:
    """The masks that flip at most ``most`` of ``bits``."""
    return [_signed(chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def plan_parts(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest parts and thresholds: ``(bits, threshold)`` for each part in use.

    For each number of parts, dynamic programming allots the thresholds so that the rows
    sent and the pairs expected to meet cost least. The chance that two fingerprints come
    within a threshold follows from how often each bit is set.
    """
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    best = (float("inf"), [])
    for parts in range(1, distance + 2):
        plans = {0: (0.0, [])}  # by thresholds plus one, added up so far
        for bits in _group_bits(correlation, parts):
            within = np.array([1.0])  # chance of 0, 1, 2 ... differing bits
            for differs in 2 * share[bits] * (1 - share[bits]):
                within = np.convolve(within, [1 - differs, differs])
            longer = dict(plans)
            for used, (cost, chosen) in plans.items():
                for threshold in range(3):
                    rows = 1 + sum(comb(len(bits), k) for k in range(threshold + 1))
                    more = n * rows * ROW_COST + n * n / 2 * within[:threshold + 1].sum() * PAIR_COST
                    total = min(used + threshold + 1, distance + 1)
                    if cost + more < longer.get(total, (float("inf"),))[0]:
                        longer[total] = (cost + more, [*chosen, (bits, threshold)])
            plans = longer
        best = min(best, plans.get(distance + 1, best), key=lambda plan: plan[0])
    return best[1]


def _by_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links that join all fingerprints within ``distance`` (even), in linear time.

    Two fingerprints are that close exactly if one more value lies within half the
    distance of both. All that share such a value are linked to the smallest of them.
    """
    flips = F.explode(F.array(*map(F.lit, _flips(list(range(BITS)), distance // 2))))
    near = fingerprints.select("fingerprint", flips.alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    smallest = near.groupBy("value").agg(F.min("fingerprint").alias("a"))
    return near.join(both_large(smallest), "value").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def link_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` (even) bits.

    Fingerprints of crowded buckets are linked through midpoints, so that a large group of
    near copies never yields all its pairs; all other pairs within the distance are listed.
    """
    parts = plan_parts(fingerprints.count(), _bits_together(fingerprints), distance)
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.lit(_signed(bits)).alias("mask"))
                                for i, (bits, _) in enumerate(parts)]))
    members = fingerprints.select("fingerprint", masks.alias("m")).select(
        "fingerprint", "m.part", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("bucket"))
    flips = F.create_map(*[x for i, (bits, threshold) in enumerate(parts)
                           for x in (F.lit(i), F.array(*map(F.lit, _flips(bits, threshold))))])
    probes = members.select("fingerprint", "part", "bucket", F.explode(flips[F.col("part")]).alias("flip")).select(
        F.col("fingerprint").alias("a"), "part", F.col("bucket").bitwiseXOR(F.col("flip")).alias("bucket"))
    crowded = persist_table(members.groupBy("part", "bucket").agg(F.count(F.lit(1)).alias("n"))
                            .where(F.col("n") > CROWDED).select("part", "bucket"), "crowded-buckets")
    crowds = not crowded.isEmpty()
    if crowds:
        members = members.join(crowded, ["part", "bucket"], "left_anti")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    links = probes.join(
        both_large(members.withColumnRenamed("fingerprint", "b")), ["part", "bucket"]).where(close).select("a", "b")
    if crowds:
        near_crowds = probes.join(crowded, ["part", "bucket"], "left_semi").select(F.col("a").alias("fingerprint"))
        links = links.unionByName(_by_midpoints(near_crowds.distinct(), distance))
    return links.distinct()


def near_duplicates(docs: DataFrame, width: int, distance: int) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, fingerprint, component_id``.

    Documents link if their fingerprints over runs of ``width`` words differ in at most
    ``distance`` bits (an even number). ``component_id`` is the smallest ``doc_id`` that
    links reach. Texts without words (null, empty, blank) all link. Repeated rows each
    get a row; a row without ``doc_id`` takes the component of its equals, if any.
    """
    send_small_batches(docs.sparkSession)
    marked = persist_table(docs.select("doc_id", fingerprints(width)("text").alias("fingerprint")), "fingerprints")
    firsts = persist_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = link_fingerprints(firsts, distance)
    ids = (links.join(both_large(firsts.select(F.col("fingerprint").alias("a"), F.col("first").alias("x"))), "a")
           .join(both_large(firsts.select(F.col("fingerprint").alias("b"), F.col("first").alias("y"))), "b").select("x", "y"))
    groups = connected_components(ids)
    named = firsts.join(both_large(groups), firsts["first"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(both_large(named), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int, distance: int) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, columns unchanged.

    Every row counts as a document of its own, so a missing or repeated ``doc_id`` neither
    loses a text nor saves a copy. The row with the smallest ``doc_id`` stays; one without
    ``doc_id`` stays only if its whole group has none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"),
                   F.monotonically_increasing_id().alias("row"))
    # Written, because row numbers can change when rows are computed again.
    rows = persist_table(docs.select(key.alias("row_key"), F.struct(*map(quoted, docs.columns)).alias("doc")), "numbered-documents")
    found = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "doc.text"), width, distance)
    kept = found.where("doc_id = component_id").select("doc_id.row")
    return rows.join(both_large(kept), rows["row_key.row"] == kept["row"], "left_semi").select("doc.*")
