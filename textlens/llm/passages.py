"""Passages that occur more than once, found by suffix trees that are split by prefix.

A passage that repeats is a run of words that start two suffixes of the table. One tree of all
suffixes would not fit in any memory, so suffixes are split by their first words into groups
that do, and each group gets a subtree of its own.

To keep that small, suffixes are sampled: of the places in a window, the one whose next words
have the smallest hash. Equal windows choose the same place, so both occurrences of a passage
are sampled alike and land in one group, and a prefix that occurs once needs no tree at all.
Neighbouring windows with the same choice travel as one piece of text, and equal pieces as one.
In the subtree of a group, windows hang where their words lead; two that share an inner node at
full depth repeat each other. Where too many pieces share a prefix, it is lengthened
to the whole window, which leaves nothing to branch: such windows are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.words import send_small_batches, slices, split_words
from textlens.session import persist_table

#: Different pieces in the largest group that gets a tree; a task holds one such group at a time.
CROWDED = 2_000

_STEP, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_DOC = "doc_id", "text_hash"


def _word_hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]


def _run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: np.uint64) -> np.ndarray:
    """A hash of each run of words, equal for equal words wherever they stand."""
    back = np.uint64(pow(int(step), -1, 1 << 64))
    powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(hashes), base)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers(step)[:-1], dtype=np.uint64))
    mixed = (sums[ends] - sums[starts]) * powers(back)[starts]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _OTHER
    return mixed ^ (mixed >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value in every run of ``width`` values."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        ahead = min(covered, width - covered)
        left, right = best[:-ahead], best[ahead:]
        best, covered = np.where(values[right] < values[left], right, left), covered + ahead
    return best


def _sample(words: pa.Array, ends: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, prefix hash and piece hash of each sampled suffix."""
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = _word_hashes(words)
    at = np.arange(len(words) - prefix + 1)
    prefixes = _run_hashes(hashes, at, at + prefix, _STEP)
    text = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
    starts = np.flatnonzero(text[:len(text) - window + 1] == text[window - 1:])
    chosen = _smallest(prefixes, window - prefix + 1)[starts]
    new = np.flatnonzero(np.append(True, (np.diff(chosen) != 0) | (np.diff(text[starts]) != 0))[:len(starts)])
    first, n = starts[new], np.diff(np.append(new, len(starts)))
    pieces = _run_hashes(hashes ^ (hashes >> np.uint64(31)), first, first + n + window - 1, _OTHER)
    begins = np.append(0, ends[:-1])
    return text[first], first - begins[text[first]], n, prefixes[chosen[new]].view(np.int64), pieces.view(np.int64)


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """A batch in runs of rows of bounded size, each with the words of its texts."""
    at = 0
    for part in slices(batch.column(column).cast(pa.string()).fill_null("")):
        yield batch.slice(at, len(part)), *split_words(part)
        at += len(part)


def _windows(pieces: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Piece number and place within it of each window, where its words start, and all words."""
    lists = pc.split_pattern(pieces.column("words"), " ")
    n = pieces.column("n").to_numpy()
    piece = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    return piece, place, (lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py())[piece] + place, lists.flatten()


def _grow_trees(window: int):
    """Subtrees of whole groups, as leaves in order: the windows that hang with others at full depth."""
    def repeats(pieces: pa.RecordBatch) -> pa.RecordBatch:
        piece, place, at, words = _windows(pieces, window)
        labels = words.dictionary_encode().indices.to_numpy()[at[:, None] + np.arange(window)]
        groups = np.unique(pieces.column("prefix").to_numpy(), return_inverse=True)[1][piece]
        branches = np.column_stack([groups, labels]).astype(">u4")  # as bytes, these sort like numbers
        order = np.argsort(branches.view(f"V{branches.shape[1] * 4}").ravel())
        leaves = branches[order]
        joined = (leaves[1:] == leaves[:-1]).all(1)  # neighbours below one node at full depth
        again = np.zeros(len(order), bool)
        again[order] = np.append(False, joined) | np.append(joined, False)
        again |= pieces.column("copies").to_numpy()[piece] > 1
        n = pieces.column("n").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pieces.column("prefix"), pieces.column("piece"),
             pa.array(np.add.reduceat(again.astype(np.int64) << place, np.cumsum(n) - n))], ["prefix", "piece", "places"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.concat_batches([rest, batch]) if rest else batch
            groups = rows.column("prefix").to_numpy()
            cut = int(np.searchsorted(groups, groups[-1]))  # the last group may go on in the next batch
            if cut:
                yield repeats(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest:
            yield repeats(rest)

    return grow


def _hash_windows(window: int):
    """Each window of the pieces with two hashes of all its words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                piece, place, at, words = _windows(batch, window)
                known = _word_hashes(words)
                both = [_run_hashes(h, at, at + window, step).view(np.int64)
                        for h, step in ((known, _STEP), (known ^ (known >> np.uint64(31)), _OTHER))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(piece)) for c in ("prefix", "piece", "copies")]
                    + [pa.array(place), *map(pa.array, both)], ["prefix", "piece", "copies", "place", "one", "two"])

    return hashed


def repeated_windows(docs: DataFrame, window: int, prefix: int) -> DataFrame:
    """Where windows of ``window`` words repeat: ``doc_id, text_hash, start, places``.

    Bit i of ``places`` stands for the window that starts at word ``start + i``. Suffixes are
    grouped by ``prefix`` words at least; ``window - prefix`` must be under 63.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, ends in _texts(batch, "text"):
                text, *found = _sample(words, ends, window, prefix)
                yield pa.RecordBatch.from_arrays([rows.column(c).take(pa.array(text)) for c in _DOC]
                                                 + [pa.array(x.astype(np.int64)) for x in found],
                                                 [*_DOC, "start", "n", "prefix", "piece"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, ends in _texts(batch, "text"):
                wanted, begins = rows.column("pieces"), np.append(0, ends[:-1])
                fields = wanted.flatten()
                get = lambda name: pc.struct_field(fields, name)
                n = get("n").to_numpy()
                first = begins[pc.list_parent_indices(wanted).to_numpy()] + get("start").to_numpy()
                sizes = n + window - 1
                inside = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), words.take(pa.array(inside)))
                yield pa.RecordBatch.from_arrays(
                    [get("prefix"), get("piece"), get("copies"), get("n"), pc.binary_join(lists, " ")],
                    ["prefix", "piece", "copies", "n", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    suffixes = texts.mapInArrow(
        sample, f"doc_id {id_type}, text_hash long, start long, n long, prefix long, piece long")
    shared = persist_table(
        suffixes.groupBy("prefix").agg(F.count("*").alias("n"), (F.min("piece") < F.max("piece")).alias("branches"))
        .where("n > 1").select("prefix", "branches"), "shared-prefixes")
    met = persist_table(suffixes.join(shared, "prefix"), "shared-suffixes")
    pieces = met.where("branches").groupBy("prefix", "piece").agg(
        F.count("*").alias("copies"), F.min(F.struct(*_DOC, "start", "n")).alias("first"))
    wanted = pieces.groupBy("first.doc_id", "first.text_hash").agg(F.collect_list(
        F.struct("prefix", "piece", "copies", "first.start", "first.n")).alias("pieces"))
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_hash"] == wanted["text_hash"])
    # Rows that repeat an id and a text would each give the same pieces.
    once = texts.join(wanted, same).select(texts["text"], "pieces").mapInArrow(
        cut, "prefix long, piece long, copies long, n long, words string").dropDuplicates(["prefix", "piece"])
    branching = persist_table(once, "branching-suffixes")
    crowded = persist_table(branching.groupBy("prefix").count().where(F.col("count") > CROWDED).select("prefix"), "long-prefixes")
    found = (branching.join(crowded, "prefix", "left_anti").repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(_grow_trees(window), "prefix long, piece long, places long").where("places <> 0"))
    if not crowded.isEmpty():
        whole = persist_table(branching.join(crowded, "prefix", "left_semi").mapInArrow(
            _hash_windows(window), "prefix long, piece long, copies long, place long, one long, two long"), "whole-windows")
        again = whole.groupBy("one", "two").agg(F.sum("copies").alias("n")).where("n > 1").select("one", "two")
        found = found.unionByName(whole.join(again, ["one", "two"]).groupBy("prefix", "piece").agg(
            F.sum(F.expr("shiftleft(1L, int(place))")).alias("places")))
    in_trees = met.where("branches").join(found, ["prefix", "piece"]).select(*_DOC, "start", "places")
    copied = met.where("not branches").select(*_DOC, "start", F.expr("shiftleft(1L, int(n)) - 1").alias("places"))
    return copied.unionByName(in_trees)


def drop_repeated_passages(docs: DataFrame, window: int = 35, prefix: int = 8) -> DataFrame:
    """Each text without the words of passages that occur more than once in the table.

    Returns ``doc_id, n_words, n_removed, text`` for every row, ``text`` being the words left,
    joined by single blanks. A word goes if some ``window`` consecutive words around it also start
    anywhere else, in the same document or another; all occurrences go. Windows are judged on
    the texts as given. A null or blank text has no words and becomes empty; texts shorter than
    the window stay. Repeated rows repeat each other's passages unless they
    are shorter. An empty table gives an empty result.
    """
    send_small_batches(docs.sparkSession)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, ends in _texts(batch, "text"):
                spans, begins = rows.column("spans"), np.append(0, ends[:-1])
                fields = spans.flatten()
                start = begins[pc.list_parent_indices(spans).to_numpy()] + pc.struct_field(fields, "start").to_numpy()
                places = pc.struct_field(fields, "places").to_numpy()
                change = np.zeros(len(words) + 1, np.int64)
                for i in range(window - prefix + 1):
                    at = start[(places >> i) & 1 == 1] + i
                    change[:] += np.bincount(at, minlength=len(change)) - np.bincount(at + window, minlength=len(change))
                left = np.cumsum(change[:-1]) == 0
                kept = np.append(0, np.cumsum(left))[np.append(0, ends)]
                lists = pa.ListArray.from_arrays(kept.astype(np.int32), words.filter(pa.array(left)))
                n = np.diff(np.append(0, ends))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n), pa.array(n - np.diff(kept)), pc.binary_join(lists, " ")],
                    ["doc_id", "n_words", "n_removed", "text"])

    found = repeated_windows(docs, window, prefix).groupBy(*_DOC).agg(
        F.collect_set(F.struct("start", "places")).alias("spans"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["text_hash"] == found["text_hash"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(found, same, "left").select(texts["doc_id"], "text", "spans").mapInArrow(
        drop, f"doc_id {id_type}, n_words long, n_removed long, text string")
