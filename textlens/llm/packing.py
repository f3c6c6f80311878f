"""Token files: documents as bit-packed token ids that NumPy unpacks and reads at any place.

A token file set is a folder of Parquet files, so Spark writes it as a whole or not at
all, on any storage. One row is one block of whole documents:

* ``shard``, ``block``: shards follow each other in document order, blocks within a shard;
* ``start``: ids before the block in its shard;
* ``doc_ids``, ``ends``: the block's documents and where each ends in the block;
* ``width``: bits per id, the fewest that hold the whole vocabulary;
* ``packed``: the ids, 64 at a time in ``width`` little-endian 64-bit words. Ids
  ``64 * g`` to ``64 * g + 63`` start at byte ``8 * width * g``, so any span can be read alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.words import send_small_batches, slices

BLOCK_IDS = 1 << 18

# Letters and signs that a word tokenizer encodes apart and leaves as they are: lower-case
# letters up to U+00FF; no digits, no apostrophe (it starts endings), no "<" (special tokens).
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SIGNS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"

_BLOCKS = "block long, start long, doc_ids array<long>, ends array<long>, width int, packed binary"
_SPANS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def bit_width(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids of at most ``width`` bits (1 to 32)."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.ravel()[:len(ids)] = ids
    out = np.zeros((len(groups), width), np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        out[:, word] |= groups[:, i] << np.uint64(bit)
        if bit + width > 64:
            out[:, word + 1] |= groups[:, i] >> np.uint64(64 - bit)
    return out.astype("<u8").tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of a packed block, reading only their groups."""
    first = start // 64
    n = -(-end // 64) - first
    words = np.frombuffer(packed, "<u8", max(n, 0) * width, 8 * width * first).reshape(-1, width)
    groups = np.empty((len(words), 64), np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        groups[:, i] = words[:, word] >> np.uint64(bit)
        if bit + width > 64:
            groups[:, i] |= words[:, word + 1] << np.uint64(64 - bit)
    groups &= np.uint64((1 << width) - 1)
    return groups.ravel()[start - 64 * first:end - 64 * first].astype("<u4")


class WordEncoder:
    """Encodes batches of texts; each distinct letter run of a batch is encoded once.

    For lower-case word tokenizers that drop white space, encode letters, digits and other
    signs apart, and mark the last token of each with ``</w>``: there a text's ids are its
    words' ids in order. ``tokenizer`` is the JSON of such a tokenizer.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; each thread keeps memory
        self.whole = Tokenizer.from_str(tokenizer)
        self.split = Tokenizer.from_str(tokenizer)
        self.split.normalizer = normalizers.Sequence([])
        self.split.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _pieces(self, runs: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of an empty piece, of ``runs`` and of ``others``; where each piece ends."""
        found = self.split.encode_batch_fast([" ".join(runs[i:i + 200]) for i in range(0, len(runs), 200)],
                                             add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *[np.array(x.ids, "<u4") for x in found]])
        ends = np.flatnonzero(self.last[ids]) + 1
        rest = [np.array(self.whole.encode(w, add_special_tokens=False).ids, "<u4") for w in others]
        return (np.concatenate([ids, *rest]),
                np.concatenate([[0], ends, len(ids) + np.cumsum([len(r) for r in rest], dtype=np.int64)]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (no nulls), one after the other, and where each text ends."""
        # special tokens are lower case: a text that may hold one keeps its capitals
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(lower)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        letters, signs = pc.ascii_rtrim(distinct, SIGNS), pc.utf8_ltrim(distinct, LETTERS)
        plain = pc.equal(pc.binary_join_element_wise(letters, signs, ""), distinct).to_numpy(zero_copy_only=False)
        plain &= pc.equal(pc.utf8_ltrim(letters, LETTERS), "").to_numpy(zero_copy_only=False)
        used = pa.concat_arrays([letters.filter(pa.array(plain)), signs.filter(pa.array(plain))]).dictionary_encode()
        runs = used.dictionary.to_pylist()
        place = np.cumsum([r != "" for r in runs], dtype=np.int64)  # piece 0 is the empty one
        place[[i for i, r in enumerate(runs) if r == ""]] = 0
        pieces = np.zeros((len(distinct), 2), np.int64)
        pieces[plain] = place[used.indices.to_numpy()].reshape(2, -1).T
        runs = [r for r in runs if r]
        pieces[~plain, 0] = 1 + len(runs) + np.arange((~plain).sum())
        ids, ends = self._pieces(runs, distinct.filter(pa.array(~plain)).to_pylist())

        order = pieces[coded.indices.to_numpy()].ravel()
        lengths = np.diff(ends, prepend=0)[order]
        done = np.cumsum(lengths)
        from_ids = np.repeat(ends[order] - done, lengths) + np.arange(done[-1] if len(done) else 0)
        text_ends = 2 * (words.offsets.to_numpy()[1:].astype(np.int64) - words.offsets[0].as_py())
        return ids[from_ids], np.append(0, done)[text_ends]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``doc_id, text`` in ascending ``doc_id`` order and write token files to ``path``.

    ``tokenizer`` is the JSON text of a word tokenizer (see ``WordEncoder``). ``end_id`` is
    appended to every document; a null or empty text holds only that. Documents with the
    same ``doc_id`` stay separate, ordered by text.
    """
    from tokenizers import Tokenizer

    width = bit_width(max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        block, start, size, docs, ends, parts = 0, 0, 0, [], [], []

        def row() -> pa.RecordBatch:
            packed = pack(np.concatenate(parts), width)
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([start]), pa.array([docs], pa.list_(pa.int64())), pa.array([ends]),
                 pa.array([width], pa.int32()), pa.array([packed])],
                ["block", "start", "doc_ids", "ends", "width", "packed"])

        for batch in batches:
            parts_of_batch = (encoder.encode(part) for part in slices(batch["text"].fill_null("")))
            texts = (ids for encoded, text_ends in parts_of_batch for ids in np.split(encoded, text_ends[:-1]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts):
                ids = np.append(ids, np.uint32(end_id))
                size += len(ids)
                docs.append(doc_id)
                ends.append(size)
                parts.append(ids)
                if size >= BLOCK_IDS:
                    yield row()
                    pa.default_memory_pool().release_unused()
                    block, start, size, docs, ends, parts = block + 1, start + size, 0, [], [], []
        if docs:
            yield row()

    send_small_batches(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(blocks, _BLOCKS).withColumn("shard", F.spark_partition_id())
     .write.option("compression", "zstd").parquet(path))


def read_token_spans(files: DataFrame) -> DataFrame:
    """Read token files back: per document ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end
    id, and ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers.
    """
    sizes = files.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            for b in batch.to_pylist():
                ends = np.array(b["ends"])
                starts = np.append(0, ends[:-1])
                ids = unpack(b["packed"], b["width"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(b["start"] + starts), pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[x:y]) for x, y in zip(starts, ends)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    send_small_batches(files.sparkSession)
    placed = files.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("ahead"))
    return placed.select("start", "doc_ids", "ends", "width", "packed").mapInArrow(spans, _SPANS)
