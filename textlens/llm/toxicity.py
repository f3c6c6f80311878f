"""Toxicity by nearest labelled examples: exact TF-IDF cosine over an inverted index.

Terms are words and their beginnings, so that inflected forms count too. Only terms that
mark toxic examples enter the vectors; texts without such terms share one score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.words import slices, split_words
from textlens.session import persist_table

# Examples in a block; one look at a block costs about as much as some hundred cosines in it.
BLOCK = 512
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _terms(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The terms of a batch of texts (no nulls), level by level: words, then beginnings.

    Each level gives its terms (null: none), and for every word of the batch the place of
    its term and the text that it belongs to. Beginnings are a longer word's first three
    to six letters and end in a dash.
    """
    words, ends = split_words(pc.utf8_lower(texts))
    owners = np.repeat(np.arange(len(texts)), np.diff(np.append(0, ends)))
    coded = pc.utf8_trim(words, PUNCTUATION).dictionary_encode()
    different, places = coded.dictionary, coded.indices.to_numpy()
    yield different, places, owners
    for k in range(3, 7):
        start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(different, 0, k), "-", "")
        starts = pc.if_else(pc.greater(pc.utf8_length(different), k), start, None).dictionary_encode()
        yield starts.dictionary, starts.indices.fill_null(-1).to_numpy()[places], owners


def _known_terms(texts: pa.Array, known: list[str]) -> list[dict[int, int]]:
    """How often each text has each of the ``known`` terms, by the term's number."""
    return [counts for part in slices(texts) for counts in _count_known(part, known)]


def _count_known(texts: pa.Array, known: list[str]) -> list[dict[int, int]]:
    found = [np.zeros(0, np.int64)]
    for terms, places, owners in _terms(texts):
        numbers = np.append(pc.index_in(terms, pa.array(known, pa.string())).fill_null(-1).to_numpy(), -1)[places]
        found.append((owners * len(known) + numbers)[numbers >= 0])
    counts: list[dict[int, int]] = [{} for _ in range(len(texts))]
    for pair, n in zip(*(x.tolist() for x in np.unique(np.concatenate(found), return_counts=True))):
        counts[pair // len(known)][pair % len(known)] = n
    return counts


def choose_terms(examples: DataFrame, most: int) -> list[str]:
    """The terms that mark toxic examples best: at least four times as frequent there.

    A term needs three toxic examples, so that chance finds don't count.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy() == 1
            for terms, places, owners in _terms(pa.array(batch["text"].fillna(""), pa.string())):
                pairs = np.unique((owners * len(terms) + places)[places >= 0])
                term, is_toxic = pairs % max(len(terms), 1), toxic[pairs // max(len(terms), 1)]
                n = np.bincount(term, minlength=len(terms))
                n_toxic = np.bincount(term[is_toxic], minlength=len(terms))
                yield pd.DataFrame({"term": terms.to_pylist(), "toxic": n_toxic, "clean": n - n_toxic})

    counts = (examples.select("text", "toxic").mapInPandas(count, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = examples.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    odds = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1) * (total["clean"] + 1) / (F.col("clean") + 0.5))
    best = counts.where((F.col("toxic") >= 3) & (odds >= float(np.log(4)))).orderBy(
        (odds * F.col("toxic")).desc(), "term").limit(most)
    return [r["term"] for r in best.select("term").collect()]


def document_frequencies(docs: DataFrame, terms: list[str]) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for found in _known_terms(pa.array(batch["text"].fillna(""), pa.string()), terms):
                seen[list(found)] += 1
                n += 1
        yield pd.DataFrame({"term": np.arange(-1, len(terms)), "n": np.append(n, seen)})

    counts = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(len(terms) + 1, np.int64)
    for row in counts.collect():
        found[row["term"]] = row["n"]
    return found[:-1], int(found[-1])


class Index:
    """Postings of unit vectors by term, in blocks of examples with each block's highest weight."""

    def __init__(self, vectors: list[dict[int, float]], labels: list[int], ids: list[int], terms: int):
        self.labels, self.ids = np.array(labels, float), np.array(ids, dtype=object)
        self.blocks = -(-len(vectors) // BLOCK)
        self.highest = np.zeros((terms, self.blocks), np.float32)
        postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                places, weights = postings.setdefault((term, i // BLOCK), ([], []))
                places.append(i % BLOCK)
                weights.append(weight)
                self.highest[term, i // BLOCK] = max(self.highest[term, i // BLOCK], np.nextafter(np.float32(weight), np.float32(2)))
        self.postings = {at: (np.array(places), np.array(weights)) for at, (places, weights) in postings.items()}

    def nearest(self, vector: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The exact ``k`` nearest examples with a common term, and their cosines."""
        terms = list(vector)
        bounds = np.array([vector[t] for t in terms]) @ self.highest[terms]
        best = (np.zeros(0, np.int64), np.zeros(0))
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best[0]) == k and bounds[block] < best[1][-1]:
                break
            cosines = np.zeros(BLOCK)
            for term in terms:
                if posting := self.postings.get((term, int(block))):
                    cosines[posting[0]] += vector[term] * posting[1]
            places = np.flatnonzero(cosines)
            both = np.append(best[0], block * BLOCK + places), np.append(best[1], cosines[places])
            order = np.lexsort((both[0], -both[1]))[:k]
            best = both[0][order], both[1][order]
        return best


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising line from raw scores to the share of toxic examples around them.

    Neighbouring scores are pooled until their shares rise (isotonic regression). Each pool gives one
    point, at its mean score; half an example of either label is added, so no share is 0 or 1.
    """
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []  # sum of labels, examples, sum of scores
    for score, label in zip(scores[order].tolist(), labels[order].tolist()):
        pools.append([label, 1.0, score])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    toxic, n, total = np.array(pools or [[0.0, 1.0, 0.0]]).T
    return total / n, (toxic + 0.5) / (n + 1)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, examples: int = 20_000,
                   terms: int = 2_000, neighbours: int = 15) -> DataFrame:
    """Per document ``doc_id, score, evidence``: how likely it is toxic, and its nearest examples.

    ``labels`` has ``doc_id, toxic`` (0, 1 or null); only rows where ``learn_from`` holds are
    learned from, and about ``examples`` of them, drawn by a hash, bound the index. Document
    frequencies count all documents. The vote is the share of toxic neighbours weighted by
    cosine; a little weight goes to the share among examples without any marking term,
    which is also the vote of documents without one (null and empty texts too). The score is the
    share of toxic examples among those with such a vote, each judged without itself.
    """
    usable = labels.where(F.col("toxic").isNotNull() & learn_from).select(
        F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, examples / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    learned = persist_table(docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("id"))
                            .select("id", "text", "toxic"), "toxicity-examples")
    chosen = choose_terms(learned, terms)
    seen, n = document_frequencies(docs, chosen)
    rarity = np.log((n + 1) / (seen + 1)) + 1

    def vector(found: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + np.log(c)) * rarity[t] for t, c in found.items()}
        norm = np.sqrt(sum(w * w for w in weights.values()))
        return {t: float(w / norm) for t, w in weights.items()}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [vector(c) for c in _known_terms(pa.array(batch["text"].fillna(""), pa.string()), chosen)]
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"], "terms": [list(v) for v in found],
                                "weights": [list(v.values()) for v in found]})

    rows = learned.mapInPandas(vectors, "id long, toxic int, terms array<int>, weights array<double>").orderBy("id").collect()
    marked, plain = [r for r in rows if r["terms"]], [r["toxic"] for r in rows if not r["terms"]]
    unmarked = (sum(plain) + 0.1) / (len(plain) + 1)
    index = Index([dict(zip(r["terms"], r["weights"])) for r in marked], [r["toxic"] for r in marked],
                  [r["id"] for r in marked], len(chosen))

    def vote(vector: dict[int, float], but: int | None = None) -> tuple[float, list[int]]:
        near, cosines = index.nearest(vector, neighbours + (but is not None)) if vector else (np.zeros(0, int), np.zeros(0))
        others = index.ids[near] != but if but is not None else np.full(len(near), True)
        near, cosines = near[others][:neighbours], cosines[others][:neighbours]
        return float((cosines @ index.labels[near] + 0.2 * unmarked) / (cosines.sum() + 0.2)), index.ids[near].tolist()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [vote(vector(c), i)[0] for c, i in
                     zip(_known_terms(pa.array(batch["text"].fillna(""), pa.string()), chosen), batch["id"])]
            yield pd.DataFrame({"vote": found, "toxic": batch["toxic"]})

    judged = learned.mapInPandas(judge, "vote double, toxic int").toPandas()  # a row for each example
    votes, shares = calibration(judged["vote"].to_numpy(float), judged["toxic"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vote(vector(c)) for c in _known_terms(batch["text"].fill_null(""), chosen)]
            scores = np.interp([v for v, _ in found], votes, shares)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")
