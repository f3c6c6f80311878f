"""Random forest with a bootstrap sample for every tree, majority votes and out-of-bag error.

A row's place in a tree's sample is a Poisson(1) count drawn from a seeded hash of tree and row id.
Rows travel down every tree while it grows, also those outside its sample and those held
out, so each row's vote in each tree is noted on the way and no tree is sent to the rows. Nodes
with many rows are split by one distributed count per level of all trees; as soon
as a node's rows fit one task, that task grows the rest of its branch. Both ways judge the same
splits: between bins of each feature, which are cut once for all trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, factorial, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.session import content_key, fit_key, mark_complete, new_fit_path, persist_table, saved_fit
from textlens.sources.tables import spread

N_TREES = 500
# Bins of each feature; splits lie between them. Features with fewer values have one for each.
MAX_BINS = 256
# Most rows of a node whose branch is grown in one task; each takes about 60 bytes there.
LOCAL_ROWS = 2_000_000
# Branches with at most this many rows are grown together, as NumPy's calls for each node would take most of the time.
FEW_ROWS = 400_000
_MASK53 = (1 << 53) - 1
_NODE = ["tree", "node"]
_BRANCH = ["node", "feature", "end", "gain", "vote"]


@dataclass(frozen=True)
class Forest:
    """A grown forest: ``votes`` of all rows in all trees, and ``splits``, the trees themselves.

    ``votes`` has the row's id, ``actual`` and ``vote`` (numbers of ``labels``), ``fitted`` (not held
    out), ``tree`` from 0, and ``weight``, the row's count in that tree's sample. ``splits`` has
    ``tree, node, feature, threshold, gain`` and ``vote``; a node's name is the way to it, 0 for
    at most the threshold and 1 for above. Leaves have no feature, inner nodes no vote.
    """

    labels: list[str]
    features: list[str]
    id_col: str
    votes: DataFrame
    splits: DataFrame


def poisson_weight(seed: int, tree: Column, id_col: str, max_k: int = 12) -> Column:
    """A Poisson(1) count drawn by inverse CDF from a seeded hash of (seed, tree, id)."""
    h = F.xxhash64(F.lit(seed), tree, F.col(id_col)).bitwiseAND(F.lit(_MASK53))
    u = h.cast("double") / F.lit(float(1 << 53))
    below = np.cumsum([exp(-1) / factorial(k) for k in range(max_k)])
    return sum(((u >= float(p)).cast("int") for p in below[1:]), (u >= float(below[0])).cast("int"))


def _cut_bins(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """The upper ends of each feature's bins, from quantiles of the rows that are fitted."""
    at = F.array(*[F.lit(i / MAX_BINS) for i in range(1, MAX_BINS)])
    found = rows.where("fitted").agg(*[F.percentile_approx(f, at, 100 * MAX_BINS).alias(f"q{i}") for i, f in enumerate(features)]).first()
    return [np.unique(np.array(q or [0.0], dtype=float)) for q in found]


def _into_bins(rows: DataFrame, features: Sequence[str], ends: list[np.ndarray], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep``, and each feature's bin as one byte: eight features to a column ``bins_0, bins_1 ...``."""
    features, keep = list(features), list(keep)
    packed = _packed(len(features))

    def fn(batches):
        for pdf in batches:
            bins = np.zeros((len(pdf), 8 * len(packed)), np.uint8)
            for i, f in enumerate(features):
                bins[:, i] = np.searchsorted(ends[i], pdf[f].to_numpy(float))
            yield pdf[keep].assign(**dict(zip(packed, bins.view("<i8").T)))

    schema = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep] + [f"{c} long" for c in packed]
    return rows.mapInPandas(fn, ", ".join(schema))


def _packed(n_features: int) -> list[str]:
    return [f"bins_{i}" for i in range(-(-n_features // 8))]


def _bins(n_features: int) -> Column:
    """An array of each feature's bin."""
    return F.array(*[F.shiftrightunsigned(f"bins_{i // 8}", 8 * (i % 8)).bitwiseAND(F.lit(255)).cast("int") for i in range(n_features)])


def _mix(seeds: np.ndarray, add: int) -> np.ndarray:
    """New random numbers from those of ``seeds`` (unsigned, 64 bits); each ``add`` gives others."""
    x = seeds + np.uint64(add * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _feature_order(seeds: np.ndarray, n_features: int) -> np.ndarray:
    """The order in which each node tries the features, from its own seed."""
    return np.column_stack([_mix(seeds, 3 + f) for f in range(n_features)]).argsort(axis=1)


def _best_ends(node, bins, y, w, counts):
    """The best split of each node by one feature: ``node, end, gain``, for nodes with two bins or more.

    Rows are sorted as single numbers made of node, bin, label and weight.
    """
    n_cls = counts.shape[1]
    bits = n_cls.bit_length()
    rows = ((node << 8 | bins) << bits | y) << 4 | w  # a weight is below 16
    rows.sort()
    place, label, weight = rows >> (4 + bits), ((rows >> 4) & ((1 << bits) - 1)).astype(np.int32), (rows & 15).astype(np.int32)
    last = np.flatnonzero(np.append(place[1:] != place[:-1], True))
    up_to = np.stack([np.cumsum(weight * (label == c), dtype=np.int32)[last] for c in range(n_cls)])
    place = place[last]
    node = place >> 8
    # The last bin of a node has nothing to its right. What lies before a node is taken off.
    final = np.append(node[1:] != node[:-1], True)
    sizes = np.diff(np.flatnonzero(final), prepend=-1)
    before = np.concatenate([np.zeros((n_cls, 1), up_to.dtype), up_to[:, final][:, :-1]], axis=1)
    inner = ~final
    node, place = node[inner], place[inner]
    if not len(node):
        return node, place, np.zeros(0)
    left = (up_to - np.repeat(before, sizes, axis=1))[:, inner].astype(float)
    whole = counts.T[:, node]
    right = whole - left
    gain = (left ** 2).sum(0) / left.sum(0) + (right ** 2).sum(0) / right.sum(0) - (whole ** 2).sum(0) / whole.sum(0)
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    best = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, first), np.diff(first, append=len(node))))
    best = best[np.append(True, node[best][1:] != node[best][:-1])]
    return node[best], place[best] & 255, gain[best]


def _grow_together(x, y, w, votes, branches, n_cls: int, tries: int) -> list[pa.Table]:
    """Grow many branches at once, level by level; fills in ``votes`` and gives the nodes."""
    n_features, n = x.shape
    flat, nodes = x.reshape(-1), []
    rows = np.concatenate([b[0] for b in branches])
    at = np.repeat(np.arange(len(branches)), [len(b[0]) for b in branches])
    names, vote = pa.array([b[1] for b in branches], pa.string()), np.array([b[2] for b in branches])
    seeds = np.concatenate([b[3] for b in branches])
    while len(names):
        inside = np.flatnonzero(w[rows])
        bag, node = rows[inside], at[inside]
        counts = np.bincount(node * n_cls + y[bag], weights=w[bag], minlength=len(names) * n_cls).reshape(-1, n_cls)
        total = counts.sum(axis=1)
        vote = np.where(total > 0, counts.argmax(axis=1), vote)
        feature, end, tried = np.zeros((3, len(names)), np.int64)
        gain = np.full(len(names), -np.inf)
        mixed = total > counts.max(axis=1)
        order = np.zeros((len(names), n_features), np.int64)
        order[mixed] = _feature_order(seeds[mixed], n_features)
        for i in range(n_features):
            still = np.flatnonzero((mixed & (tried < tries))[node])
            if len(still) < len(bag):
                bag, node = bag[still], node[still]
            if not len(bag):
                break
            found, ends, gains = _best_ends(node, flat[order[node, i] * n + bag], y[bag], w[bag], counts)
            tried[found] += 1
            better = gains > gain[found]
            found = found[better]
            feature[found], end[found], gain[found] = order[found, i], ends[better], gains[better]
        leaf = tried == 0
        nodes.append(pa.table([names, pa.array(feature, pa.int32(), mask=leaf), pa.array(end, pa.int32(), mask=leaf),
                               pa.array(gain, mask=leaf), pa.array(vote, pa.int32(), mask=~leaf)], _BRANCH))
        done, open_ = np.flatnonzero(leaf[at]), np.flatnonzero(~leaf[at])
        votes[rows[done]] = vote[at[done]]
        rows, at = rows[open_], at[open_]
        # The two sides of a split stand next to each other in the level below.
        above = np.repeat(np.flatnonzero(~leaf), 2)
        side = flat[feature[at] * n + rows] > end[at]
        at = 2 * (np.cumsum(~leaf) - 1)[at] + side
        names = pc.binary_join_element_wise(names.take(pa.array(above)), pa.array(["0", "1"] * (len(above) // 2), pa.string()), "")
        vote = vote[above]
        seeds = np.column_stack([_mix(seeds[~leaf], 1), _mix(seeds[~leaf], 2)]).reshape(-1)
    return nodes


def _branch_grower(n_bins: int, n_cls: int, n_features: int, tries: int, seed: int, id_col: str):
    """Grows the branch below one node from all rows that reached it (NumPy only)."""
    few = FEW_ROWS

    def grow(key, table):
        tree, top = key[0].as_py(), key[1].as_py() if len(key) > 1 else ""
        packed = np.column_stack([table.column(c).to_numpy() for c in _packed(n_features)])
        x = np.ascontiguousarray(packed.view(np.uint8)[:, :n_features].T)
        y, w = table.column("actual").to_numpy().astype(np.int64), table.column("weight").to_numpy().astype(np.int64)
        votes, nodes, small, together = np.zeros(len(y), np.int32), [], [], []
        todo = [(np.arange(len(y)), top, 0, np.random.default_rng([seed, tree, *top.encode()]).integers(2**63, size=1, dtype=np.uint64))]
        while todo:
            rows, node, vote, own_seed = todo.pop()
            if len(rows) <= few:
                small.append((rows, node, vote, own_seed))
                if sum(len(b[0]) for b in small) >= few:  # bounds the memory
                    together += _grow_together(x, y, w, votes, small, n_cls, tries)
                    small = []
                continue
            bag = rows[w[rows] > 0]
            of_bag, weights = y[bag], w[bag]
            counts = np.bincount(of_bag, weights=weights, minlength=n_cls)
            best, tried = None, 0
            for f in _feature_order(own_seed, n_features)[0] if (counts > 0).sum() > 1 else ():
                by_bin = np.bincount(x[f][bag] * np.int64(n_cls) + of_bag, weights=weights, minlength=n_bins * n_cls).reshape(-1, n_cls)
                used = np.flatnonzero(by_bin.any(1))
                if len(used) < 2:
                    continue
                left = by_bin[used].cumsum(0)[:-1]
                right = counts - left
                gain = (left ** 2).sum(1) / left.sum(1) + (right ** 2).sum(1) / right.sum(1) - (counts ** 2).sum() / counts.sum()
                i = int(np.argmax(gain))
                if best is None or gain[i] > best[0]:
                    best = gain[i], int(f), int(used[i])
                tried += 1
                if tried == tries:
                    break
            vote = int(np.argmax(counts)) if counts.any() else vote
            if best is None:
                votes[rows] = vote
                nodes.append((node, None, None, None, vote))
            else:
                gain, f, end = best
                nodes.append((node, f, end, gain, None))
                low = x[f][rows] <= end
                todo += [(rows[low], node + "0", vote, _mix(own_seed, 1)), (rows[~low], node + "1", vote, _mix(own_seed, 2))]
        types = [pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.int32()]
        branch = [pa.table([pa.array(values, kind) for values, kind in zip(zip(*nodes), types)], _BRANCH)] if nodes else []
        if small:
            together += _grow_together(x, y, w, votes, small, n_cls, tries)
        found = table.select([id_col, "actual", "fitted", "weight"]).append_column("vote", pa.array(votes))
        both = pa.concat_tables([found, *branch, *together], promote_options="default")
        return both.append_column("tree", pa.array(np.full(len(both), tree, np.int32)))

    return grow


def _split_large(rows: DataFrame, large: DataFrame, n_cls: int, n_features: int, tries: int, seed: int) -> DataFrame:
    """The split of each large node, or its vote: ``tree, node, feature, end, gain, vote``."""
    counts = [f"c{i}" for i in range(n_cls)]
    bins = F.posexplode(_bins(n_features)).alias("feature", "end")
    by_bin = rows.where("weight > 0").select(*_NODE, "actual", "weight", bins).groupBy(*_NODE, "feature", "end").agg(
        *[F.sum(F.when(F.col("actual") == i, F.col("weight")).otherwise(0)).alias(c) for i, c in enumerate(counts)])
    feature = Window.partitionBy(*_NODE, "feature")
    up_to = by_bin.select(*_NODE, "feature", "end", *[F.sum(c).over(feature.orderBy("end")).alias(f"l{c}") for c in counts],
                          *[F.sum(c).over(feature).alias(c) for c in counts])
    purity = lambda parts: sum(p * p for p in parts) / sum(parts)
    left, whole = [F.col(f"l{c}") for c in counts], [F.col(c) for c in counts]
    right = [w - part for w, part in zip(whole, left)]
    most = F.array_position(F.array(*whole), F.greatest(*whole, F.lit(0))).cast("int") - 1
    votes = up_to.groupBy(*_NODE).agg(F.first(most).alias("vote"))
    order = Window.partitionBy(*_NODE).orderBy(F.xxhash64(F.lit(seed), *_NODE, "feature"))
    best = (up_to.where((sum(right) > 0) & (sum((w > 0).cast("int") for w in whole) > 1))
            .select(*_NODE, "feature", F.struct((purity(left) + purity(right) - purity(whole)).alias("gain"), (-F.col("end")).alias("end")).alias("s"))
            .groupBy(*_NODE, "feature").agg(F.max("s").alias("s"))
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= tries)
            .groupBy(*_NODE).agg(F.max(F.struct("s.gain", "s.end", "feature")).alias("s")))
    return (large.join(votes, _NODE, "left").join(best, _NODE, "left")
            .select(*_NODE, "s.feature", (-F.col("s.end")).alias("end"), "s.gain",
                    F.when(F.col("s").isNull(), F.coalesce("vote", F.lit(0))).alias("vote")))


def grow_forest(rows: DataFrame, features: Sequence[str], label_col: str, id_col: str, path: str,
                n_trees: int = N_TREES, seed: int = 123) -> Forest:
    """Grow ``n_trees`` full trees and save them, with the votes of all rows, in ``path``.

    ``rows`` has a boolean ``fitted``; the other rows are held out and only judged. Each node takes the
    best split of as many random features as the root of their number, of those that
    can be split. Trees grow until a node's sample has one label or equal features.
    """
    spark, features, n_features = rows.sparkSession, list(features), len(features)
    labels = sorted(r[0] for r in rows.select(label_col).distinct().collect())
    number = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    rows = rows.withColumn("actual", number[F.col(label_col)])
    ends = _cut_bins(rows, features)
    keep = [id_col, "actual", "fitted"]
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")
    # Spread first, since few files can hold many rows and each row goes to all trees.
    open_rows = _into_bins(spread(rows), features, ends, keep).select("*", trees).withColumns({
        "node": F.lit(""), "weight": F.when(F.col("fitted"), poisson_weight(seed, F.col("tree"), id_col)).otherwise(0)})
    n_cls, tries = len(labels), max(1, isqrt(n_features))
    columns = [id_col, "actual", "fitted", "weight", *_NODE, "feature", "end", "gain", "vote"]
    done = []
    while rows.count() > LOCAL_ROWS:
        large = persist_table(open_rows.groupBy(*_NODE).count().where(F.col("count") > LOCAL_ROWS).select(*_NODE), "large-nodes")
        if large.isEmpty():
            break
        open_rows = persist_table(open_rows, "open-rows")
        inside = open_rows.join(large, _NODE)
        splits = persist_table(_split_large(inside, large, n_cls, n_features, tries, seed), "large-splits")
        moved = inside.join(splits, _NODE)
        side = F.when(F.get(_bins(n_features), F.col("feature")) <= F.col("end"), "0").otherwise("1")
        leaf = moved.where("vote is not null").withColumns({c: F.lit(None) for c in ("node", "feature", "end", "gain")})
        done += [leaf, splits.withColumns({c: F.lit(None) for c in keep + ["weight"]})]
        open_rows = open_rows.join(large, _NODE, "left_anti").unionByName(
            moved.where("vote is null").withColumn("node", F.concat("node", side)).select(*open_rows.columns))
    id_type = rows.schema[id_col].dataType.simpleString()
    # Whole trees are told apart by a single number, by which Spark sorts many rows much faster.
    branches = open_rows.groupBy(*_NODE) if done else open_rows.drop("node").groupBy("tree")
    grown = branches.applyInArrow(
        _branch_grower(max(map(len, ends)) + 1, n_cls, n_features, tries, seed, id_col),
        f"{id_col} {id_type}, actual int, fitted boolean, weight int, vote int, node string, feature int, end int, gain double, tree int")
    found = grown.select(*columns)
    for part in done:
        found = found.unionByName(part.select(*[F.col(c).cast(found.schema[c].dataType).alias(c) for c in columns]))
    found.write.parquet(f"{path}/rows")
    last = [float("inf")]
    limits = F.array(*[F.array(*[F.lit(float(v)) for v in [*e, *last]]) for e in ends])
    spark.read.parquet(f"{path}/rows").where("node is not null").select(
        *_NODE, "feature", F.get(F.get(limits, F.col("feature")), F.col("end")).alias("threshold"), "gain", "vote").write.parquet(f"{path}/trees")
    return load_forest(spark, path, labels, features, id_col)


def load_forest(spark: SparkSession, path: str, labels: Sequence[str], features: Sequence[str], id_col: str) -> Forest:
    """The forest that ``grow_forest`` saved in ``path``."""
    votes = spark.read.parquet(f"{path}/rows").where("node is null").select(id_col, "actual", "fitted", "tree", "weight", "vote")
    return Forest(list(labels), list(features), id_col, votes, spark.read.parquet(f"{path}/trees"))


def grow_or_load_forest(rows: DataFrame, features: Sequence[str], label_col: str, id_col: str, root: str,
                        n_trees: int = N_TREES, seed: int = 123) -> Forest:
    """A forest for exactly these rows and settings: loaded if one was already saved under ``root``,
    otherwise grown, saved and marked complete. So reports on one model share a single fit."""
    spark, features = rows.sparkSession, list(features)
    key = fit_key(dict(method="forest", features=features, label=label_col, id=id_col, n_trees=n_trees, seed=seed,
                       bins=MAX_BINS, rows=content_key(rows, [id_col, label_col, "fitted", *features])))
    meta = saved_fit(spark, root, key)
    if meta is not None:
        return load_forest(spark, meta["path"], meta["labels"], features, id_col)
    path = new_fit_path(root, key)
    forest = grow_forest(rows, features, label_col, id_col, path, n_trees, seed)
    mark_complete(spark, path, {"labels": forest.labels})
    return forest


def _name(labels: Sequence[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, labels)), number)


def majority(forest: Forest, votes: DataFrame) -> DataFrame:
    """The label with most votes for each row (a tie goes to the first label), its ``votes`` and all ``trees``."""
    counts = [F.count_if(F.col("vote") == i).alias(f"v{i}") for i in range(len(forest.labels))]
    keys = [c for c in (forest.id_col, "actual") if c in votes.columns]
    found = votes.groupBy(*keys).agg(F.count("*").alias("trees"), *counts)
    each = F.array(*[F.col(f"v{i}") for i in range(len(forest.labels))])
    named = {"actual": _name(forest.labels, F.col("actual"))} if "actual" in keys else {}
    return found.withColumns({"votes": F.array_max(each), **named}).select(
        *keys, _name(forest.labels, F.array_position(each, F.col("votes")).cast("int") - 1).alias("predicted"),
        F.col("votes").cast("int"), F.col("trees").cast("int"))


def held_out_predictions(forest: Forest) -> DataFrame:
    """Majority vote of all trees for every row that was held out."""
    return majority(forest, forest.votes.where("not fitted"))


def oob_predictions(forest: Forest) -> DataFrame:
    """Majority vote for every fitted row, by the trees whose sample lacks it. Rows in every sample are absent."""
    return majority(forest, forest.votes.where("fitted and weight = 0"))


def predict(forest: Forest, rows: DataFrame) -> DataFrame:
    """Majority vote for rows that were not there when the forest grew: ``id, predicted, votes, trees``.

    All rows go one step down all trees at a time, by joins, so trees may have any size.
    """
    trees = forest.splits.select("tree").distinct()
    values = F.array(*[F.col(f).cast("double") for f in forest.features]).alias("x")
    at = rows.select(forest.id_col, values, F.explode(F.array(*[F.lit(r[0]) for r in trees.collect()])).alias("tree"), F.lit("").alias("node"))
    votes = None
    while True:
        step = persist_table(at.join(forest.splits.select(*_NODE, "feature", "threshold", "vote"), _NODE), "forest-steps")
        found = step.where("vote is not null").select(forest.id_col, "vote")
        votes = found if votes is None else votes.unionByName(found)
        left = step.where("vote is null")
        if left.isEmpty():
            return majority(forest, votes)
        side = F.when(F.get("x", F.col("feature")) <= F.col("threshold"), "0").otherwise("1")
        at = left.select(forest.id_col, "x", "tree", F.concat("node", side).alias("node"))


def oob_curve(forest: Forest, n_trees: int = N_TREES) -> DataFrame:
    """Out-of-bag error as trees are added: ``n_trees, actual, voted, errors`` for each number of trees and class.

    After t trees, a row with at least one out-of-bag vote is predicted by majority (ties to the first
    label). Each task adds up its rows and sends one row per number of trees and class.
    """
    labels, n_cls = forest.labels, len(forest.labels)

    def fn(batches):
        voted, wrong = np.zeros((2, n_trees, n_cls), dtype=np.int64)
        for pdf in batches:
            for at in range(0, len(pdf), 1000):  # bounds the running counts held at once
                part = pdf.iloc[at:at + 1000]
                given = np.zeros((len(part), n_trees, n_cls), dtype=np.int32)
                row = np.repeat(np.arange(len(part)), part["trees"].map(len))
                given[row, np.concatenate(part["trees"].to_list()), np.concatenate(part["votes"].to_list())] = 1
                given = given.cumsum(1)
                any_vote, y = given.any(2), part["actual"].to_numpy()
                missed = any_vote & (given.argmax(2) != y[:, None])
                for c in range(n_cls):
                    voted[:, c] += any_vote[y == c].sum(0)
                    wrong[:, c] += missed[y == c].sum(0)
        yield pd.DataFrame({"n_trees": np.repeat(np.arange(1, n_trees + 1, dtype=np.int32), n_cls),
                            "actual": labels * n_trees, "voted": voted.ravel(), "errors": wrong.ravel()})

    rows = (forest.votes.where("fitted and weight = 0").groupBy(forest.id_col, "actual")
            .agg(F.collect_list(F.struct("tree", "vote")).alias("v")).select("actual", F.col("v.tree").alias("trees"), F.col("v.vote").alias("votes")))
    return rows.mapInPandas(fn, "n_trees int, actual string, voted bigint, errors bigint").groupBy("n_trees", "actual").agg(
        F.sum("voted").alias("voted"), F.sum("errors").alias("errors"))


def importances(forest: Forest) -> list[tuple[str, float]]:
    """Total Gini decrease per feature over all trees, scaled to sum 1."""
    gains = {r["feature"]: r["gain"] for r in forest.splits.where("feature is not null").groupBy("feature").agg(F.sum("gain").alias("gain")).collect()}
    total = sum(gains.values()) or 1.0
    return [(f, gains.get(i, 0.0) / total) for i, f in enumerate(forest.features)]
