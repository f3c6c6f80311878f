"""Forest and split on planted data: the label depends on f0 alone."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlens.operators.evaluation import accuracy, confusion_matrix
from textlens.operators import forest as forest_ops
from textlens.operators.forest import (
    grow_forest, grow_or_load_forest, held_out_predictions, importances, oob_curve, oob_predictions, poisson_weight,
    predict,
)
from textlens.operators.split import stratified_split, train_size

COLS = [f"f{j}" for j in range(8)]


@pytest.fixture(scope="module")
def separable(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 8))
    label = np.where(x[:, 0] > 0.3, "b", np.where(x[:, 0] < -0.6, "c", "a"))
    rows = [(i + 1, *map(float, x[i]), str(label[i])) for i in range(400)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in COLS) + ", label string")


@pytest.fixture(scope="module")
def split(separable):
    return stratified_split(separable, "id", "label", 0.7, 123).cache()


def test_split_sizes_and_determinism(spark, separable, split):
    counts = {r["label"]: r["count"] for r in separable.groupBy("label").count().collect()}
    train = {r["label"]: r["count"] for r in split.filter(F.col("split") == "train").groupBy("label").count().collect()}
    assert train == {lab: train_size(n, 0.7) for lab, n in counts.items()}
    again = stratified_split(separable.repartition(5).orderBy(F.rand(3)), "id", "label", 0.7, 123)
    a = {r["id"]: r["split"] for r in split.collect()}
    b = {r["id"]: r["split"] for r in again.collect()}
    assert a == b and len(a) == 400


@pytest.fixture(scope="module")
def rows(split):
    return split.withColumn("fitted", F.col("split") == "train")


@pytest.fixture(scope="module")
def forests(rows):
    grow = lambda cols, name: grow_forest(rows, cols, "label", "id", f"{tempfile.mkdtemp()}/{name}", n_trees=40, seed=7)
    return grow(COLS, "full"), grow(COLS[1:], "rest")


def _accuracy(forest):
    return accuracy(confusion_matrix(held_out_predictions(forest), "actual", "predicted", forest.labels))


def test_forest_beats_majority_and_ranks_the_planted_feature(rows, forests):
    full, rest = forests
    test = rows.where("not fitted")
    assert confusion_matrix(held_out_predictions(full), "actual", "predicted", full.labels).count() == 9
    majority = max(r["count"] for r in test.groupBy("label").count().collect()) / test.count()
    assert _accuracy(full) > max(majority, _accuracy(rest), 0.8)
    imp = dict(importances(full))
    assert max(imp, key=imp.get) == "f0"
    assert sum(imp.values()) == pytest.approx(1.0)
    assert all(40 / 3 <= r["votes"] <= 40 == r["trees"] for r in held_out_predictions(full).collect())


def test_every_tree_has_its_own_sample_and_fits_it(rows, forests):
    votes = forests[0].votes.toPandas()
    assert len(votes) == 400 * 40 and not votes[["id", "tree"]].duplicated().any()
    weights = rows.where("fitted").select("id", *[poisson_weight(7, F.lit(t), "id").alias(str(t)) for t in range(40)]).toPandas().set_index("id")
    assert len({tuple(weights[c]) for c in weights}) == 40 and 0.9 < weights.to_numpy().mean() < 1.1
    fitted = votes[votes["fitted"]]
    assert (fitted["weight"].to_numpy() == [weights.at[i, str(t)] for i, t in zip(fitted["id"], fitted["tree"])]).all()
    inside = fitted[fitted["weight"] > 0]
    assert (inside["vote"] == inside["actual"]).all()  # full trees know their own sample by heart
    assert (votes[~votes["fitted"]]["weight"] == 0).all()


def test_out_of_bag_curve_counts_votes_in_turn(forests):
    forest = forests[0]
    votes = forest.votes.where("fitted and weight = 0").toPandas()
    expected = {}
    for t in range(1, 41):
        for _, seen in votes[votes["tree"] < t].groupby("id"):
            counts = np.bincount(seen["vote"], minlength=3)
            actual = seen["actual"].iloc[0]
            voted, errors = expected.get((t, forest.labels[actual]), (0, 0))
            expected[t, forest.labels[actual]] = voted + 1, errors + int(counts.argmax() != actual)
    assert {(r["n_trees"], r["actual"]): (r["voted"], r["errors"]) for r in oob_curve(forest, 40).collect()} == expected
    wrong = sum(r["actual"] != r["predicted"] for r in oob_predictions(forest).collect())
    assert wrong == sum(errors for (t, _), (_, errors) in expected.items() if t == 40)


def test_saved_trees_give_new_rows_the_same_votes(rows, forests):
    again = {r["id"]: r["predicted"] for r in predict(forests[0], rows.where("not fitted")).collect()}
    assert again == {r["id"]: r["predicted"] for r in held_out_predictions(forests[0]).collect()}


def test_large_nodes_are_split_together(rows, monkeypatch):
    monkeypatch.setattr(forest_ops, "LOCAL_ROWS", 60)
    forest = grow_forest(rows, COLS, "label", "id", tempfile.mkdtemp() + "/large", n_trees=12, seed=7)
    votes = forest.votes.toPandas()
    assert len(votes) == 400 * 12 and not votes[["id", "tree"]].duplicated().any()
    inside = votes[votes["weight"] > 0]
    assert (inside["vote"] == inside["actual"]).all() and _accuracy(forest) > 0.8
    again = {r["id"]: r["predicted"] for r in predict(forest, rows.where("not fitted")).collect()}
    assert again == {r["id"]: r["predicted"] for r in held_out_predictions(forest).collect()}


def test_forest_is_fitted_once_per_rows_and_settings(rows):
    root = tempfile.mkdtemp() + "/forests"
    file = lambda forest: forest.splits.inputFiles()[0]
    first = file(grow_or_load_forest(rows, COLS, "label", "id", root, n_trees=3, seed=7))
    assert file(grow_or_load_forest(rows.repartition(3), COLS, "label", "id", root, n_trees=3, seed=7)) == first
    fewer = file(grow_or_load_forest(rows.where("id > 1"), COLS, "label", "id", root, n_trees=3, seed=7))
    other = file(grow_or_load_forest(rows, COLS, "label", "id", root, n_trees=3, seed=8))
    assert len({first, fewer, other}) == 3


def test_large_ids_keep_all_their_digits(rows):
    far = rows.withColumn("id", F.col("id") + (1 << 60))
    forest = grow_forest(far, COLS, "label", "id", tempfile.mkdtemp() + "/far", n_trees=2, seed=7)
    assert {r["id"] for r in forest.votes.select("id").distinct().collect()} == {(1 << 60) + i for i in range(1, 401)}


def test_small_branches_follow_the_rule_of_large_ones(rows, monkeypatch):
    found = []
    for few in (0, 1000):
        monkeypatch.setattr(forest_ops, "FEW_ROWS", few)
        forest = grow_forest(rows, COLS, "label", "id", f"{tempfile.mkdtemp()}/{few}", n_trees=4, seed=7)
        found.append([sorted(map(str, part.collect())) for part in (forest.votes, forest.splits)])
    assert found[0] == found[1]


def test_many_nodes_are_split_at_once_as_each_by_itself():
    rng = np.random.default_rng(3)
    node, bins, y, w = (rng.integers(low, high, 300) for low, high in ((0, 40), (0, 6), (0, 3), (1, 4)))
    bins[node == 5] = 2  # one bin only, so there is no split
    counts = np.array([[w[(node == n) & (y == c)].sum() for c in range(3)] for n in range(40)], float)
    purity = lambda part: (part ** 2).sum() / part.sum()
    expected = {}
    for n in range(40):
        for end in sorted(set(bins[node == n]))[:-1]:
            left = np.array([w[(node == n) & (bins <= end) & (y == c)].sum() for c in range(3)], float)
            gain = purity(left) + purity(counts[n] - left) - purity(counts[n])
            if n not in expected or gain > expected[n][1] + 1e-9:
                expected[n] = int(end), gain
    nodes, ends, gains = forest_ops._best_ends(node, bins, y, w, counts)
    assert 5 not in expected and dict(zip(nodes, ends)) == {n: end for n, (end, _) in expected.items()}
    assert gains == pytest.approx([gain for _, gain in expected.values()])
