"""Does the emotional profile predict the topic? Random forests on the labelled features.

Four-class models use the main topics; two-class models merge them into
anxiety+depression and relationships. Every forest is fitted on a seeded, stratified
70/30 split and saved; the ablation refits without ``abs_coef`` on the same split. A
forest is grown once per training rows and settings, and every report on it (confusion,
importances, out-of-bag error) loads the saved model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.config import DEFAULT_SEED, LABELLED_FEATURES, MERGED_LABELS
from textlens.operators.evaluation import confusion_matrix, with_row_share, with_total_share
from textlens.operators.forest import (
    Forest, grow_or_load_forest, held_out_predictions, importances, oob_curve, oob_predictions,
)
from textlens.operators.split import stratified_split
from textlens.plans.feature_tables import labelled_features
from textlens.plans.inputs import CounselInputs
from textlens.session import checkpoint_dir, persist_table

FEATURES = list(LABELLED_FEATURES)


def _split_table(spark: SparkSession, data_dir: str, merged: bool = False) -> DataFrame:
    inp = CounselInputs(spark, data_dir)
    feats = persist_table(labelled_features(inp, MERGED_LABELS if merged else None), "labelled_features")
    return persist_table(stratified_split(feats, "questionID", "topic", 0.7, DEFAULT_SEED), "labelled_split")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, stratified 70/30 split of the four-class labelled questions."""
    return _split_table(spark, data_dir).select("questionID", "topic", "split")


def _fit(split: DataFrame, features) -> Forest:
    """The forest of the training rows: fitted once, then shared by every report on it."""
    root = os.path.join(checkpoint_dir(split.sparkSession), "textlens", "forests")
    rows = split.withColumn("fitted", F.col("split") == "train")
    return grow_or_load_forest(rows, features, "topic", "questionID", root, seed=DEFAULT_SEED)


def _test_predictions(forest: Forest) -> DataFrame:
    return held_out_predictions(forest).select("questionID", "actual", "predicted", "votes")


def _classifier(spark: SparkSession, data_dir: str, merged: bool, name: str):
    split = _split_table(spark, data_dir, merged)
    forest = _fit(split, FEATURES)
    preds = persist_table(_test_predictions(forest), f"{name}_test_predictions")
    return forest, preds


def topic_classifier_4class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion matrix of the four-class forest (dense, with shares)."""
    forest, preds = _classifier(spark, data_dir, False, "forest_4class")
    return with_total_share(confusion_matrix(preds, "actual", "predicted", forest.labels))


def topic_classifier_2class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion matrix of the two-class forest (dense, with shares)."""
    forest, preds = _classifier(spark, data_dir, True, "forest_2class")
    return with_total_share(confusion_matrix(preds, "actual", "predicted", forest.labels))


def forest_test_predictions_4class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-vote prediction and its vote count for every held-out question."""
    _, preds = _classifier(spark, data_dir, False, "forest_4class")
    return preds


def topic_confusion_total_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-class held-out confusion matrix as shares of all test rows."""
    forest, preds = _classifier(spark, data_dir, False, "forest_4class")
    return with_total_share(confusion_matrix(preds, "actual", "predicted", forest.labels), "pct")


def classifier_ablation_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class accuracy with all eight features and without ``abs_coef``, one split."""
    split = _split_table(spark, data_dir, merged=True)
    out = None
    for variant, feats in (("all_features", FEATURES),
                           ("without_abs_coef", [f for f in FEATURES if f != "abs_coef"])):
        forest = _fit(split, feats)
        cm = confusion_matrix(_test_predictions(forest), "actual", "predicted", forest.labels)
        cm = persist_table(cm, f"confusion_{variant}")
        acc = cm.agg((F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
                      / F.sum("n")).alias("accuracy")).first()["accuracy"]
        part = cm.select(F.lit(variant).alias("variant"), "actual", "predicted", "n",
                         F.lit(acc).cast("double").alias("accuracy"))
        out = part if out is None else out.unionByName(part)
    return out


def _importance(spark: SparkSession, data_dir: str, merged: bool) -> DataFrame:
    split = _split_table(spark, data_dir, merged)
    forest = _fit(split, FEATURES)
    ranked = sorted(importances(forest), key=lambda fv: (-fv[1], fv[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, position int")


def feature_importance_4class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features ranked by mean decrease in Gini impurity, four-class forest."""
    return _importance(spark, data_dir, False)


def feature_importance_2class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features ranked by mean decrease in Gini impurity, two-class forest."""
    return _importance(spark, data_dir, True)


def forest_oob_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag confusion matrix of the four-class forest with per-class and overall error.

    One row per (actual, predicted) label pair over the training rows that are out of
    at least one tree's sample: ``n`` rows, ``class_error`` = share of that actual label predicted
    wrongly, ``oob_error`` = share of all such rows predicted wrongly.
    """
    split = _split_table(spark, data_dir)
    forest = _fit(split, FEATURES)
    oob = persist_table(oob_predictions(forest), "oob_predictions")
    cm = confusion_matrix(oob, "actual", "predicted", forest.labels)
    wrong = F.when(F.col("actual") != F.col("predicted"), F.col("n")).otherwise(0)
    per_class = cm.groupBy("actual").agg((F.sum(wrong) / F.sum("n")).alias("class_error"))
    overall = cm.agg((F.sum(wrong) / F.sum("n")).alias("oob_error")).first()["oob_error"]
    return cm.join(F.broadcast(per_class), "actual").withColumn("oob_error", F.lit(overall).cast("double"))


def forest_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag error after each of 1..500 trees: overall (``series`` = 'OOB') and per class."""
    split = _split_table(spark, data_dir)
    forest = _fit(split, FEATURES)
    curve = persist_table(oob_curve(forest), "oob_curve")
    per_class = curve.select("n_trees", F.col("actual").alias("series"),
                             F.try_divide("errors", "voted").alias("error"), "voted")
    overall = curve.groupBy("n_trees").agg(
        F.lit("OOB").alias("series"), F.try_divide(F.sum("errors"), F.sum("voted")).alias("error"),
        F.sum("voted").alias("voted"))
    return per_class.unionByName(overall).select("n_trees", "series", "error", F.col("voted").cast("bigint"))


def forest_error_curve_2class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag error of the two-class forest after each of 1..500 trees, per class and
    overall: rows with a vote, wrong ones and their share (null without votes)."""
    split = _split_table(spark, data_dir, merged=True)
    curve = persist_table(oob_curve(_fit(split, FEATURES)), "oob_curve_2class")
    both = curve.withColumn("label", F.explode(F.array("actual", F.lit("overall"))))
    return both.groupBy(F.col("n_trees").alias("trees"), "label").agg(
        F.sum("voted").alias("oob_rows"), F.sum("errors").alias("wrong")).withColumn(
        "error", F.try_divide("wrong", "oob_rows"))
