"""Does LDA recover the human topics? Topic models of the four main topics' questions.

Documents are question ids with their selected-profile tokens (raw counts, no pruning).
The four-topic model is compared with the four labels, the two-topic model with the
merged labels; LDA topics are named after labels by greedy one-to-one matching.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.config import DEFAULT_SEED, MAIN_TOPICS, MERGED_LABELS
from textlens.functions.labels import map_values
from textlens.operators.ranking import order_categories
from textlens.operators.stats import box_stats
from textlens.operators.tokens import filter_topics
from textlens.operators.topics import (
    align_topics, doc_topics, dominant_topics, fit_lda, label_confusion, log_perplexity,
    misassigned, term_counts, top_terms, topic_terms, vocabulary,
)
from textlens.plans.inputs import CounselInputs
from textlens.plans.reference_sql import QUESTION_TOKEN_CTES
from textlens.session import (
    checkpoint_dir, content_key, fit_key, mark_complete, new_fit_path, persist_table, saved_fit,
    write_table,
)


def question_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected-word counts per question of the four main topics (the document-term table)."""
    return term_counts(CounselInputs(spark, data_dir).selected_tokens)


QUESTION_TERM_COUNTS_SQL = f"""
WITH {QUESTION_TOKEN_CTES}
SELECT questionID, word, CAST(count(*) AS BIGINT) AS n FROM selected GROUP BY questionID, word
"""


def doc_term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed vocabulary of the document-term table with totals and document counts."""
    return vocabulary(term_counts(CounselInputs(spark, data_dir).selected_tokens))


DOC_TERM_VOCABULARY_SQL = f"""
WITH {QUESTION_TOKEN_CTES},
c AS (SELECT questionID, word, count(*) AS n FROM selected GROUP BY questionID, word),
v AS (SELECT word AS term, CAST(sum(n) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS documents
      FROM c GROUP BY word)
SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS term_index,
       total, documents
FROM v
"""


@dataclass
class TopicFit:
    path: str
    terms: DataFrame  # topic, term, beta
    mixtures: DataFrame  # document, topic, gamma
    counts: DataFrame  # questionID, word, n
    labels: DataFrame  # document, label


def fit_topics(spark: SparkSession, data_dir: str, k: int, merged: bool = False) -> TopicFit:
    """LDA with ``k`` topics (seed 123) on the selected question words. Its words, topics
    and mixtures are saved. A fit already saved for the same words and settings
    is loaded instead, so the reports on one model share a single fit."""
    inp = CounselInputs(spark, data_dir)
    counts = persist_table(term_counts(inp.selected_tokens), "lda_counts")
    root = os.path.join(checkpoint_dir(spark), "textlens", "lda")
    key = fit_key(dict(k=k, seed=DEFAULT_SEED, method="variational inference, best of several starts",
                       counts=content_key(counts, ["questionID", "word", "n"])))
    meta = saved_fit(spark, root, key)
    if meta is None:
        path = new_fit_path(root, key)
        words = write_table(fit_lda(counts, k, seed=DEFAULT_SEED), f"{path}/words")
        write_table(topic_terms(words, k), f"{path}/terms")
        write_table(doc_topics(words, counts, k), f"{path}/mixtures")
        mark_complete(spark, path, {"k": k})
    else:
        path = meta["path"]
    rows = filter_topics(inp.questions, MAIN_TOPICS)
    label = map_values("topic", MERGED_LABELS) if merged else F.col("topic")
    labels = rows.groupBy(F.col("questionID").alias("document")).agg(F.min(label).alias("label"))
    return TopicFit(path, spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/mixtures"), counts, labels)


def _gamma(fit: TopicFit) -> DataFrame:
    return persist_table(fit.mixtures.join(fit.labels, "document"), "lda_gamma")


def lda_topics_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and fit of the four-topic model: k, vocabulary, documents, log perplexity."""
    fit = fit_topics(spark, data_dir, 4)
    words, docs = fit.terms.where("topic = 1").count(), fit.mixtures.where("topic = 1").count()
    row = (4, words, docs, log_perplexity(fit.counts, fit.terms, fit.mixtures))
    return spark.createDataFrame([row], "k int, vocab_size bigint, documents bigint, log_perplexity double")


def lda_topic_terms_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every vocabulary word in each of the four topics."""
    fit = fit_topics(spark, data_dir, 4)
    return fit.terms


def lda_top_terms_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most probable words of each four-topic LDA topic (ties kept)."""
    fit = fit_topics(spark, data_dir, 4)
    return top_terms(fit.terms)


def lda_top_terms_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-topic LDA on the same documents: each topic's ten most probable words."""
    fit = fit_topics(spark, data_dir, 2, merged=True)
    return top_terms(fit.terms)


def lda_doc_topics_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture of each question under the four-topic model, with its label."""
    return _gamma(fit_topics(spark, data_dir, 4))


def lda_doc_topics_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture of each question under the two-topic model, with its merged label."""
    return _gamma(fit_topics(spark, data_dir, 2, merged=True))


def lda_dominant_topic_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable four-topic LDA topic(s) of each question."""
    return dominant_topics(_gamma(fit_topics(spark, data_dir, 4)))


def _named(spark, data_dir, k, merged):
    dom = persist_table(dominant_topics(_gamma(fit_topics(spark, data_dir, k, merged))), f"lda_dominant_k{k}")
    return dom, align_topics(dom)


def lda_topic_alignment_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each four-topic LDA topic named after the label it matches best, one to one."""
    return _named(spark, data_dir, 4, False)[1]


def lda_label_confusion_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels against named four-topic LDA topics, as shares of each label."""
    dom, names = _named(spark, data_dir, 4, False)
    return label_confusion(dom, names)


def lda_label_confusion_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged labels against named two-topic LDA topics, as shares of each label."""
    dom, names = _named(spark, data_dir, 2, True)
    return label_confusion(dom, names)


def lda_misassigned_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose dominant four-topic LDA topic is named unlike their label."""
    dom, names = _named(spark, data_dir, 4, False)
    return misassigned(dom, names)


def lda_misassigned_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose dominant two-topic LDA topic is named unlike their merged label."""
    dom, names = _named(spark, data_dir, 2, True)
    return misassigned(dom, names)


def lda_gamma_spread_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of gamma per (label, four-topic LDA topic)."""
    g = _gamma(fit_topics(spark, data_dir, 4))
    return box_stats(g, ["label", "topic"], "gamma").select(
        "label", "topic", "n", "q1", "median", "q3", "lower", "upper", "outliers")


def _label_order(gamma: DataFrame) -> DataFrame:
    """Labels by the mean of gamma times topic number over their rows: label, score, position."""
    weighted = gamma.withColumn("score", F.col("gamma") * F.col("topic"))
    return order_categories(weighted, "label", by="score", agg="mean", descending=False).withColumnRenamed("value", "score")


def lda_gamma_spread_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of gamma per (merged label, two-topic LDA topic), labels in display order."""
    g = _gamma(fit_topics(spark, data_dir, 2, merged=True))
    order = _label_order(g).select("label", F.col("position").alias("label_position"))
    return box_stats(g, ["label", "topic"], "gamma").join(order, "label").select(
        "label", "topic", "n", "q1", "median", "q3", "lower", "upper", "outliers", "label_position")


def lda_label_order_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display order of the labels by where their questions' four-topic shares lie."""
    g = _gamma(fit_topics(spark, data_dir, 4))
    sizes = g.groupBy("label").agg(F.countDistinct("document").alias("documents"))
    return sizes.join(_label_order(g), "label").select("label", "documents", "score", "position")
