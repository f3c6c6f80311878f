"""Each query with reference SQL equals that SQL run by DuckDB on the same tables.

Run on the small copy with nulls, repeated rows and repeated keys, and on sf0.001.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from textlens.plans import (
    answer_reports as A, explore as E, feature_tables as FT, lexicon_reports as L, lexicon_table as LT,
    question_matching as Q, token_tables as TT, topic_models as TM, waiting as W,
)

PAIRS = {
    "topic_sentiment_report": (L.topic_sentiment_report, L.TOPIC_SENTIMENT_REPORT_SQL),
    "topic_sentiment_mean": (L.topic_sentiment_mean, L.TOPIC_SENTIMENT_MEAN_SQL),
    "question_sentiment": (L.question_sentiment, L.QUESTION_SENTIMENT_SQL),
    "topic_emotion_share": (L.topic_emotion_share, L.TOPIC_EMOTION_SHARE_SQL),
    "question_emotion_counts": (L.question_emotion_counts, L.QUESTION_EMOTION_COUNTS_SQL),
    "question_absolutist_counts": (L.question_absolutist_counts, L.QUESTION_ABSOLUTIST_COUNTS_SQL),
    "topic_absolutist_index": (L.topic_absolutist_index, L.TOPIC_ABSOLUTIST_INDEX_SQL),
    "question_token_totals": (L.question_token_totals, L.QUESTION_TOKEN_TOTALS_SQL),
    "topic_token_totals": (L.topic_token_totals, L.TOPIC_TOKEN_TOTALS_SQL),
    "distinct_questions": (TT.distinct_question_rows, TT.DISTINCT_QUESTIONS_SQL),
    "question_tokens": (TT.question_tokens, TT.QUESTION_TOKENS_SQL),
    "clean_question_tokens": (TT.clean_question_tokens, TT.CLEAN_QUESTION_TOKENS_SQL),
    "clean_selected_tokens": (TT.clean_selected_tokens, TT.CLEAN_SELECTED_TOKENS_SQL),
    "clean_answer_tokens": (TT.clean_answer_tokens, TT.CLEAN_ANSWER_TOKENS_SQL),
    "answer_word_counts": (TT.answer_word_counts, TT.ANSWER_WORD_COUNTS_SQL),
    "answer_top_words": (TT.answer_top_words, TT.ANSWER_TOP_WORDS_SQL),
    "topic_question_counts": (E.topic_question_counts, E.TOPIC_QUESTION_COUNTS_SQL),
    "therapist_votes": (E.therapist_votes, E.THERAPIST_VOTES_SQL),
    "topic_therapist_votes": (E.topic_therapist_votes, E.TOPIC_THERAPIST_VOTES_SQL),
    "therapist_keys": (E.therapist_keys, E.THERAPIST_KEYS_SQL),
    "therapist_vote_leaderboard": (E.therapist_vote_leaderboard, E.THERAPIST_VOTE_LEADERBOARD_SQL),
    "topic_vote_leaders": (E.topic_vote_leaders, E.TOPIC_VOTE_LEADERS_SQL),
    "question_primary_topic": (E.question_primary_topic, E.QUESTION_PRIMARY_TOPIC_SQL),
    "question_label_conflicts": (E.question_label_conflicts, E.QUESTION_LABEL_CONFLICTS_SQL),
    "merged_topic_labels": (E.merged_topic_labels, E.MERGED_TOPIC_LABELS_SQL),
    "validate_counsel_rows": (E.validate_counsel_rows, E.VALIDATE_COUNSEL_ROWS_SQL),
    "profile_counsel_table": (E.profile_counsel_table, E.PROFILE_COUNSEL_TABLE_SQL),
    "lexicon_load": (LT.lexicon_load, LT.LEXICON_LOAD_SQL),
    "question_feature_table": (FT.question_feature_table, FT.QUESTION_FEATURE_TABLE_SQL),
    "labelled_feature_table": (FT.labelled_feature_table, FT.LABELLED_FEATURE_TABLE_SQL),
    "labelled_feature_table_merged": (FT.labelled_feature_table_merged, FT.LABELLED_FEATURE_TABLE_MERGED_SQL),
    "question_term_counts": (TM.question_term_counts, TM.QUESTION_TERM_COUNTS_SQL),
    "doc_term_vocabulary": (TM.doc_term_vocabulary, TM.DOC_TERM_VOCABULARY_SQL),
    "answer_sentiment_by_topic": (A.answer_sentiment_by_topic, A.ANSWER_SENTIMENT_BY_TOPIC_SQL),
    "therapist_emotion_profile": (A.therapist_emotion_profile, A.THERAPIST_EMOTION_PROFILE_SQL),
    "question_duplicate_texts": (A.question_duplicate_texts, A.QUESTION_DUPLICATE_TEXTS_SQL),
    "topic_answer_coverage": (A.topic_answer_coverage, A.TOPIC_ANSWER_COVERAGE_SQL),
    "therapist_topic_breadth": (A.therapist_topic_breadth, A.THERAPIST_TOPIC_BREADTH_SQL),
    "answer_length_by_topic": (A.answer_length_by_topic, A.ANSWER_LENGTH_BY_TOPIC_SQL),
    "question_answer_valence_pairs": (A.question_answer_valence_pairs, A.QUESTION_ANSWER_VALENCE_PAIRS_SQL),
    "topic_distinctive_words": (TT.topic_distinctive_words, TT.TOPIC_DISTINCTIVE_WORDS_SQL),
    "topic_sentiment_with_negation": (L.topic_sentiment_with_negation, L.TOPIC_SENTIMENT_WITH_NEGATION_SQL),
    "therapist_vote_trend_by_length": (A.therapist_vote_trend_by_length, A.THERAPIST_VOTE_TREND_BY_LENGTH_SQL),
    "similar_answered_questions": (Q.similar_answered_questions, Q.SIMILAR_ANSWERED_QUESTIONS_SQL),
    "topic_answer_wait": (W.topic_answer_wait, W.TOPIC_ANSWER_WAIT_SQL),
    "topic_valence_correlation": (A.topic_valence_correlation, A.TOPIC_VALENCE_CORRELATION_SQL),
}


@pytest.fixture(scope="module")
def odd_db(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_on_odd_rows(spark, odd, odd_db, name):
    fn, sql = PAIRS[name]
    assert assert_same(fn(spark, odd), odd_db, sql) > 0


@pytest.mark.parametrize("name", ["topic_sentiment_report", "question_feature_table",
                                  "labelled_feature_table", "answer_top_words", "profile_counsel_table",
                                  "therapist_vote_leaderboard", "doc_term_vocabulary",
                                  "similar_answered_questions", "topic_answer_wait"])
def test_matches_reference_on_smallest_scale(spark, sf0001, name):
    fn, sql = PAIRS[name]
    assert assert_same(fn(spark, sf0001), duck(sf0001), sql) > 0


def test_approximate_profile_within_rank_bounds(spark, odd, odd_db):
    import math
    approx = {r["column"]: r for r in E.profile_counsel_table_approx(spark, odd).collect()}
    exact = {r["column"]: r for r in E.profile_counsel_table(spark, odd).collect()}
    for col in ("questionID", "upvotes"):
        vals = sorted(v for (v,) in odd_db.sql(f"SELECT {col} FROM counsel_answers WHERE {col} IS NOT NULL").fetchall())
        n = len(vals)
        for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo = vals[min(max(math.ceil((p - 0.01) * n), 1), n) - 1]
            hi = vals[min(max(math.ceil((p + 0.01) * n), 1), n) - 1]
            got = approx[col][key]
            assert lo <= got <= hi and got in set(vals)
        for key in ("rows", "missing", "min", "max"):
            assert approx[col][key] == exact[col][key]
