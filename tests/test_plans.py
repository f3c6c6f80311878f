"""Plan shape: lexicons are broadcast, text work stays in the JVM, results do not depend
on partitioning, and scans read only the columns they need."""

from __future__ import annotations

from tests.fixtures import golden_folder
from textlens.plans import feature_tables as FT, lexicon_reports as L, token_tables as TT
from textlens.plans.inputs import CounselInputs
from textlens.operators.features import token_counts
from textlens.config import PROFILE_EMOTIONS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lexicon_joins_are_broadcast_and_no_python_udf(spark):
    folder = golden_folder(spark)
    inp = CounselInputs(spark, folder)
    df = token_counts(inp.scored(inp.question_tokens), ["questionID"], PROFILE_EMOTIONS)
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark):
    folder = golden_folder(spark)
    plan = plan_text(L.question_token_totals(spark, folder))
    scan = [line for line in plan.splitlines() if "counsel_answers" in line and "ReadSchema" in line]
    assert scan and all("answerText" not in line and "therapistInfo" not in line for line in scan)


def test_results_do_not_depend_on_partitioning(spark):
    folder = golden_folder(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, FT.question_features(CounselInputs(spark, folder)).collect()))
        b = sorted(map(tuple, TT.answer_top_words(spark, folder, n=5, min_freq=1).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == sorted(map(tuple, FT.question_features(CounselInputs(spark, folder)).collect()))
    assert b == sorted(map(tuple, TT.answer_top_words(spark, folder, n=5, min_freq=1).collect()))
