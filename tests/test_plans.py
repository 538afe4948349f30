"""Physical plan shapes that matter at scale."""

from socialmart.operators import engagement as eng
from socialmart.operators import scd2
from socialmart.plans import runs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_expand_cartesian_or_python(spark, sf001):
    df = eng.user_engagement(runs.source_table(spark, sf001, "dim_users"), runs.source_activities(spark, sf001),
                             runs.LAST_LOAD, ordered=False)
    p = plan(df)
    for bad in ("Expand", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF",
                "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in p, bad


def test_scoring_never_reads_text(spark, sf001):
    df = eng.user_engagement(runs.source_table(spark, sf001, "dim_users"), runs.source_activities(spark, sf001),
                             runs.LAST_LOAD, ordered=False)
    p = plan(df)
    assert "content" not in p
    assert "ReadSchema: struct<id:bigint,author_id:bigint>" in df._jdf.queryExecution().toString() \
        or "struct<id:bigint,author_id:bigint>" in p


def test_extract_filter_reaches_the_scan(spark, sf001):
    df = runs.staged_at(spark, sf001, runs.FIRST_LOAD)
    p = plan(df)
    assert "PushedFilters: [IsNotNull(as_of), EqualTo(as_of," in p


def test_key_assignment_has_no_single_partition_step(spark, sf001):
    dim = runs.source_table(spark, sf001, "dim_users")
    staged = runs.staged_at(spark, sf001, runs.FIRST_LOAD)
    df = scd2.scd2_merge(dim, staged, runs.FIRST_LOAD).dimension
    p = plan(df)
    assert "SinglePartition" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_merge_and_history_checks_have_no_pairwise_joins(spark, sf001):
    for df in (runs.scd2_integrity_check(spark, sf001), runs.activity_as_of_version(spark, sf001),
               runs.snapshot_change_summary(spark, sf001), runs.orphan_activity(spark, sf001)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_current_version_filter_reaches_the_scan(spark, sf001):
    p = plan(scd2.current_rows(runs.source_table(spark, sf001, "dim_users")))
    assert "EqualTo(is_current,true)" in p
