"""History jobs against a plain-Python statement of the merge rules, and their laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from socialmart.operators import scd2
from socialmart.plans import jobs, runs
from socialmart.schemas import DIM_USERS, STG_USERS
from socialmart.sources.files import read_source_table
from tests import bruteforce

COLS = ["user_id", "username", "display_name", "created_at", "from_date", "to_date", "is_current"]


def _micros(df):
    sel = [F.unix_micros(F.col(c)).alias(c) if c in ("created_at", "from_date", "to_date")
           else F.col(c) for c in COLS]
    return [r.asDict() for r in df.select(*sel).collect()]


def _bag(rows):
    return Counter(tuple(r[c] for c in COLS) for r in rows)


def _inputs(spark, root):
    dim = _micros(read_source_table(spark, root, "dim_users"))
    snaps = read_source_table(spark, root, "user_snapshots")
    days = [r[0] for r in snaps.select(F.unix_micros("as_of")).distinct().orderBy(1).collect()]
    staged = {}
    for d in days:
        rows = snaps.where(F.unix_micros("as_of") == d).select(
            F.col("id").alias("user_id"), "username", "display_name",
            F.unix_micros("created_at").alias("created_at")).collect()
        staged[d] = [r.asDict() for r in rows]
    return dim, days, staged


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_matches_the_rules(spark, request, which):
    root = request.getfixturevalue(which)
    dim, days, staged = _inputs(spark, root)
    expected = dim
    for d in days:
        expected = bruteforce.merge(expected, staged[d], d)
    got = runs.scd2_replay(spark, root)
    assert _bag(_micros(got)) == _bag(expected)
    ids = [r[0] for r in got.select("id").collect()]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("variant", ["null_safe", "close_missing"])
def test_merge_variants_match_the_rules(spark, odd, variant):
    dim, days, staged = _inputs(spark, odd)
    day = days[0] if variant == "null_safe" else days[-1]
    expected = bruteforce.merge(dim, staged[day], day, **{variant: True})
    fn = runs.scd2_merge_null_safe if variant == "null_safe" else runs.close_deleted_users
    got = fn(spark, odd, as_of=runs.FIRST_LOAD if variant == "null_safe" else runs.LAST_LOAD)
    assert _bag(_micros(got)) == _bag(expected)


def test_merge_keeps_existing_ids_and_values(spark, sf001):
    before = read_source_table(spark, sf001, "dim_users")
    after = runs.scd2_merge(spark, sf001)
    joined = before.alias("b").join(after.alias("a"), "id", "left")
    assert joined.where(F.col("a.user_id").isNull() & F.col("b.user_id").isNotNull()).count() == 0
    same = ["user_id", "username", "display_name", "created_at", "from_date"]
    for c in same:
        assert joined.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0
    new = after.join(before, "id", "left_anti")
    assert new.where("NOT is_current OR to_date IS NOT NULL").count() == 0
    assert after.select("id").distinct().count() == after.count()


def test_merging_again_changes_nothing(spark, sf001, warehouse):
    jobs.seed_table(spark, sf001, warehouse, "dim_users")
    jobs.stage_users(spark, sf001, warehouse, runs.FIRST_LOAD)
    jobs.merge_staged_users(warehouse, runs.FIRST_LOAD)
    once = sorted(warehouse.read("dim_users").collect(), key=str)
    dim = warehouse.read("dim_users")
    again = scd2.scd2_merge(dim, warehouse.read("stg_users"), runs.FIRST_LOAD).dimension
    assert sorted(again.collect(), key=str) == once


def test_daily_refresh_stores_every_stage(spark, sf0001, warehouse):
    jobs.seed_table(spark, sf0001, warehouse, "dim_users")
    out = jobs.daily_refresh(spark, sf0001, warehouse, runs.FIRST_LOAD)
    stamp = jobs.stamp(runs.FIRST_LOAD)
    assert all(warehouse.stage_done(stamp, s) for s in jobs.DAILY_STAGES)
    assert warehouse.current("dim_users")[1] == stamp
    assert out.count() == warehouse.read(jobs.ENGAGEMENT_TABLE).count()
    first = sorted(out.collect(), key=str)
    # Running the same day again resumes nothing and changes nothing.
    assert sorted(jobs.daily_refresh(spark, sf0001, warehouse, runs.FIRST_LOAD).collect(), key=str) == first


def test_validate_reports_every_day(spark, odd):
    out = runs.validate_staged_users(spark, odd)
    assert out.where("reason NOT IN ('null_id', 'conflicting_values')").count() == 0


def test_incremental_daily_refresh_scores_like_the_full_load(spark, sf0001, warehouse):
    jobs.seed_table(spark, sf0001, warehouse, "dim_users")
    inc = jobs.daily_refresh(spark, sf0001, warehouse, runs.FIRST_LOAD, load="increment")
    full = runs.daily_refresh(spark, sf0001)
    assert sorted(inc.collect(), key=str) == sorted(full.collect(), key=str)


def test_replay_resumes_after_a_stop(spark, sf0001, warehouse, monkeypatch):
    jobs.seed_table(spark, sf0001, warehouse, "dim_users")
    days = jobs.extract_days(runs.source_table(spark, sf0001, "user_snapshots"))
    real = jobs.merge_staged_users

    def stop_on_third(wh, as_of, **kw):
        if jobs.stamp(as_of) == jobs.stamp(days[2]):
            raise RuntimeError("stopped")
        return real(wh, as_of, **kw)

    monkeypatch.setattr(jobs, "merge_staged_users", stop_on_third)
    with pytest.raises(RuntimeError):
        jobs.scd2_replay(spark, sf0001, warehouse)
    assert warehouse.current("dim_users")[1] == jobs.stamp(days[1])
    monkeypatch.setattr(jobs, "merge_staged_users", real)
    resumed = jobs.scd2_replay(spark, sf0001, warehouse)
    clean = runs.scd2_replay(spark, sf0001)
    assert sorted(resumed.collect(), key=str) == sorted(clean.collect(), key=str)
    labels = [s[1] for s in warehouse.snapshots("dim_users")]
    assert labels[1:] == [jobs.stamp(d) for d in days]


@pytest.mark.parametrize("load", ["append", "increment", "once"])
def test_rerun_after_write_before_marker_stores_rows_once(spark, sf0001, warehouse, load):
    run = jobs.stamp(runs.FIRST_LOAD)
    jobs.load_facts(spark, sf0001, warehouse, tables=("likes",), mode=load, run=run)
    n = warehouse.read("likes").count()
    assert warehouse.stage_done(run, "load_likes")
    # As if the run had stopped after the write but before its stage marker: the same
    # stage runs again for the same run.
    jobs.load_fact_table(spark, sf0001, warehouse, "likes", mode=load, run=run)
    assert warehouse.read("likes").count() == n > 0


def test_full_appends_and_rerun_safe_loads_score_alike(spark, sf0001):
    from socialmart.operators import engagement as eng
    from socialmart.session import new_run_dir
    from socialmart.sources.warehouse import Warehouse

    dim = runs.source_table(spark, sf0001, "dim_users")
    scores = []
    for mode in ("append", "once"):
        wh = Warehouse(spark, new_run_dir(spark, f"test-{mode}"))
        for _ in range(2):
            jobs.load_facts(spark, sf0001, wh, tables=("posts", "comments", "likes"), mode=mode)
        acts = eng.standard_activities(wh.read("posts"), wh.read("comments"), wh.read("likes"))
        scores.append(sorted(eng.user_engagement(dim, acts, runs.LAST_LOAD).collect(), key=str))
    assert scores[0] == scores[1]


def test_incremental_scores_follow_new_rows_and_equal_a_full_recount(spark, sf0001, monkeypatch):
    import tempfile

    from pyspark.sql import functions as F

    from socialmart.operators import engagement as eng
    from socialmart.session import new_run_dir
    from socialmart.sources.warehouse import Warehouse

    # Day one's source holds the lower half of each activity table's ids, day two's all.
    first = tempfile.mkdtemp(prefix="inc-src-")
    for t in ("user_snapshots", "dim_users", "app_events", "posts", "comments", "likes"):
        df = runs.source_table(spark, sf0001, t)
        if t in ("posts", "comments", "likes"):
            mid = df.agg(F.percentile_approx("id", 0.5)).first()[0]
            df = df.where(F.col("id") <= mid)
        df.write.parquet(f"{first}/{t}.parquet")
    wh = Warehouse(spark, new_run_dir(spark, "test-inc-scores"))
    jobs.seed_table(spark, sf0001, wh, "dim_users")
    recounts = []
    real = eng.activity_counts
    monkeypatch.setattr(eng, "activity_counts", lambda acts: recounts.append(1) or real(acts))
    jobs.daily_refresh(spark, first, wh, runs.FIRST_LOAD, load="increment")
    got = jobs.daily_refresh(spark, sf0001, wh, runs.SECOND_LOAD, load="increment")
    assert len(recounts) == 1
    acts = eng.standard_activities(wh.read("posts"), wh.read("comments"), wh.read("likes"))
    want = eng.user_engagement(wh.read("dim_users"), acts, runs.SECOND_LOAD, ordered=False)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    # A later full append changes the tables in other ways: the next run recounts.
    before = len(recounts)
    jobs.load_facts(spark, sf0001, wh, tables=("likes",))
    jobs.rebuild_engagement(wh, runs.THIRD_LOAD, incremental=True)
    assert len(recounts) == before + 1


def test_quarantine_keeps_every_days_refused_rows(spark, odd, warehouse):
    jobs.seed_table(spark, odd, warehouse, "dim_users")
    jobs.scd2_replay(spark, odd, warehouse)
    q = warehouse.read(jobs.QUARANTINE_USERS)
    days = {r[0] for r in q.select(F.unix_micros("as_of")).distinct().collect()}
    want = runs.validate_staged_users(spark, odd)
    assert len(days) == want.select("as_of").distinct().count() > 1
    assert q.count() == want.count()


def test_switching_to_increment_without_a_mark_recounts(spark, sf0001, warehouse, monkeypatch):
    from socialmart.operators import engagement as eng

    jobs.seed_table(spark, sf0001, warehouse, "dim_users")
    jobs.daily_refresh(spark, sf0001, warehouse, runs.FIRST_LOAD)
    jobs.rebuild_engagement(warehouse, runs.FIRST_LOAD, incremental=True)
    recounts = []
    real = eng.activity_counts
    monkeypatch.setattr(eng, "activity_counts", lambda acts: recounts.append(1) or real(acts))
    # No mark stored yet: the first increment re-extracts rows already counted.
    got = jobs.daily_refresh(spark, sf0001, warehouse, runs.SECOND_LOAD, load="increment")
    assert recounts == [1]
    acts = eng.standard_activities(warehouse.read("posts"), warehouse.read("comments"),
                                   warehouse.read("likes"))
    want = real(acts)
    scores = {r["user_id"]: r["total_likes"] for r in got.collect()}
    assert all(scores.get(r["user_id"], r["total_likes"]) == r["total_likes"]
               for r in want.collect())


def test_a_load_stopped_before_its_marks_counts_nothing_twice(spark, sf0001, warehouse, monkeypatch):
    jobs.seed_table(spark, sf0001, warehouse, "dim_users")
    with monkeypatch.context() as m:
        m.setattr(jobs, "store_mark_of", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.advance_engagement(spark, sf0001, warehouse, runs.FIRST_LOAD)
    assert warehouse.get_value("likes.id.mark") is None
    for load in (runs.FIRST_LOAD, runs.LAST_LOAD):
        jobs.advance_engagement(spark, sf0001, warehouse, load)
    assert warehouse.get_value("likes.id.mark") is not None
    want = runs.user_engagement(spark, sf0001)
    assert sorted(jobs.read_engagement(warehouse).collect(), key=str) == sorted(want.collect(), key=str)


def test_a_stored_extract_without_users_closes_nobody(spark, warehouse):
    warehouse.overwrite(spark.createDataFrame([], DIM_USERS), "dim_users", "seed")
    warehouse.overwrite(spark.createDataFrame([(None, "x", "X", None)], STG_USERS), "stg_users", "day")
    with pytest.raises(scd2.MergeRejected):
        jobs.merge_staged_users(warehouse, runs.FIRST_LOAD, close_missing=True)
