"""Streaming jobs over inputs split into several files and batches, with restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from socialmart.operators import engagement as eng
from socialmart.plans import jobs, runs
from socialmart.schemas import DIM_USERS, LIKES, USER_SNAPSHOTS
from socialmart.session import new_run_dir
from socialmart.sources.files import read_source_table
from socialmart.sources.warehouse import Warehouse
from socialmart.streaming import engagement as seng
from socialmart.streaming.facts import append_once
from socialmart.streaming.history import REJECTED, streaming_scd2_merge
from socialmart.streaming.sources import read_stream


def _write_file(df, path):
    """Write ``df`` as the single Parquet file ``path``."""
    out = tempfile.mkdtemp(prefix="stream-part-")
    df.coalesce(1).write.mode("overwrite").parquet(out)
    (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    os.rename(os.path.join(out, part), path)


def _split(df, folder, parts, key="id"):
    """Write ``df`` as ``parts`` files, one per slice of ``key`` (NULL keys in the last)."""
    n = parts
    sliced = df.withColumn("_slice", F.coalesce(F.pmod(F.col(key), F.lit(n)), F.lit(n - 1)))
    paths = [os.path.join(folder, f"part{i}.parquet") for i in range(n)]
    for i, path in enumerate(paths):
        _write_file(sliced.where(F.col("_slice") == i).drop("_slice"), path)
    return paths


def _pdf(df):
    return sorted(df.collect(), key=str)


def test_fact_stream_survives_restart(spark, odd):
    likes = read_source_table(spark, odd, "likes", LIKES)
    tmp = tempfile.mkdtemp(prefix="stream-src-")
    parts = _split(likes.unionAll(likes.limit(50)), os.path.join(tmp, "all"), 4)
    src = os.path.join(tmp, "likes.parquet")
    os.makedirs(src)
    wh = Warehouse(spark, new_run_dir(spark, "test-stream-facts"))
    ckpt = f"{wh.root}/_ckpt"
    for i, part in enumerate(parts):
        os.rename(part, os.path.join(src, f"p{i}.parquet"))
        if i in (1, 3):
            stream = read_stream(spark, tmp, "likes", LIKES, max_files_per_trigger=1)
            append_once(stream, wh, "likes", ckpt)
    assert _pdf(wh.read("likes")) == _pdf(likes.distinct())


def test_streaming_engagement_equals_batch(spark, sf0001):
    tmp = tempfile.mkdtemp(prefix="stream-eng-")
    tables = {}
    for t in ("posts", "comments", "likes"):
        df = read_source_table(spark, sf0001, t, runs.SOURCE_SCHEMAS[t])
        _split(df, os.path.join(tmp, f"{t}.parquet"), 3)
        tables[t] = df
    dim = read_source_table(spark, sf0001, "dim_users", DIM_USERS)
    wh = Warehouse(spark, new_run_dir(spark, "test-stream-eng"))
    acts = eng.standard_activities(*[read_stream(spark, tmp, t, runs.SOURCE_SCHEMAS[t], 1)
                                     for t in ("posts", "comments", "likes")])
    got = seng.streaming_engagement(acts, dim, wh, runs.LAST_LOAD, f"{wh.root}/_ckpt")
    want = eng.user_engagement(dim, eng.standard_activities(*tables.values()), runs.LAST_LOAD,
                               ordered=False)
    assert _pdf(got) == _pdf(want)
    assert wh.current(seng.COUNTS_TABLE)[1].startswith("b")


def test_streamed_history_equals_replay_and_refuses_late_days(spark, odd):
    snaps = read_source_table(spark, odd, "user_snapshots", USER_SNAPSHOTS)
    days = jobs.extract_days(snaps)
    tmp = tempfile.mkdtemp(prefix="stream-users-")
    src = os.path.join(tmp, "user_snapshots.parquet")
    os.makedirs(src)
    wh = Warehouse(spark, new_run_dir(spark, "test-stream-users"))
    jobs.seed_table(spark, odd, wh, "dim_users")
    ckpt = f"{wh.root}/_ckpt"
    for i, day in enumerate(days):
        _write_file(snaps.where(F.col("as_of") == F.lit(day)), os.path.join(src, f"d{i}.parquet"))
        streaming_scd2_merge(read_stream(spark, tmp, "user_snapshots", USER_SNAPSHOTS), wh, ckpt,
                             input_complete=day == days[-1])
    replay = runs.scd2_replay(spark, odd)
    cols = [c for c in DIM_USERS.fieldNames() if c != "id"]
    assert _pdf(wh.read("dim_users").select(cols)) == _pdf(replay.select(cols))
    # A late copy of the first day arrives after later days were applied.
    _write_file(snaps.where(F.col("as_of") == F.lit(days[0])), os.path.join(src, "late.parquet"))
    before = _pdf(wh.read("dim_users"))
    streaming_scd2_merge(read_stream(spark, tmp, "user_snapshots", USER_SNAPSHOTS), wh, ckpt)
    assert _pdf(wh.read("dim_users")) == before
    assert wh.read(REJECTED).where("reason = 'out_of_order'").count() > 0


@pytest.mark.parametrize("which", ["sf0001"])
def test_streaming_refresh_equals_batch_refresh_over_replay(spark, request, which):
    root = request.getfixturevalue(which)
    got = runs.streaming_refresh(spark, root)
    replay = runs.scd2_replay(spark, root)
    acts = runs.source_activities(spark, root)
    want = eng.user_engagement(replay, acts, runs.LAST_LOAD, ordered=False)
    assert _pdf(got) == _pdf(want)


def test_a_day_split_over_batches_is_merged_once_complete(spark, odd):
    snaps = read_source_table(spark, odd, "user_snapshots", USER_SNAPSHOTS)
    days = jobs.extract_days(snaps)
    tmp = tempfile.mkdtemp(prefix="stream-split-")
    src = os.path.join(tmp, "user_snapshots.parquet")
    for i, day in enumerate(days):
        rows = snaps.where(F.col("as_of") == F.lit(day))
        half = F.coalesce(F.pmod(F.col("id"), F.lit(2)), F.lit(0))
        _write_file(rows.where(half == 0), os.path.join(src, f"d{i}a.parquet"))
        _write_file(rows.where(half == 1), os.path.join(src, f"d{i}b.parquet"))
    wh = Warehouse(spark, new_run_dir(spark, "test-stream-split"))
    jobs.seed_table(spark, odd, wh, "dim_users")
    stream = read_stream(spark, tmp, "user_snapshots", USER_SNAPSHOTS, max_files_per_trigger=1)
    got = streaming_scd2_merge(stream, wh, f"{wh.root}/_ckpt", input_complete=True)
    replay = runs.scd2_replay(spark, odd)
    cols = [c for c in DIM_USERS.fieldNames() if c != "id"]
    assert _pdf(got.select(cols)) == _pdf(replay.select(cols))
    assert not wh.exists(REJECTED)


def test_a_day_split_over_runs_loses_no_user(spark, odd):
    snaps = read_source_table(spark, odd, "user_snapshots", USER_SNAPSHOTS)
    day = jobs.extract_days(snaps)[0]
    rows = snaps.where(F.col("as_of") == F.lit(day))
    tmp = tempfile.mkdtemp(prefix="stream-runs-")
    src = os.path.join(tmp, "user_snapshots.parquet")
    wh = Warehouse(spark, new_run_dir(spark, "test-stream-runs"))
    jobs.seed_table(spark, odd, wh, "dim_users")
    half = F.coalesce(F.pmod(F.col("id"), F.lit(2)), F.lit(0))
    for i in (0, 1):
        _write_file(rows.where(half == i), os.path.join(src, f"part{i}.parquet"))
        got = streaming_scd2_merge(read_stream(spark, tmp, "user_snapshots", USER_SNAPSHOTS), wh,
                                   f"{wh.root}/_ckpt", input_complete=i == 1)
    cols = [c for c in DIM_USERS.fieldNames() if c != "id"]
    assert _pdf(got.select(cols)) == _pdf(runs.scd2_merge(spark, odd, as_of=day).select(cols))
    assert not wh.exists(REJECTED)


def test_streaming_refresh_over_many_batches(spark, sf0001):
    from socialmart.streaming.refresh import streaming_refresh

    tmp = tempfile.mkdtemp(prefix="stream-refresh-")
    snaps = read_source_table(spark, sf0001, "user_snapshots", USER_SNAPSHOTS)
    for i, day in enumerate(jobs.extract_days(snaps)):
        _write_file(snaps.where(F.col("as_of") == F.lit(day)),
                    os.path.join(tmp, "user_snapshots.parquet", f"d{i}.parquet"))
    for t in ("posts", "comments", "likes", "app_events"):
        _split(read_source_table(spark, sf0001, t, runs.SOURCE_SCHEMAS[t]),
               os.path.join(tmp, f"{t}.parquet"), 3)
    streams = {t: read_stream(spark, tmp, t, runs.SOURCE_SCHEMAS[t], max_files_per_trigger=1)
               for t in ("user_snapshots", "comments", "app_events", "likes", "posts")}
    wh = Warehouse(spark, new_run_dir(spark, "test-stream-refresh"))
    jobs.seed_table(spark, sf0001, wh, "dim_users")
    got = streaming_refresh(streams, wh, f"{wh.root}/_ckpt", input_complete=True)
    replay = runs.scd2_replay(spark, sf0001)
    want = eng.user_engagement(replay, runs.source_activities(spark, sf0001), runs.LAST_LOAD,
                               ordered=False)
    assert _pdf(got) == _pdf(want)
    src = read_source_table(spark, sf0001, "likes", LIKES)
    assert _pdf(wh.read("likes")) == _pdf(src.distinct())


def test_streaming_engagement_restarts_from_saved_progress(spark, sf0001):
    tmp = tempfile.mkdtemp(prefix="stream-eng-restart-")
    staged = tempfile.mkdtemp(prefix="stream-eng-parts-")
    tables, parts = {}, {}
    for t in ("posts", "comments", "likes"):
        df = read_source_table(spark, sf0001, t, runs.SOURCE_SCHEMAS[t])
        tables[t] = df
        parts[t] = _split(df.unionAll(df.limit(20)), os.path.join(staged, t), 4)
    dim = read_source_table(spark, sf0001, "dim_users", DIM_USERS)
    wh = Warehouse(spark, new_run_dir(spark, "test-stream-eng-restart"))
    ckpt = f"{wh.root}/_ckpt"
    # Half the files, a stop, then the rest from the same checkpoint.
    for half in (slice(0, 2), slice(2, 4)):
        for t in tables:
            for p in parts[t][half]:
                os.makedirs(os.path.join(tmp, f"{t}.parquet"), exist_ok=True)
                os.rename(p, os.path.join(tmp, f"{t}.parquet", os.path.basename(p)))
        acts = eng.standard_activities(*[read_stream(spark, tmp, t, runs.SOURCE_SCHEMAS[t], 1)
                                         for t in ("posts", "comments", "likes")])
        got = seng.streaming_engagement(acts, dim, wh, runs.LAST_LOAD, ckpt)
    want = eng.user_engagement(dim, eng.standard_activities(*tables.values()), runs.LAST_LOAD,
                               ordered=False)
    assert _pdf(got) == _pdf(want)


def test_streaming_refresh_without_input_returns_an_empty_table(spark, sf0001):
    from socialmart.streaming.refresh import streaming_refresh

    tmp = tempfile.mkdtemp(prefix="stream-empty-")
    for t in ("user_snapshots", "comments", "app_events", "likes", "posts"):
        os.makedirs(os.path.join(tmp, f"{t}.parquet"))
    streams = {t: read_stream(spark, tmp, t, runs.SOURCE_SCHEMAS[t])
               for t in ("user_snapshots", "comments", "app_events", "likes", "posts")}
    wh = Warehouse(spark, new_run_dir(spark, "test-stream-empty"))
    jobs.seed_table(spark, sf0001, wh, "dim_users")
    out = streaming_refresh(streams, wh, f"{wh.root}/_ckpt")
    assert out.count() == 0 and "engagement_score" in out.columns
