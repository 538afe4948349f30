"""Late user extracts give the history that they would have given in time."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from socialmart.operators.backfill import backfill
from socialmart.operators.scd2 import scd2_merge
from socialmart.plans import jobs, runs
from socialmart.schemas import DIM_USERS

DAYS = [datetime(2024, 5, d) for d in range(1, 6)]
VERSION = DIM_USERS.fieldNames()[1:]


def bag(df):
    return Counter(map(tuple, df.select(*VERSION).collect()))


@pytest.fixture(scope="module")
def made_up(spark):
    """A history with users open twice or not at all, and five extracts in which they change, vanish, return and conflict."""
    rng = random.Random(11)
    before = DAYS[0] - timedelta(days=20)
    dim, extracts = [], []
    for u in range(150):
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            dim.append((len(dim), u, rng.choice("ab"), rng.choice(["x", None]), before, before, None, True))
        dim.append((len(dim), u, "old", "old", before, before, before + timedelta(days=1), False))
        for day in DAYS:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                extracts.append((day, u if rng.random() > 0.02 else None, rng.choice("aab"), rng.choice(["x", "x", "y", None]), before))
    schema = "as_of timestamp, user_id long, username string, display_name string, created_at timestamp"
    return spark.createDataFrame(dim, DIM_USERS), spark.createDataFrame(extracts, schema).cache()


def merged(dim, extracts, days, null_safe=False):
    for day in days:
        staged = extracts.where(F.col("as_of") == F.lit(day)).drop("as_of")
        dim = dim.sparkSession.createDataFrame(scd2_merge(dim, staged, day, null_safe=null_safe).dimension.collect(), DIM_USERS)
    return dim


@pytest.mark.parametrize("late,null_safe", [(0, False), (2, True), (2, False), (4, False)])
def test_any_late_day_gives_the_history_in_time(spark, made_up, late, null_safe):
    dim, extracts = made_up
    others = [d for i, d in enumerate(DAYS) if i != late]
    without = merged(dim, extracts, others, null_safe)
    staged = extracts.where(F.col("as_of") == F.lit(DAYS[late])).drop("as_of")
    later = extracts.where(F.col("as_of") > F.lit(DAYS[late]))
    got = spark.createDataFrame(backfill(without, staged, DAYS[late], later, null_safe=null_safe).dimension.collect(), DIM_USERS)
    assert bag(got) == bag(merged(dim, extracts, DAYS, null_safe)) != bag(without)
    ids = [r.id for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert got.join(dim, "id").where(got["user_id"] == dim["user_id"]).count() == dim.count()
    again = backfill(got, staged, DAYS[late], later, null_safe=null_safe).dimension
    assert sorted(again.collect(), key=str) == sorted(got.collect(), key=str)


def test_several_late_days_in_any_order(spark, made_up):
    dim, extracts = made_up
    expected = bag(merged(dim, extracts, DAYS[:4]))
    for order in list(permutations([DAYS[1], DAYS[2]])):
        done = [DAYS[0], DAYS[3]]
        got = merged(dim, extracts, done)
        for day in order:
            staged = extracts.where(F.col("as_of") == F.lit(day)).drop("as_of")
            later = extracts.where(F.col("as_of").isin([d for d in done if d > day]))
            got = spark.createDataFrame(backfill(got, staged, day, later).dimension.collect(), DIM_USERS)
            done.append(day)
        assert bag(got) == expected


def test_a_stored_history_is_corrected(spark, odd):
    expected = bag(runs.scd2_replay(spark, odd))
    for late in (runs.FIRST_LOAD, runs.SECOND_LOAD):
        assert bag(runs.history_backfill(spark, odd, late)) == expected


def test_merges_write_no_closed_version_again(spark, sf0001, warehouse):
    jobs.seed_table(spark, sf0001, warehouse, "dim_users")
    jobs.scd2_replay(spark, sf0001, warehouse)
    for before, after in zip(warehouse.snapshots("dim_users"), warehouse.snapshots("dim_users")[1:]):
        closed = spark.read.parquet(before[2]).where("not is_current").select("id")
        written = spark.read.parquet(after[2])
        assert closed.join(written, "id").isEmpty() and not written.isEmpty()
