"""Hand-worked cases of the user history merge, on small rows built here.

All names below are made up for the tests.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from socialmart.operators import scd2
from socialmart.schemas import DIM_USERS, STG_USERS

UTC = timezone.utc
T1 = datetime(2024, 2, 1, tzinfo=UTC)
T2 = datetime(2024, 2, 2, tzinfo=UTC)
T3 = datetime(2024, 2, 3, tzinfo=UTC)
C1 = datetime(2023, 12, 1, tzinfo=UTC)
C2 = datetime(2023, 12, 2, tzinfo=UTC)

DAY1 = [
    (1, "ana", "Ana", C1), (2, "bo", "Bo", C1), (3, "cy", "Cy", C1), (4, "di", None, C1),
    (5, "ed", "Ed", C1), (6, "flo", None, C1), (7, "gus", "Gus", C1), (9, "io", "Io", C1),
    (10, "jo", "Jo", C1),
]
DAY2 = [
    (1, "ana", "Ana", C1), (2, "bo", "Bobby", C1), (3, "cyrus", "Cy", C1), (4, "di", "Di", C1),
    (5, "ed", None, C1), (6, "flora", "Flo", C1), (8, "hal", "Hal", C1), (9, "io", "Io", C2),
    (10, "jo", "JO", C1),
]


def staged(spark, rows):
    return spark.createDataFrame(rows, STG_USERS)


def empty_dim(spark):
    return spark.createDataFrame([], DIM_USERS)


def merge(spark, dim, rows, as_of, **kw):
    out = scd2.scd2_merge(dim, staged(spark, rows), as_of, **kw).dimension
    return spark.createDataFrame(out.collect(), DIM_USERS)


def current(df):
    return {r["user_id"]: (r["username"], r["display_name"])
            for r in df.where("is_current").collect()}


@pytest.fixture()
def day2_dim(spark):
    d1 = merge(spark, empty_dim(spark), DAY1, T1)
    return merge(spark, d1, DAY2, T2)


def test_day1_opens_one_version_per_user(spark):
    d1 = merge(spark, empty_dim(spark), DAY1, T1)
    assert d1.count() == 9
    assert d1.where("is_current AND to_date IS NULL").count() == 9
    assert {r[0] for r in d1.select("from_date").distinct().collect()} == {T1.replace(tzinfo=None)}


def test_day2_cases(spark, day2_dim):
    assert day2_dim.count() == 14
    assert day2_dim.where("is_current").count() == 10
    closed = day2_dim.where("NOT is_current").collect()
    assert sorted(r["user_id"] for r in closed) == [2, 3, 6, 10]
    assert all(r["from_date"] == T1.replace(tzinfo=None) and r["to_date"] == T2.replace(tzinfo=None)
               for r in closed)
    cur = current(day2_dim)
    assert cur == {1: ("ana", "Ana"), 2: ("bo", "Bobby"), 3: ("cyrus", "Cy"), 4: ("di", None),
                   5: ("ed", "Ed"), 6: ("flora", "Flo"), 7: ("gus", "Gus"), 8: ("hal", "Hal"),
                   9: ("io", "Io"), 10: ("jo", "JO")}
    io = day2_dim.where("user_id = 9").collect()
    assert len(io) == 1 and io[0]["created_at"] == C1.replace(tzinfo=None)
    assert day2_dim.select("id").distinct().count() == 14


def test_null_safe_also_versions_null_transitions(spark):
    d1 = merge(spark, empty_dim(spark), DAY1, T1)
    d2 = merge(spark, d1, DAY2, T2, null_safe=True)
    assert d2.count() == 16
    assert current(d2)[4] == ("di", "Di") and current(d2)[5] == ("ed", None)


def test_same_extract_again_changes_nothing(spark, day2_dim):
    again = merge(spark, day2_dim, DAY2, T3)
    assert sorted(again.collect()) == sorted(day2_dim.collect())
    nothing = merge(spark, day2_dim, [], T3)
    assert sorted(nothing.collect()) == sorted(day2_dim.collect())


def test_returning_values_open_a_third_version(spark, day2_dim):
    back = merge(spark, day2_dim, DAY1, T3)
    assert back.count() == 18
    counts = {r["user_id"]: r["count"] for r in back.groupBy("user_id").count().collect()}
    assert [u for u, n in counts.items() if n == 3] and sorted(
        u for u, n in counts.items() if n == 3) == [2, 3, 6, 10]


def test_user_with_only_closed_versions_is_new_again(spark, day2_dim):
    closed_1 = day2_dim.withColumns({
        "is_current": F.when(F.col("user_id") == 1, F.lit(False)).otherwise(F.col("is_current")),
        "to_date": F.when(F.col("user_id") == 1, F.lit(T2)).otherwise(F.col("to_date")),
    })
    out = merge(spark, closed_1, DAY2, T3)
    assert out.count() == 15
    assert out.where("user_id = 1 AND is_current").count() == 1


def test_null_and_conflicting_keys_are_quarantined(spark, day2_dim):
    rows = DAY2 + [(None, "nobody", "No", C1), (2, "bo", "Robert", C1), (1, "ana", "Ana", C1)]
    result = scd2.scd2_merge(day2_dim, staged(spark, rows), T3)
    q = result.quarantine.collect()
    assert sorted((r["user_id"] or 0, r["reason"]) for r in q) == [
        (0, "null_id"), (2, "conflicting_values"), (2, "conflicting_values")]
    out = spark.createDataFrame(result.dimension.collect(), DIM_USERS)
    # user 2 is not applied; the exact repeat of user 1 counts once.
    assert sorted(out.collect()) == sorted(day2_dim.collect())


def test_load_time_before_history_is_rejected(spark, day2_dim):
    with pytest.raises(scd2.MergeRejected):
        scd2.scd2_merge(day2_dim, staged(spark, DAY2), T1)


def test_close_missing_closes_absent_users_and_refuses_empty(spark, day2_dim):
    rows = [r for r in DAY2 if r[0] != 7]
    out = scd2.close_deleted_users(day2_dim, staged(spark, rows), T3).dimension
    gus = out.where("user_id = 7").collect()
    assert len(gus) == 1 and gus[0]["is_current"] is False
    assert gus[0]["to_date"] == T3.replace(tzinfo=None)
    assert out.where("is_current").count() == 9
    with pytest.raises(scd2.MergeRejected):
        scd2.close_deleted_users(day2_dim, staged(spark, []), T3)


def test_three_valued_change_predicate(spark, day2_dim):
    rows = [(4, "di", "Di", C1), (3, "cyrus", "Cy", C1), (3, "cy", "Cy", C1), (5, None, None, C1)]
    got = {(r["user_id"], r["username"]): r["changed"]
           for r in scd2.change_predicate(staged(spark, rows), day2_dim).collect()}
    assert got == {(4, "di"): None, (3, "cyrus"): False, (3, "cy"): True, (5, None): None}


def test_explicit_null_stays_and_omitted_columns_get_defaults(spark):
    rows = staged(spark, [(1, "ana", None, C1), (2, "bo", "Bo", None)])
    out = scd2.column_defaults(rows, T1).collect()
    assert all(r["from_date"] == T1.replace(tzinfo=None) and r["to_date"] is None
               and r["is_current"] is True for r in out)
    assert {r["user_id"]: r["display_name"] for r in out}[1] is None
    explicit = rows.withColumn("is_current", F.lit(None).cast("boolean"))
    assert all(r["is_current"] is None for r in scd2.column_defaults(explicit, T1).collect())
    assert len({r["id"] for r in out}) == 2


def test_surrogate_keys_are_fresh_unique_and_repeatable(spark):
    rows = staged(spark, [(i, f"u{i}", None, C1) for i in range(500)] + [(7, "other", "x", C1)])
    a = scd2.assign_keys(rows, base=1000, order=scd2.STAGED_COLUMNS).collect()
    b = scd2.assign_keys(rows.repartition(7), base=1000, order=scd2.STAGED_COLUMNS).collect()
    ids = [r["id"] for r in a]
    assert len(set(ids)) == len(ids) == 501 and min(ids) > 1000
    assert sorted(a) == sorted(b)


def test_history_built_from_clean_extracts_passes_the_integrity_check(spark, day2_dim):
    from socialmart.operators.history import scd2_integrity_check

    d3 = merge(spark, day2_dim, DAY1, T3)
    assert scd2_integrity_check(day2_dim).count() == 0
    assert scd2_integrity_check(d3).count() == 0
    # One current version per key, and each closed version ends where the next begins.
    rows = sorted(d3.collect(), key=lambda r: (r["user_id"], r["from_date"]))
    for a, b in zip(rows, rows[1:]):
        if a["user_id"] == b["user_id"]:
            assert a["to_date"] == b["from_date"] and not a["is_current"]


def test_an_extract_without_users_closes_nobody(spark):
    held = spark.createDataFrame([], DIM_USERS)
    keyless = spark.createDataFrame([(None, "x", "X", None)], STG_USERS)
    with pytest.raises(scd2.MergeRejected):
        scd2.close_deleted_users(held, keyless, "2024-05-01T00:00:00Z")
