"""Rolling counts of active users from daily sketches, on made-up activity."""

from datetime import date

from pyspark.sql import functions as F

from socialmart.operators import active
from socialmart.plans import jobs


def activity(spark, start, users, day):
    return spark.range(start, start + users).select(F.col("id").alias("user_id"), F.lit(f"{day} 12:00:00Z").cast("timestamp").alias("created_at"))


def test_sketches_stay_close_to_exact_counts(spark):
    # 300,000 users, far beyond what a sketch keeps exactly; 100,000 come back a week later.
    tables = [activity(spark, 0, 200_000, "2024-03-01"), activity(spark, 100_000, 200_000, "2024-03-08")]
    rows = {r.day: r for r in active.rolling_users(active.daily_sketches(tables)).collect()}
    both = rows[date(2024, 3, 8)]
    for got, exact in ((both.active_7, 200_000), (both.active_28, 300_000), (both.returning_7, 100_000)):
        assert abs(got - exact) < 0.04 * 300_000
    assert len(rows) == 35 and rows[date(2024, 4, 4)].active_7 == 0


def test_late_and_repeated_loads_count_once(spark, warehouse):
    first, late = activity(spark, 0, 10, "2024-03-02"), activity(spark, 5, 10, "2024-03-02")
    jobs.add_active_users(warehouse, [first], "1")
    jobs.add_active_users(warehouse, [late, first], "2")
    jobs.add_active_users(warehouse, [late, first], "2")
    stored = warehouse.read(jobs.ACTIVE_TABLE)
    assert stored.count() == 2
    assert {(r.active_7, r.active_28) for r in active.rolling_users(stored).collect()} == {(15, 15), (0, 15)}


def test_no_activity_gives_no_days(spark):
    nobody = spark.createDataFrame([(None, None)], "user_id bigint, created_at timestamp")
    assert active.rolling_users(active.daily_sketches([nobody])).count() == 0
