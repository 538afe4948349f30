"""Attention streamed in several batches, with made-up rows that repeat, come late or lack values."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from socialmart.operators.trending import ATTENTION, TrendRule, trending
from socialmart.schemas import COMMENTS, LIKES
from socialmart.session import new_run_dir
from socialmart.streaming.sources import read_stream
from socialmart.streaming.trending import ATTENTION_TABLE, LATE_TABLE, follow_attention
from tests.compare import shuffled_rows, spark_rows

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def like(i, hours, post=1):
    return (i, 9, post, NOON + timedelta(hours=hours))


def feed(spark, batches, wh, root, **how):
    """Stream the likes of each batch in a run of its own, from one checkpoint."""
    spark.createDataFrame([], COMMENTS).write.mode("ignore").parquet(f"{root}/comments.parquet")
    for rows in batches:
        spark.createDataFrame(rows, LIKES).coalesce(1).write.mode("append").parquet(f"{root}/likes.parquet")
        query = follow_attention(read_stream(spark, root, "likes", LIKES), read_stream(spark, root, "comments", COMMENTS),
                                 wh, f"{root}/progress", **how)
    return query


def test_late_rows_are_reported_and_old_state_goes(spark, warehouse):
    batches = [[like(i, 0) for i in range(50)], [like(100, 72)], [like(101, 1), like(102, 2), like(103, 71), like(103, 71)], [like(104, 73)]]
    query = feed(spark, batches, warehouse, new_run_dir(spark, "trending"), delay="2 hours")
    assert sum(r.late_rows for r in warehouse.read(LATE_TABLE).collect()) == 2
    stored = {r.hour.timestamp(): r.points for r in warehouse.read(ATTENTION_TABLE).collect()}
    assert set(stored) == {(NOON + timedelta(hours=h)).timestamp() for h in (0, 71, 72, 73)}
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 3


def test_batches_and_their_order_change_nothing(spark, warehouse):
    from socialmart.sources import Warehouse

    rows = [like(i, i % 31 / 3, i % 13) for i in range(120)] + [(None, 1, 1, NOON), (1, 1, None, NOON), (1, 1, 1, None)]
    other = Warehouse(spark, new_run_dir(spark, "test"))
    feed(spark, [rows], warehouse, new_run_dir(spark, "trending"))
    feed(spark, [rows[60:], rows[:80]], other, new_run_dir(spark, "trending"))
    rule = TrendRule(k=4)
    once, twice = (spark_rows(trending(w.read(ATTENTION_TABLE), rule)) for w in (warehouse, other))
    assert sorted(once) == sorted(twice) and len({r[0] for r in once}) == 11 + 23
    late = NOON + timedelta(hours=20)
    recent = spark_rows(trending(other.read(ATTENTION_TABLE), rule, first_hour=late))
    assert sorted(recent) == sorted(r for r in once if r[0][1] >= late.timestamp() * 1_000_000)


def test_no_attention_gives_no_lists(spark):
    assert trending(spark.createDataFrame([], ATTENTION), TrendRule()).count() == 0


def test_fading_posts_are_not_shuffled_again_for_every_hour(spark):
    stored = spark.createDataFrame([(NOON, post, Decimal(post)) for post in range(1, 3001)], ATTENTION)
    lists, rows = shuffled_rows(spark, lambda: trending(stored, TrendRule()).collect())
    assert {(r.hour.timestamp() - lists[0].hour.timestamp()) % 3600 for r in lists} == {0} and len(lists) == 240
    assert all(r.post_id == 3001 - r.rank for r in lists)
    assert rows < 3 * 3000


def test_quiet_hours_list_every_post_that_still_counts(spark):
    rows = [(NOON + timedelta(hours=h), post, Decimal(points)) for h, post, points in [(0, 1, 8), (0, 2, 4), (3, 2, 1), (3, 3, 1), (5, 1, 1), (30, 4, 1)]]
    rule = TrendRule(half_life=1, hours=6, k=3)
    want = {}
    for h in range(40):
        left = {}
        for at, post, points in rows:
            age = h - (at - NOON) // timedelta(hours=1)
            if 0 <= age < 6:
                left[post] = left.get(post, 0) + float(points) / 2**age
        want |= {(h, rank): item for rank, item in enumerate(sorted(left.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    got = trending(spark.createDataFrame(rows, ATTENTION), rule).collect()
    assert {((r.hour.timestamp() - NOON.timestamp()) // 3600, r.rank): (r.post_id, r.score) for r in got} == want
