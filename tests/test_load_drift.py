"""Distances between daily loads against comparing all their values."""

from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timezone

from socialmart.operators import drift
from socialmart.plans import runs
from socialmart.schemas import LIKES
from tests.compare import duck

MEASURES = {"posts": {"content": "length(content)", "author_id": "author_id"},
            "comments": {"content": "length(content)", "author_id": "author_id", "post_id": "post_id"},
            "likes": {"user_id": "user_id", "post_id": "post_id"},
            "app_events": {"event_type": "encode(event_type)", "user_id": "user_id", "target_id": "target_id", "metadata": "length(metadata)"}}


def largest_gap(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b})


def test_equals_comparing_all_values(spark, odd):
    con, want = duck(odd), {}
    for table, columns in MEASURES.items():
        for column, measure in columns.items():
            loads = defaultdict(list)
            for day, value in con.sql(f"SELECT CAST(created_at AS DATE), {measure} FROM {table} WHERE created_at IS NOT NULL").fetchall():
                loads[day].append(value)
            days = sorted(loads)
            for before, day in zip(days, days[1:]):
                a, b = ([v for v in loads[d] if v is not None] for d in (day, before))
                gap = largest_gap(a, b) if a and b else None
                want[table, column, day] = (len(loads[day]), len(loads[day]) - len(a), gap, gap and 1.95 * (1 / len(a) + 1 / len(b)) ** 0.5)
    got = {(r.table_name, r.column_name, r.day): r for r in runs.load_drift(spark, odd).collect()}
    assert set(got) == set(want)
    for key, (rows, nulls, gap, limit) in want.items():
        r = got[key]
        assert (r.row_count, r.nulls, r.distance is None, r.shifted is None) == (rows, nulls, gap is None, gap is None), key
        if gap is not None:
            assert abs(r.distance - gap) < 0.002, key
            assert r.shifted == (gap > limit) or abs(gap - limit) < 0.002, key


def test_only_the_column_that_moved_is_reported(spark):
    """Made-up likes: from one day to the next the same users turn to other posts."""
    rows = [(i, i % 900, i % 50 + 30 * day, datetime(2024, 3, 1 + day, 9, tzinfo=timezone.utc)) for day in (0, 1) for i in range(3000)]
    tables = {"likes": spark.createDataFrame(rows, LIKES)}
    out = drift.load_drift(drift.load_counts(tables), drift.load_values(tables)).collect()
    assert {r.column_name: r.shifted for r in out} == {"user_id": False, "post_id": True}
