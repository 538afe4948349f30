"""Random small histories and extracts: the Spark merge equals the plain-Python rules.

Names and values are made up for the tests.
"""

from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from socialmart.operators import scd2
from socialmart.schemas import DIM_USERS, STG_USERS
from tests import bruteforce

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
NAMES = st.sampled_from([None, "a", "A", "a ", "b"])
KEYS = st.one_of(st.none(), st.integers(1, 6))
ROW = st.tuples(KEYS, NAMES, NAMES, st.sampled_from([T0, T0 + timedelta(days=1), None]))
EXTRACT = st.lists(ROW, max_size=12)

COLS = ["user_id", "username", "display_name", "created_at", "from_date", "to_date", "is_current"]


def _bag(rows):
    return Counter(tuple(r[c] for c in COLS) for r in rows)


def _py(rows):
    out = []
    for u, un, dn, c in rows:
        out.append({"user_id": u, "username": un, "display_name": dn,
                    "created_at": None if c is None else c.replace(tzinfo=None)})
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(day1=EXTRACT, day2=EXTRACT, null_safe=st.booleans(), close_missing=st.booleans())
@example(day1=[(1, "a", "a", T0)], day2=[(None, "a", "a", T0)], null_safe=False, close_missing=True)
def test_merge_matches_rules(spark, day1, day2, null_safe, close_missing):
    t1, t2 = T0 + timedelta(days=10), T0 + timedelta(days=11)
    empty = spark.createDataFrame([], DIM_USERS)
    d1 = scd2.scd2_merge(empty, spark.createDataFrame(day1, STG_USERS), t1,
                         null_safe=null_safe).dimension
    d1 = spark.createDataFrame(d1.collect(), DIM_USERS)
    if close_missing and not day2:
        return
    d2 = scd2.scd2_merge(d1, spark.createDataFrame(day2, STG_USERS), t2, null_safe=null_safe,
                         close_missing=close_missing).dimension.collect()
    naive = lambda d: d.replace(tzinfo=None)
    exp1 = bruteforce.merge([], _py(day1), naive(t1), null_safe=null_safe)
    exp2 = bruteforce.merge(exp1, _py(day2), naive(t2), null_safe=null_safe,
                            close_missing=close_missing)
    assert _bag([r.asDict() for r in d2]) == _bag(exp2)
    ids = [r["id"] for r in d2]
    assert len(ids) == len(set(ids))
    # Merging the same extract again changes nothing (the quarantine aside).
    again = scd2.scd2_merge(spark.createDataFrame(d2, DIM_USERS),
                            spark.createDataFrame(day2, STG_USERS), t2, null_safe=null_safe,
                            close_missing=close_missing).dimension.collect()
    assert sorted(again, key=str) == sorted(d2, key=str)
