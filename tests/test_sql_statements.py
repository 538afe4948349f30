"""Every query with a stateable result equals its DuckDB statement, on regular and odd data."""

import pytest

from socialmart.plans import runs
from socialmart.plans.sql import statement, statements
from tests.compare import bag_diff, duck, duck_rows, spark_rows

RUNS = {name: getattr(runs, name) for name in statements() if hasattr(runs, name)}
RUNS["weighted_score"] = runs.weighted_score_report


def test_every_statement_has_a_query():
    assert set(statements()) <= set(RUNS)


@pytest.mark.parametrize("name", sorted(RUNS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_equals_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = RUNS[name](spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), statement(name), df.columns)
    assert bag_diff(got, want) == ""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merge_equals_sql_without_ids(spark, request, which):
    root = request.getfixturevalue(which)
    df = runs.scd2_merge(spark, root)
    cols = [c for c in df.columns if c != "id"]
    got = spark_rows(df, cols)
    want = duck_rows(duck(root), statement("scd2_merge_values"), cols)
    assert bag_diff(got, want) == ""


def test_ordered_results_keep_their_order(spark, sf001):
    ranked = runs.order_by_score(spark, sf001).collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    scores = [r["engagement_score"] for r in ranked]
    assert scores == sorted(scores, reverse=True)
    top = runs.user_engagement(spark, sf001).collect()
    keys = [(-r["engagement_score"], r["user_id"] is None, r["user_id"]) for r in top]
    assert keys == sorted(keys)
