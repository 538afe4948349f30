"""Queries whose results are not fixed by one statement: checked by their laws or by a
brute-force version."""

import pytest
from pyspark.sql import functions as F

from socialmart.plans import runs
from socialmart.plans.sql import statement
from socialmart.sources.files import read_source_table
from tests.compare import bag_diff, duck, duck_rows, spark_rows

OPENED = statement("scd2_merge_values").split("SELECT user_id, username, display_name, created_at, from_date,")[0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inserted_versions_are_the_merge_openings(spark, request, which):
    root = request.getfixturevalue(which)
    df = runs.scd2_insert(spark, root)
    cols = ["user_id", "username", "display_name", "created_at"]
    sql = OPENED + "SELECT user_id, username, display_name, created_at FROM opened"
    assert bag_diff(spark_rows(df, cols), duck_rows(duck(root), sql, cols)) == ""
    assert df.where("is_current AND to_date IS NULL").count() == df.count()
    dim_ids = {r[0] for r in read_source_table(spark, root, "dim_users").select("id").collect()}
    ids = [r[0] for r in df.select("id").collect()]
    assert len(set(ids)) == len(ids) and not set(ids) & dim_ids


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_surrogate_keys_laws(spark, request, which):
    root = request.getfixturevalue(which)
    a = runs.surrogate_keys(spark, root)
    b = runs.surrogate_keys(spark, root)
    rows = a.collect()
    ids = [r["id"] for r in rows]
    dim_ids = {r[0] for r in read_source_table(spark, root, "dim_users").select("id").collect()}
    assert None not in ids and len(set(ids)) == len(ids) and not set(ids) & dim_ids
    assert sorted(rows, key=str) == sorted(b.collect(), key=str)
    staged = runs.staged_at(spark, root, runs.FIRST_LOAD).where("user_id IS NOT NULL").distinct()
    assert len(rows) == staged.count()


def test_column_defaults_on_the_tables(spark, odd):
    out = runs.column_defaults(spark, odd)
    src = runs.staged_at(spark, odd, runs.LAST_LOAD)
    assert out.count() == src.count()
    assert out.select("id").distinct().count() == out.count()
    assert out.where("to_date IS NOT NULL OR NOT is_current").count() == 0
    cols = ["user_id", "username", "display_name", "created_at"]
    assert sorted(out.select(cols).collect(), key=str) == sorted(src.select(cols).collect(), key=str)


def test_preview_is_the_first_rows_in_order(spark, odd):
    got = runs.preview(spark, odd).collect()
    rows = read_source_table(spark, odd, "user_snapshots").collect()

    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in
                     (r["as_of"], r["id"], r["username"], r["display_name"], r["created_at"]))
    assert [tuple(r) for r in got] == [tuple(r) for r in sorted(rows, key=key)[:20]]
