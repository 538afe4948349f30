"""Warehouse snapshots, loads and source reads."""

from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from socialmart.operators import facts
from socialmart.plans import jobs, runs
from socialmart.schemas import COMMENTS, LIKES, POSTS
from socialmart.sources.files import read_source_table
from socialmart.session import new_run_dir
from socialmart.sources import storage
from socialmart.sources.formats import TableFormat
from socialmart.sources.jdbc import Database, RangeSplit, range_predicates
from socialmart.sources.warehouse import TableNotFound, Warehouse
from tests.compare import shuffled_rows


def test_failed_overwrite_leaves_previous_snapshot(spark, sf0001, warehouse):
    posts = read_source_table(spark, sf0001, "posts", POSTS)
    warehouse.overwrite(posts, "posts")
    good = sorted(warehouse.read("posts").collect(), key=str)
    broken = posts.withColumn("content", F.raise_error(F.lit("write interrupted")))
    with pytest.raises(Exception):
        warehouse.overwrite(broken, "posts")
    assert sorted(warehouse.read("posts").collect(), key=str) == good


def test_overwrite_from_a_read_of_itself(spark, sf0001, warehouse):
    posts = read_source_table(spark, sf0001, "posts", POSTS)
    warehouse.append(posts, "posts")
    warehouse.append(posts, "posts")
    n = warehouse.read("posts").count()
    warehouse.overwrite(facts.fact_dedup(warehouse.read("posts")), "posts")
    assert warehouse.read("posts").count() == posts.distinct().count() < n


def test_append_matches_columns_by_name(spark, sf0001, warehouse):
    posts = read_source_table(spark, sf0001, "posts", POSTS)
    warehouse.create("posts")
    warehouse.append(posts.select("created_at", "author_id", "content", "id"), "posts")
    assert warehouse.read("posts").columns == ["id", "content", "author_id", "created_at"]
    assert sorted(warehouse.read("posts").collect(), key=str) == sorted(posts.collect(), key=str)


def test_missing_table(warehouse):
    with pytest.raises(TableNotFound):
        warehouse.read("nothing")


def test_replace_takes_the_result_schema(spark, warehouse):
    warehouse.replace(spark.range(3), "t")
    warehouse.replace(spark.range(2).select(F.col("id").cast("string").alias("s")), "t")
    assert warehouse.read("t").columns == ["s"] and warehouse.read("t").count() == 2


def test_load_twice_doubles_and_once_adds_nothing(spark, sf0001, warehouse):
    jobs.load_facts(spark, sf0001, warehouse, tables=("likes",))
    jobs.load_facts(spark, sf0001, warehouse, tables=("likes",))
    src = read_source_table(spark, sf0001, "likes")
    assert warehouse.read("likes").count() == 2 * src.count()
    wh2 = Warehouse(spark, new_run_dir(spark, "test-once"))
    jobs.load_facts(spark, sf0001, wh2, tables=("likes",), mode="once")
    n = wh2.read("likes").count()
    jobs.load_facts(spark, sf0001, wh2, tables=("likes",), mode="once")
    assert wh2.read("likes").count() == n == src.distinct().count()


def test_stage_users_missing_day_is_empty(spark, sf0001, warehouse):
    jobs.stage_users(spark, sf0001, warehouse, "1999-01-01")
    staged = warehouse.read("stg_users")
    assert staged.count() == 0
    assert staged.columns == ["user_id", "username", "display_name", "created_at"]


@pytest.mark.parametrize("lower,upper,n", [(0, 100, 4), (10, 12, 7), (5, 5, 3), (-50, 50, 1)])
def test_range_predicates_cover_every_row_once(spark, lower, upper, n):
    df = spark.range(-200, 300).select(
        F.when(F.col("id") % 17 == 0, None).otherwise(F.col("id")).alias("k"))
    preds = range_predicates(RangeSplit("k", lower, upper, n))
    total = sum(df.where(p).count() for p in preds)
    assert total == df.count()
    assert df.where(" OR ".join(preds)).count() == df.count()


@pytest.fixture()
def database(spark, odd, monkeypatch):
    """A stand-in for a database connection that answers from files and records its queries."""
    asked = []

    def stored(name):
        if name != "users":
            return spark.read.parquet(f"{odd}/{name}.parquet")
        # The users table is the latest extract, without its load time.
        users = spark.read.parquet(f"{odd}/user_snapshots.parquet")
        return users.where("as_of = timestamp'2024-05-04 00:00:00'").drop("as_of")

    def jdbc(reader, url, table, properties=None, predicates=None):
        asked.append((table, predicates))
        if table.startswith("("):
            inner = table[1:table.rindex(")")]
            name = inner.rsplit(" ", 1)[1]
            stored(name).createOrReplaceTempView(f"db_{name}")
            return spark.sql(inner.replace(f"FROM {name}", f"FROM db_{name}"))
        df = stored(table)
        return df if predicates is None else reduce(DataFrame.unionAll, [df.where(p) for p in predicates])

    monkeypatch.setattr(type(spark.read), "jdbc", jdbc)
    return Database("jdbc:stand-in", num_ranges=3), asked


def test_database_and_files_load_the_same(spark, odd, database):
    source, asked = database
    from_files = runs.source_load(spark, odd)
    from_database = runs.source_load(spark, source, users_table="users")
    assert sorted(from_database.collect()) == sorted(from_files.collect())
    assert {t: len(p) for t, p in asked if p}["likes"] == 3


def test_database_refresh_equals_refresh_from_files(spark, odd, database):
    out = []
    for source, users in ((odd, "user_snapshots"), (database[0], "users")):
        wh = Warehouse(spark, new_run_dir(spark, "test-source"))
        jobs.seed_table(spark, odd, wh, "dim_users")
        out.append(jobs.daily_refresh(spark, source, wh, "2024-05-04", users_table=users).collect())
    assert out[0] == out[1] and out[0]


def test_ranges_of_a_database_read_are_the_callers(spark, odd, database):
    source, asked = database
    whole = sorted(runs.jdbc_scan(spark, odd, "likes").collect(), key=str)
    got = runs.jdbc_partitioned_scan(spark, source, "likes", "user_id", 10, 50, num_ranges=4)
    assert sorted(got.collect(), key=str) == whole
    assert [table for table, _ in asked] == ["likes"] and len(asked[0][1]) == 4 and "user_id" in asked[0][1][0]


def test_failed_append_leaves_the_table_as_it_was(spark, warehouse):
    warehouse.append(spark.range(3), "t")
    with pytest.raises(Exception):
        warehouse.append(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id")), "t")
    assert sorted(r.id for r in warehouse.read("t").collect()) == [0, 1, 2]


# Texts made up to be hard on text formats.
HARD = [None, "", " ", " a ", '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "\r", ",", "\\N", "null", "#x", "e\u0301", "\u00e9", "\t", "\x00", "'"]


@pytest.mark.parametrize("name", ["parquet", "orc", "json", "csv"])
def test_every_format_gives_back_its_rows(spark, tmp_path, name):
    rows = [(i if i % 2 else None, text, None if text is None else datetime(1970 + i, 1, 1, 2, 3, 4, 567891))
            for i, text in enumerate(HARD)] + [(None, None, None)] * 2
    df = spark.createDataFrame(rows, "id long, content string, created_at timestamp")
    wh = Warehouse(spark, str(tmp_path), fmt=TableFormat(name, {"compression": "none"}))
    wh.append(df, "t")
    wh.append(df, "t")
    assert sorted(wh.read("t").collect(), key=str) == sorted(2 * df.collect(), key=str)
    wh.overwrite(df, "t")
    assert sorted(wh.read("t").collect(), key=str) == sorted(df.collect(), key=str)
    if name == "csv":
        with pytest.raises(Exception, match="cannot carry NULL"):
            wh.replace(df.select("content"), "t")
        assert wh.read("t").count() == df.count()


def test_unknown_format_and_mode_are_refused(warehouse):
    with pytest.raises(ValueError, match="unknown format"):
        TableFormat("xls")
    with pytest.raises(ValueError, match="export mode"):
        jobs.export_table(warehouse, "comments", warehouse, mode="merge")


def test_new_rows_shuffle_no_stored_text(spark):
    # Made-up rows: NULL and empty text differ, exact repeats count once.
    stored = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "id long, content string")
    source = spark.createDataFrame([(1, None), (1, None), (2, None), (3, "x"), (3, "y"), (None, None)], "id long, content string")
    fresh = facts.new_rows(source, stored)
    assert sorted(fresh.collect(), key=str) == sorted([(1, None), (3, "y"), (None, None)], key=str)


def test_new_rows_of_ids_and_times_are_compared_as_they_are(spark):
    # Made-up likes with missing values and repeats.
    noon = datetime(2024, 5, 1, 12)
    stored = spark.createDataFrame([(1, 2, 3, noon), (None, None, None, None), (4, 5, None, noon)], LIKES)
    source = spark.createDataFrame([(1, 2, 3, noon), (1, 2, 3, None), (1, 2, 3, None), (None, None, None, None),
                                    (4, 5, None, noon), (4, None, 5, noon)], LIKES)
    fresh = facts.new_rows(source, stored)
    assert sorted(fresh.collect(), key=str) == sorted([(1, 2, 3, None), (4, None, 5, noon)], key=str)
    assert "sha2" not in fresh._jdf.queryExecution().toString()


def test_first_load_shuffles_repeats_once(spark, tmp_path, warehouse):
    # Made-up comments: two rows, five hundred copies of each.
    rows = [(1, "x", 2, None, None), (None, None, None, None, None)] * 500
    spark.createDataFrame(rows, COMMENTS).coalesce(1).write.parquet(f"{tmp_path}/comments.parquet")
    _, shuffled = shuffled_rows(spark, lambda: jobs.load_fact_table(spark, str(tmp_path), warehouse, "comments", mode="once"))
    assert shuffled == 2
    jobs.load_fact_table(spark, str(tmp_path), warehouse, "comments", mode="once")
    assert sorted(warehouse.read("comments").collect(), key=str) == sorted(set(rows), key=str)


def test_values_with_different_texts_stay_apart_in_every_load(spark):
    source = spark.createDataFrame([(0.0, "x"), (-0.0, "x"), (0.0, "x")], "value double, content string")
    first = facts.new_rows(source, None)
    assert sorted(str(r.value) for r in first.collect()) == ["-0.0", "0.0"]
    assert facts.new_rows(source, first).count() == 0


def test_written_text_replaces_the_earlier_one(spark, tmp_path):
    storage.write_text(spark, f"{tmp_path}/mark", "1")
    storage.write_text(spark, f"{tmp_path}/mark", "22")
    assert storage.read_text(spark, f"{tmp_path}/mark") == "22"
    assert storage.list_names(spark, str(tmp_path)) == ["mark"] or storage.list_names(spark, str(tmp_path)) == [".mark.crc", "mark"]


def test_incremental_extract_then_nothing(spark, sf0001):
    out = runs.incremental_extract(spark, sf0001)
    mark = out.select("new_mark").distinct().collect()
    assert len(mark) == 1
    likes = read_source_table(spark, sf0001, "likes")
    assert facts.incremental_rows(likes, mark[0][0]).count() == 0


def test_conform_refuses_values_that_do_not_fit(spark):
    from socialmart.schemas import conform
    from pyspark.sql import types as T

    df = spark.createDataFrame([("12",), ("x",)], "id string")
    target = T.StructType([T.StructField("id", T.LongType())])
    with pytest.raises(Exception):
        conform(df, target).collect()
    assert conform(df.where("id = '12'"), target).collect()[0][0] == 12


def test_create_tables_keeps_history_unless_replaced(spark, sf0001, warehouse):
    made = warehouse.create_tables()
    assert len(made) == len(warehouse.declared)
    assert warehouse.read("dim_users").count() == 0
    jobs.seed_table(spark, sf0001, warehouse, "dim_users")
    n = warehouse.read("dim_users").count()
    warehouse.create_tables()
    assert warehouse.read("dim_users").count() == n > 0
    warehouse.create_tables(["dim_users"], replace=True)
    assert warehouse.read("dim_users").count() == 0
    warehouse.register_views(["dim_users"])
    assert spark.sql("SELECT count(*) FROM dim_users").first()[0] == 0


def test_increment_moves_the_mark_and_then_adds_nothing(spark, sf0001, warehouse):
    likes = read_source_table(spark, sf0001, "likes")
    first, mark = jobs.load_increment(spark, sf0001, warehouse, "likes")
    assert first.count() == likes.where("id IS NOT NULL").count()
    assert mark == likes.agg(F.max("id")).first()[0]
    again, mark2 = jobs.load_increment(spark, sf0001, warehouse, "likes")
    assert again.count() == 0 and mark2 == mark
    assert warehouse.read("likes").count() == first.count()


@pytest.mark.parametrize("n,k", [(1, 1), (10, 3), (120_001, 1), (120_001, 60_001), (120_001, 120_001)])
def test_kth_smallest_is_exact(spark, n, k):
    # Repeated values and NULLs in the column, in a scrambled order.
    df = spark.range(n).select(
        F.when(F.col("id") % 97 == 5, None).otherwise(F.floor(((F.col("id") * 7919) % n) / 3)).alias("x"))
    vals = sorted(r[0] for r in df.where("x IS NOT NULL").collect())
    if k <= len(vals):
        assert facts.kth_smallest(df, "x", k, small=1_000) == vals[k - 1]
    assert facts.lower_median(df, "x") == vals[(len(vals) + 1) // 2 - 1]


def test_conform_refuses_values_that_a_cast_would_change(spark):
    from socialmart.schemas import conform

    target = StructType([StructField("v", LongType())])
    for text in ("1.7D", "timestamp'2024-05-01 00:00:00.5'"):
        with pytest.raises(Exception, match="does not fit"):
            conform(spark.sql(f"SELECT {text} AS v"), target).collect()
    assert conform(spark.sql("SELECT 2.0D AS v"), target).collect()[0][0] == 2
