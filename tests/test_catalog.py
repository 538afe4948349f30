"""Tables published by name, and writes through a connector that stands in for an outside warehouse."""

import glob
import json
import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from socialmart.plans import jobs, runs
from socialmart.schemas import LIKES
from socialmart.session import new_run_dir
from socialmart.sources import Catalog, Connector
from tests.compare import duck


@pytest.fixture()
def catalog(spark):
    out = Catalog(spark, f"test_{uuid.uuid4().hex}")
    out.create_namespace(new_run_dir(spark, "catalog"))
    return out


def test_published_tables_hold_the_source_rows(spark, odd):
    got = {(r.table_name, r.column_name): r for r in runs.warehouse_publish(spark, odd).collect()}
    con = duck(odd)
    assert {t for t, _ in got} == set(jobs.PUBLISHED)
    for name, table in {"posts": "posts", "likes": "likes", "comments": "comments", "events": "app_events", "dim_users": "dim_users"}.items():
        for i, column in enumerate(con.sql(f"SELECT * FROM {table}").columns, 1):
            r = got[name, column]
            assert (r.position, r.row_count, r.non_null) == (i, *con.sql(f"SELECT count(*), count({column}) FROM {table}").fetchall()[0])
    assert got["users_raw", "id"].row_count == 0
    assert got["user_engagement_metrics", "user_id"].row_count == runs.user_engagement(spark, odd).count()


def test_publishing_again_adds_activity_and_replaces_the_rest(spark, sf0001):
    space = f"test_{uuid.uuid4().hex}"
    catalog = Catalog(spark, space)
    where = new_run_dir(spark, "catalog")
    jobs.publish(spark, sf0001, catalog, runs.LAST_LOAD, where)
    once = {t: catalog.read(t).count() for t in jobs.PUBLISHED}
    scores = sorted(catalog.read("user_engagement_metrics").collect(), key=str)
    jobs.publish(spark, sf0001, catalog, runs.LAST_LOAD, where)
    activity = {"comments", "events", "likes", "posts"}
    assert {t: catalog.read(t).count() for t in jobs.PUBLISHED} == {t: n * (1 + (t in activity)) for t, n in once.items()}
    assert sorted(catalog.read("user_engagement_metrics").collect(), key=str) == scores


def test_columns_are_matched_by_name(spark, catalog):
    catalog.create("given_likes", LIKES)
    turned = spark.createDataFrame([(5, 7, 1)], "post_id int, user_id bigint, id bigint")
    catalog.append(turned, "given_likes")
    catalog.append(turned, "given_likes")
    catalog.create("given_likes", LIKES)
    assert [tuple(r) for r in catalog.read("given_likes").collect()] == [(1, 7, 5, None)] * 2
    catalog.overwrite(turned, "given_likes")
    assert catalog.read("given_likes").count() == 1 and catalog.read("given_likes").schema == LIKES
    catalog.replace(turned, "given_likes")
    assert catalog.read("given_likes").columns == ["post_id", "user_id", "id"]


def outside_warehouse():
    """A made-up warehouse: each task of a write leaves one file of rows for the named table."""
    class Writer(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.options, self.kind = options, "new" if overwrite else "added"

        def write(self, rows):
            name = f"{self.options['account']}/{self.options['dbtable']}.{self.kind}.{uuid.uuid4().hex}"
            with open(name, "w") as f:
                json.dump([list(r) for r in rows], f)
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            for name in glob.glob(f"{self.options['account']}/{self.options['dbtable']}.*"):
                with open(name) as f:
                    yield from map(tuple, json.load(f))

    class Outside(DataSource):
        @classmethod
        def name(cls):
            return "outside"

        def schema(self):
            return "id bigint, word string"

        def writer(self, schema, overwrite):
            return Writer(self.options, overwrite)

        def reader(self, schema):
            return Reader(self.options)

    return Outside


def test_any_connector_takes_its_options_table_and_mode(spark, tmp_path):
    spark.dataSource.register(outside_warehouse())
    target = Connector("outside", {"account": str(tmp_path)})
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, word string")
    target.write(rows, "words")
    target.write(rows, "words", "overwrite")
    assert {p.name.split(".")[1] for p in tmp_path.iterdir()} == {"added", "new"}
    assert sorted(map(str, target.read(spark, "words").collect())) == sorted(map(str, rows.collect() * 2))
