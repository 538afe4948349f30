"""Event type folding and daily activity on rows built here (made-up events)."""

from datetime import datetime

from pyspark.sql import functions as F

from socialmart.operators import events
from socialmart.operators.events import daily_activity
from socialmart.schemas import APP_EVENTS


def test_raw_variants_fold_into_one_type(spark):
    t = datetime(2024, 3, 1, 10, 0)
    rows = [(1, "view_post", 7, 1, "{}", t), (2, " View-Post ", 8, 1, None, t),
            (2, " View-Post ", 8, 1, None, t), (3, "VIEW POST", None, 1, "", t),
            (None, "view_post", 9, 1, "{", t), (4, None, 7, None, None, t),
            (5, "  ", 7, None, None, t), (6, "login", 7, None, None, None)]
    out = {(r["event_type"]): (r["events"], r["users"])
           for r in daily_activity(spark.createDataFrame(rows, APP_EVENTS)).collect()}
    assert out == {"view_post": (3, 3), None: (2, 1)}


def test_days_are_utc_days_in_any_session_time_zone(spark):
    from datetime import timezone

    from pyspark.sql import functions as F

    from socialmart.operators.events import utc_day

    t = datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", z)
            df = spark.createDataFrame([(1, "login", 7, None, None, t)], APP_EVENTS)
            assert str(df.select(utc_day(F.col("created_at"))).first()[0]) == "2024-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_white_space_around_an_event_type_is_folded_away(spark):
    rows = spark.createDataFrame([("search\t",), (" \nLike-Post ",), ("\t",)], "t string")
    got = [r[0] for r in rows.select(events.normalized_event_type(F.col("t"))).collect()]
    assert got == ["search", "like_post", None]


def test_metadata_states_and_members(spark):
    # Made-up metadata texts, some deliberately broken.
    texts = {'{"device":"a\\u00e9 ","ms":7,"Query":"x","n":{"ms":1}}': ("ok", "a\u00e9 ", 7), ' {} \n': ("ok", None, None),
             '{"device":null,"ms":12}': ("ok", None, 12), '{"device":"b"} x': ("malformed", None, None),
             '{"device":"b"}{"ms":1}': ("malformed", None, None), '{"device":"b"},{"ms":1}': ("malformed", None, None),
             '{"device":"b"}] x': ("malformed", None, None), '{"device":"b"}} x': ("malformed", None, None),
             '{"device":"b': ("malformed", None, None), "[1]": ("malformed", None, None), "null": ("malformed", None, None),
             "5": ("malformed", None, None), " \t": ("missing", None, None), "": ("missing", None, None)}
    rows = [(i, "view", 1, 1, t, None) for i, t in enumerate(texts)] + [(99, "view", 1, 1, None, None)]
    table = spark.createDataFrame(rows, "id long, event_type string, user_id long, target_id long, metadata string, created_at timestamp")
    got = {r.metadata: (r.state, r.device, r.ms) for r in events.typed_metadata(table).collect()}
    assert got == {**texts, None: ("missing", None, None)}
