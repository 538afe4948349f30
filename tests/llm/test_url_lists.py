"""Dated host lists on made-up captures."""

from datetime import datetime

from socialmart.llm.url_lists import judge_captures


def test_entries_count_while_they_are_active(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = spark.createDataFrame([("Bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False), ("sub.bad.example", "adult", day(8), True), (None, "spam", day(1), True)], "host string, category string, dated_at timestamp, listed boolean")
    captures = spark.createDataFrame([(1, "http://bad.example/a", day(4)), (2, "http://u@BAD.example.:80/a", day(5)), (3, "https://sub.bad.example", day(9)), (4, "http://www.bad.example", day(10)), (5, None, day(9)), (6, "no url", day(9)), (7, "http://bad.example", None)], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: (r.blocked, r.listed_host) for r in judge_captures(captures, entries).collect()}
    assert got == {1: (False, None), 2: (True, "bad.example"), 3: (True, "sub.bad.example"), 4: (False, None), 5: (False, None), 6: (False, None), 7: (False, None)}
    assert judge_captures(captures.where("false"), entries).count() == 0
