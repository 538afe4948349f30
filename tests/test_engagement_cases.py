"""Hand-worked engagement scores over a small history built here (made-up users)."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from socialmart.operators import engagement as eng
from socialmart.schemas import COMMENTS, LIKES, POSTS
from tests.test_scd2_cases import DAY1, DAY2, T1, T2, empty_dim, merge

AS_OF = datetime(2024, 2, 2, tzinfo=timezone.utc)


def facts(spark):
    posts = spark.createDataFrame(
        [(1, "a", 1, None), (2, "b", 1, None), (3, "c", 2, None), (4, "d", 7, None),
         (5, "e", 99, None), (6, "f", None, None)], POSTS)
    comments = spark.createDataFrame(
        [(1, "x", 1, 3, None), (2, "x", 2, 1, None), (3, "x", 2, 1, None), (4, "x", 3, 1, None),
         (5, "x", 3, 404, None), (None, "x", 4, 1, None)], COMMENTS)
    likes = spark.createDataFrame(
        [(1, 1, 3, None), (2, 1, 3, None), (3, 1, 4, None), (4, 2, 1, None), (5, 8, 1, None)], LIKES)
    return posts, comments, likes


def dim(spark):
    return merge(spark, merge(spark, empty_dim(spark), DAY1, T1), DAY2, T2)


def scores(df):
    return {r["user_id"]: (r["total_posts"], r["total_comments"], r["total_likes"],
                           r["engagement_score"]) for r in df.collect()}


EXPECTED = {1: (2, 1, 3, 31), 2: (1, 2, 1, 22), 3: (0, 2, 0, 10), 7: (1, 0, 0, 10),
            8: (0, 0, 1, 2), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0), 6: (0, 0, 0, 0),
            9: (0, 0, 0, 0), 10: (0, 0, 0, 0)}


def test_hand_worked_scores(spark):
    p, c, l = facts(spark)
    out = eng.user_engagement(dim(spark), eng.standard_activities(p, c, l), AS_OF)
    rows = out.collect()
    assert len(rows) == 10
    assert scores(out) == EXPECTED
    assert [r["user_id"] for r in rows[:4]] == [1, 2, 3, 7]
    assert {r["calculated_at"] for r in rows} == {AS_OF.replace(tzinfo=None)}


def test_reloaded_facts_and_repeated_dimension_rows_change_nothing(spark):
    p, c, l = facts(spark)
    d = dim(spark)
    doubled = eng.standard_activities(p.unionAll(p), c.unionAll(c), l.unionAll(l))
    d2 = d.unionAll(d.where("is_current"))
    assert scores(eng.user_engagement(d2, doubled, AS_OF)) == EXPECTED


def test_approximate_scores_are_exact_for_small_counts(spark):
    p, c, l = facts(spark)
    out = eng.engagement_approx(dim(spark), eng.standard_activities(p, c, l), AS_OF)
    assert scores(out) == EXPECTED


def test_approximate_counts_hold_the_error_target(spark):
    # One heavy actor per size, each with many repeated rows.
    ids = spark.range(0, 600_000).select(
        (F.col("id") % 40).alias("user_id"), F.col("id").alias("id"))
    sized = ids.where(F.col("id") < (F.col("user_id") + 1) * 15_000)
    likes = sized.select("id", "user_id", F.lit(1).cast("bigint").alias("post_id"),
                         F.lit(None).cast("timestamp").alias("created_at"))
    likes = likes.unionAll(likes)
    acts = [eng.Activity("likes", likes, "user_id")]
    exact = {r["user_id"]: r["total_likes"] for r in eng.activity_counts(acts).collect()}
    approx = {r["user_id"]: r["total_likes"] for r in eng.approx_activity_counts(acts).collect()}
    assert set(exact) == set(approx)
    big = [u for u, n in exact.items() if n >= 100]
    within = [u for u in big if abs(approx[u] - exact[u]) <= 0.05 * exact[u]]
    assert len(within) >= 0.95 * len(big)
    assert all(approx[u] == n for u, n in exact.items() if n < 100)


def test_top_k_is_a_prefix_of_the_full_order(spark):
    p, c, l = facts(spark)
    full = eng.user_engagement(dim(spark), eng.standard_activities(p, c, l), AS_OF, ordered=False)
    top = eng.engagement_top_k(full, 3).collect()
    ranked = eng.order_by_score(full).collect()
    assert [r["user_id"] for r in top] == [r["user_id"] for r in ranked[:3]]
    assert [r["rank"] for r in ranked] == list(range(1, 11))


def test_approximate_engagement_on_the_tables(spark, sf001):
    from socialmart.plans import runs

    exact = {(r["user_id"], r["username"], r["display_name"]): r
             for r in runs.user_engagement(spark, sf001).collect()}
    approx = {(r["user_id"], r["username"], r["display_name"]): r
              for r in runs.engagement_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for col in ("total_posts", "total_comments", "total_likes"):
        big = [k for k, r in exact.items() if r[col] >= 100]
        close = [k for k in big if abs(approx[k][col] - exact[k][col]) <= 0.05 * exact[k][col]]
        assert len(close) >= 0.95 * len(big)
        assert all(approx[k][col] == r[col] for k, r in exact.items() if r[col] < 100)


def test_engagement_history_matches_a_plain_count(spark, odd):
    from collections import defaultdict

    from socialmart.plans import jobs, runs

    hist = runs.scd2_replay(spark, odd)
    days = jobs.extract_days(runs.source_table(spark, odd, "user_snapshots"))
    acts = runs.source_activities(spark, odd)
    got = eng.engagement_history(hist, acts, days)
    micros = lambda c: F.unix_micros(F.col(c))
    h = hist.select("user_id", "username", "display_name", micros("from_date").alias("f"),
                    micros("to_date").alias("t")).collect()
    first = {}
    for a in acts:
        for r in a.df.select(F.col(a.actor).alias("u"), "id", micros("created_at").alias("c")).collect():
            if r["u"] is None or r["id"] is None or r["c"] is None:
                continue
            k = (a.name, r["u"], r["id"])
            first[k] = min(first.get(k, r["c"]), r["c"])
    want = set()
    for d in days:
        dm = int(d.timestamp() * 1_000_000)
        users = {(r["user_id"], r["username"], r["display_name"]) for r in h
                 if r["f"] <= dm and (r["t"] is None or dm < r["t"])}
        n = defaultdict(int)
        for (name, u, _), c in first.items():
            if c < dm:
                n[(name, u)] += 1
        for u in users:
            p, c, l = n[("posts", u[0])], n[("comments", u[0])], n[("likes", u[0])]
            want.add((dm, *u, p, c, l, 10 * p + 5 * c + 2 * l))
    rows = got.select(micros("as_of").alias("d"), "user_id", "username", "display_name",
                      "total_posts", "total_comments", "total_likes", "engagement_score").collect()
    assert len(rows) == len(want)
    assert {tuple(r) for r in rows} == want
