"""Influence of users by who engages with their posts.

A user backs the authors of the posts that they comment on or like. Each user's influence is passed
on in equal parts to those they back; what users who back nobody hold is shared by all. Rounds of
passing on are repeated, each written before the next, until no influence changes any more.

Plan shape: repeated likes are removed before they meet the posts, backers are summed before the
shuffle by author, and posts or users with a large part of all rows are joined by broadcast, so neither
a viral post nor a busy account is gathered in one task. Who backs whom is dealt by user once, and
users stay dealt so; a round shuffles nothing but the influence that is passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.operators.buckets import dealt_tables
from socialmart.operators.skew import SHARES, join_unique
from socialmart.session import written

#: About so many links share a bucket.
BUCKET = 250_000


def backings(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Each pair of ``user_id`` and ``backed`` once: the user engaged with a post of the other.

    A post belongs to every author stored under its id. Nobody backs themselves; engagement with
    unknown posts and by unknown users backs nobody.
    """
    given = (comments.select(F.col("author_id").alias("user_id"), "post_id")
             .unionByName(likes.select("user_id", "post_id")).dropna().distinct())
    given = written(given, "engagement")
    authors = posts.select(F.col("id").alias("post_id"), "author_id").dropna().groupBy("post_id").agg(F.collect_set("author_id").alias("authors"))
    counts = given.groupBy("post_id").agg(F.count("*").alias("given"))
    met = join_unique(given, written(authors.join(counts, "post_id"), "post-authors"), ["post_id"], "given")
    return met.select("user_id", F.explode("authors").alias("backed")).where("user_id != backed").distinct()


def influence_rank(posts: DataFrame, comments: DataFrame, likes: DataFrame, damping: float = 0.85,
                   tolerance: float = 1e-10, most_rounds: int = 500) -> DataFrame:
    """Every user who posted, commented or liked, with ``backers`` and ``influence``.

    ``influence`` sums to 1. A part of ``1 - damping`` is shared by all users alike. Rounds end when no
    user's influence changes by more than ``tolerance`` of itself.
    """
    actors = [posts.select(F.col("author_id").alias("user_id")), comments.select(F.col("author_id").alias("user_id")), likes.select("user_id")]
    users = actors[0].unionByName(actors[1]).unionByName(actors[2]).dropna().distinct()
    links = written(backings(posts, comments, likes), "backings")
    total = links.count()
    backed = links.groupBy("user_id").agg(F.count("*").alias("backs"))
    backers = links.groupBy(F.col("backed").alias("user_id")).agg(F.count("*").alias("backers"))
    users = users.join(backed, "user_id", "left").join(backers, "user_id", "left").fillna(0, ["backs", "backers"])
    users = written(users, "influence-users")
    n = users.count()
    # Users without backers always have the same, lowest influence. So what they pass on is a fixed multiple of it.
    lone = users.where("backs > 0 and backers = 0").select("user_id", "backs", (1 / F.col("backs")).alias("part"))
    fixed = join_unique(links, lone, ["user_id"], "backs", total).groupBy(F.col("backed").alias("user_id")).agg(F.sum("part").alias("fixed"))
    givers = users.where("backs > 0 and backers > 0").select("user_id", "backs")
    most, buckets = total // SHARES, total // BUCKET + 1
    busy = F.broadcast(givers.where(F.col("backs") > most).select("user_id"))
    busy_links = written(links.join(busy, "user_id", "left_semi"), "busy-backings")
    with dealt_tables(links.sparkSession, "user_id", buckets) as dealt:
        links = dealt(links.join(givers.where(F.col("backs") <= most), "user_id", "left_semi").repartition(buckets, "user_id"), "backings")
        state = users.join(fixed, "user_id", "left").fillna(0.0, ["fixed"]).withColumn("influence", F.lit(1.0 / max(n, 1)))
        state = dealt(state.repartition(buckets, "user_id"), "influence")
        lowest, idle = 1.0 / max(n, 1), users.where("backs = 0").count() / max(n, 1)
        for _ in range(most_rounds):
            parts = state.where("backs > 0 and backers > 0").select("user_id", "backs", (F.col("influence") / F.col("backs")).alias("part"))
            passed = (links.join(parts.where(F.col("backs") <= most), "user_id").select("backed", "part")
                      .unionByName(busy_links.join(F.broadcast(parts.where(F.col("backs") > most)), "user_id").select("backed", "part"))
                      .groupBy(F.col("backed").alias("user_id")).agg(F.sum("part").alias("passed")))
            shared = (1 - damping + damping * idle) / max(n, 1)
            new = shared + damping * (F.coalesce("passed", F.lit(0.0)) + lowest * F.col("fixed"))
            # A merge join leaves the users in their buckets.
            moved = state.join(passed.repartition(buckets, "user_id").hint("merge"), "user_id", "left")
            state = dealt(moved.select("user_id", "backs", "backers", "fixed", new.alias("influence"), (F.abs(new - F.col("influence")) / new).alias("change")), "influence")
            lowest = shared
            idle, change = state.agg(F.coalesce(F.sum(F.when(F.col("backs") == 0, F.col("influence"))), F.lit(0.0)), F.coalesce(F.max("change"), F.lit(0.0))).first()
            if change <= tolerance:
                break
        return written(state.select("user_id", "backers", "influence"), "influence-rank")
