"""Groups of accounts that like the same posts within minutes of each other, again and again.

An account stays under suspicion as long as enough of its likes are in step with those of other
suspects. Accounts that fail are taken out, which may make others fail, until nothing changes.

Likes of a post are cut into slabs of time as long as the window. All likes in a slab are in step with
each other, and of the slabs beside it only the few accounts nearest in time matter. So a slab is
summed up by a few accounts, however viral its post, and no two likes are ever paired.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmart.operators.graph import components
from socialmart.operators.skew import join_unique
from socialmart.session import written

SLAB = ["post_id", "slab"]


@dataclass(frozen=True)
class LockstepRule:
    """A like is in step if ``others`` other accounts liked the post within ``minutes``; an account
    needs such likes on ``posts`` posts."""

    minutes: int = 10
    others: int = 2
    posts: int = 3

    @property
    def micros(self) -> int:
        return self.minutes * 60_000_000


def _nearest(spans: DataFrame, order: Column, time: str, name: str, most: int) -> DataFrame:
    """Each slab's first ``most`` accounts in ``order``, with their ``time``."""
    rank = F.row_number().over(Window.partitionBy(*SLAB).orderBy(order, "user_id"))
    few = spans.withColumn("_rank", rank).where(F.col("_rank") <= most)
    return few.groupBy(*SLAB).agg(F.collect_list(F.struct("user_id", F.col(time).alias("t"))).alias(name))


def likes_in_step(likes: DataFrame, rule: LockstepRule) -> DataFrame:
    """The likes (``post_id``, ``slab``, ``user_id``, ``t``) that are in step with others of the same table."""
    spans = likes.groupBy(*SLAB, "user_id").agg(F.min("t").alias("a"), F.max("t").alias("b"))
    # One account more than needed, since an account is no other to itself.
    first = _nearest(spans, F.col("a").asc(), "a", "first", rule.others + 1)
    last = _nearest(spans, F.col("b").desc(), "b", "last", rule.others + 1)
    size = likes.groupBy(*SLAB).agg(F.count("*").alias("likes"))
    own = written(size.join(first, SLAB).join(last, SLAB), "slabs")
    before = own.select("post_id", (F.col("slab") + 1).alias("slab"), F.col("last").alias("before"))
    after = own.select("post_id", (F.col("slab") - 1).alias("slab"), F.col("first").alias("after"))
    around = written(own.drop("last").join(before, SLAB, "left").join(after, SLAB, "left"), "slabs-around")
    near = [F.col("first"), F.filter("before", lambda o: o["t"] >= F.col("t") - rule.micros), F.filter("after", lambda o: o["t"] <= F.col("t") + rule.micros)]
    accounts = F.concat(*(F.coalesce(F.transform(o, lambda x: x["user_id"]), F.array().cast("array<bigint>")) for o in near))
    others = F.size(F.array_except(accounts, F.array("user_id")))
    return join_unique(likes, around, SLAB, "likes").where(others >= rule.others).select(likes.columns)


def _links(likes: DataFrame, in_step: DataFrame) -> DataFrame:
    """Pairs of accounts that connect all accounts with a like near one in step.

    A slab with a like in step connects all its accounts, so each links to one of them, and so do accounts
    of the slabs beside it that are near its first or last like in step.
    """
    spans = written(likes.groupBy(*SLAB, "user_id").agg(F.min("t").alias("a"), F.max("t").alias("b")), "spans")
    counts = spans.groupBy(*SLAB).agg(F.count("*").alias("accounts"))
    hubs = in_step.groupBy(*SLAB).agg(F.min("user_id").alias("hub"), F.min("t").alias("low"), F.max("t").alias("high"))
    hub = F.struct("hub", "low", "high")
    moved = [hubs.select("post_id", (F.col("slab") + by).alias("slab"), F.lit(by).alias("by"), hub.alias("h")) for by in (-1, 0, 1)]
    around = moved[0].unionByName(moved[1]).unionByName(moved[2]).groupBy(*SLAB).agg(F.collect_list(F.struct("by", "h")).alias("hubs"))
    return join_unique(spans, written(around.join(counts, SLAB), "hubs"), SLAB, "accounts").select(
        F.col("user_id").alias("a"), F.explode("hubs").alias("h"), F.col("a").alias("first"), F.col("b").alias("last"))


def lockstep_groups(likes: DataFrame, rule: LockstepRule = LockstepRule()) -> DataFrame:
    """Accounts of the largest set in which each has likes in step with others of the set on enough posts.

    Returns ``user_id``, ``group_id`` (the least account connected by such likes), ``accounts`` of the group and
    ``posts`` with likes in step. Likes without a user, post or time are left out, and repeats count once.
    """
    t = F.unix_micros("created_at")
    rows = likes.dropna(subset=["user_id", "post_id", "created_at"]).select(
        "post_id", ((t - F.pmod(t, F.lit(rule.micros))) / rule.micros).cast("long").alias("slab"), "user_id", t.alias("t")).distinct()
    rows, left = written(rows, "likes"), None
    while True:
        in_step = written(likes_in_step(rows, rule), "in-step")
        posts = in_step.select("user_id", "post_id").distinct().groupBy("user_id").agg(F.count("*").alias("posts"))
        suspects = written(posts.where(F.col("posts") >= rule.posts), "suspects")
        now = suspects.count()
        if now == left or not now:
            break
        rows, left = written(rows.join(suspects.select("user_id"), "user_id", "left_semi").select(rows.columns), "likes"), now
    links = _links(rows, in_step)
    near = F.expr("h.by = 0") | (F.expr("h.by = -1") & (F.col("last") >= F.col("h.h.low") - rule.micros)) | (F.expr("h.by = 1") & (F.col("first") <= F.col("h.h.high") + rule.micros))
    group = components(links.where(near).select("a", F.col("h.h.hub").alias("b")))
    grouped = suspects.join(group.withColumnRenamed("node", "user_id"), "user_id", "left").withColumn("group_id", F.coalesce("component_id", "user_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("accounts"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "accounts", "posts")
