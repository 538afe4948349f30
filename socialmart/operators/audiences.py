"""Pairs of posts that largely the same users like: an exact join of sets by similarity.

Two posts that share enough users also share one who is not among the most active of either audience. So
posts meet only through the users who are left once a few of the most active ones are set aside, and
an account that likes everything brings no posts together. Users are ordered by activity in fine
steps; counts per step tell how many may be set aside, so no audience is ever sorted or held in one place.
Marks of both audiences bound how many users they can share, so most pairs that share too few are dropped
where they meet. Common users through whom posts meet are counted there; only those set aside are looked up
afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmart.session import written


@dataclass(frozen=True)
class AudienceRule:
    """Two posts are reported if at least ``common`` users like both and these are the share ``overlap``,
    above 0, of all who like either."""

    overlap: float = 0.2
    common: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= 1 or self.common < 1:
            raise ValueError("overlap has to lie above 0 and up to 1, common at 1 or more")

    def enough(self, common: Column, either: Column) -> Column:
        return (common >= self.common) & (common / either >= self.overlap)


#: Steps of activity: users whose like counts differ by more than about 1 % never share one. Each is cut by hash.
_STEPS, _CUTS = 64, 64


def _ranked(likes: DataFrame) -> DataFrame:
    """Each (post, user) once, with the user's step of activity."""
    pairs = likes.where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull()).select("post_id", "user_id").distinct()
    users = pairs.groupBy("user_id").agg(F.count("*").alias("n")).select(
        "user_id", (F.floor(F.log2("n") * _STEPS) * _CUTS + F.pmod(F.xxhash64("user_id"), F.lit(_CUTS))).cast("int").alias("step"))
    return written(pairs.join(users, "user_id"), "audiences")


def _least(rule: AudienceRule, size: Column) -> Column:
    """A partner shares at least so many users; a little is taken off against rounding."""
    return F.greatest(F.lit(rule.common), F.ceil(size * rule.overlap - 1e-6))


def _needed(rule: AudienceRule, size: Column, other: Column) -> Column:
    """Two posts with audiences of these sizes share at least so many users, less a little against rounding."""
    return F.greatest(F.lit(rule.common), (size + other) * (rule.overlap / (1 + rule.overlap)) - 1e-6)


def _split(ranked: DataFrame, rule: AudienceRule) -> DataFrame:
    """Every post that can have a partner: the ``size`` of its audience, the ``last`` step that is not set aside,
    and its ``marks``: 64 bits, of which every user sets one."""
    mark = F.expr("shiftleft(1L, cast(pmod(xxhash64(user_id), 64) as int))")
    steps = ranked.groupBy("post_id", "step").agg(F.count("*").alias("n"), F.bit_or(mark).alias("marks"))
    # A post has at most some 160,000 steps, however many users like it.
    whole = Window.partitionBy("post_id")
    steps = steps.select("post_id", "step", "n", F.sum("n").over(whole.orderBy(F.desc("step"))).alias("rest"),
                         F.sum("n").over(whole).alias("size"), F.bit_or("marks").over(whole).alias("marks"))
    least = _least(rule, F.col("size"))
    steps = steps.where((F.col("rest") >= least) & (F.col("rest") - F.col("n") < least))
    return steps.select("post_id", "size", F.col("step").alias("last"), "marks")


def shared_audiences(likes: DataFrame, rule: AudienceRule = AudienceRule()) -> DataFrame:
    """Every pair of posts with enough common users: ``post_a`` < ``post_b``, ``common`` and ``overlap``.

    Repeated likes count once; likes without a post or a user are left out.
    """
    ranked = _ranked(likes)
    # Written first, so that the join can deal the likes of a very popular post to several tasks.
    posts = written(_split(ranked, rule), "audiences-posts")
    users = written(ranked.join(posts, "post_id").withColumn("aside", F.col("step") > F.col("last")).drop("step"), "audiences-split")
    # Both sides of the join are one shuffled table.
    meeting = users.where("not aside").select("user_id", "post_id", "size", "last", "marks")
    x, y = meeting.alias("x"), meeting.alias("y")
    # Of two posts, the one that asks sets aside every common user through whom they do not meet.
    asks = F.struct("x.last", "x.post_id") < F.struct("y.last", "y.post_id")
    needed = _needed(rule, F.col("x.size"), F.col("y.size"))
    # Common users set common marks, and an audience has only so many users who share a mark with another.
    hidden = F.least(F.col("x.size") - F.bit_count("x.marks"), F.col("y.size") - F.bit_count("y.marks"))
    most = F.bit_count(F.col("x.marks").bitwiseAND(F.col("y.marks"))) + hidden
    met = x.join(y, (F.col("x.user_id") == F.col("y.user_id")) & asks & (F.least("x.size", "y.size", most) >= needed))
    pair = ["asks", "post_id", "asks_size", "size"]
    met = met.groupBy(F.col("x.post_id").alias("asks"), F.col("y.post_id").alias("post_id"),
                      F.col("x.size").alias("asks_size"), F.col("y.size").alias("size")).agg(F.count("*").alias("met"))
    # So only the few users that this one sets aside are looked up in the other.
    most = F.col("met") + _least(rule, F.col("asks_size")) - 1
    met = written(met.where(most >= _needed(rule, F.col("asks_size"), F.col("size"))), "audiences-met")
    asked = met.join(users.where("aside").select(F.col("post_id").alias("asks"), "user_id"), "asks")
    more = asked.join(ranked.select("post_id", "user_id"), ["post_id", "user_id"]).select(*pair, "met", F.lit(1).alias("more"))
    either = F.col("asks_size") + F.col("size")
    sure = met.where(rule.enough(F.col("met"), either - F.col("met"))).select(*pair, "met", F.lit(0).alias("more"))
    common = more.unionByName(sure).groupBy(*pair, "met").agg(F.sum("more").alias("more")).withColumn("common", F.col("met") + F.col("more"))
    either = either - F.col("common")
    return common.where(rule.enough(F.col("common"), either)).select(
        F.least("asks", "post_id").alias("post_a"), F.greatest("asks", "post_id").alias("post_b"),
        "common", (F.col("common") / either).alias("overlap"))
