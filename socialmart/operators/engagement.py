"""Engagement scoring: distinct activity per user, weighted into one score.

The score of a current user is ``10·posts + 5·comments + 2·likes``, each a count of
distinct non-NULL activity ids the user gave. Joining the three activity tables to the
users before grouping would produce ``posts × comments × likes`` rows per user, so each
table is reduced to one row per actor first and joined once.

Plan shape: one shuffle on ``(actor, kind, id)`` removes repeats (a hot actor is spread
over all tasks by id), a second, map-side-combined one counts per actor, and a single
left join on ``user_id`` attaches the counts to the users. Only the actor and id columns
of each activity table are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialmart.functions.columns import DEFAULT_WEIGHTS, at, engagement_order, weighted_score
from socialmart.operators.scd2 import current_rows
from socialmart.session import checkpoint_root

USER_KEY = ("user_id", "username", "display_name")


@dataclass(frozen=True)
class Activity:
    """One activity table: ``name`` (e.g. ``posts``), its rows, the actor and id columns,
    and the output column that receives its count."""

    name: str
    df: DataFrame
    actor: str
    id: str = "id"
    total: str = ""

    @property
    def total_column(self) -> str:
        return self.total or f"total_{self.name}"


def standard_activities(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> list[Activity]:
    """Posts and comments count for their author, likes for the user who gave them."""
    return [
        Activity("posts", posts, "author_id"),
        Activity("comments", comments, "author_id"),
        Activity("likes", likes, "user_id"),
    ]


def activity_keys(activities: Sequence[Activity]) -> DataFrame:
    """Distinct ``(activity, actor, id)`` with non-NULL actor and id; ``activity`` is the
    table's position in ``activities`` as a one-byte code, to keep shuffled rows small."""
    return _activity_rows(activities, coded=True).distinct()


def distinct_activity_counts(activities: Sequence[Activity]) -> DataFrame:
    """Long form: one row per (activity, actor) with ``n`` distinct ids given."""
    names = F.element_at(F.array(*[F.lit(a.name) for a in activities]),
                         F.col("activity").cast("int") + 1)
    return (activity_keys(activities).groupBy("activity", "actor").agg(F.count("*").alias("n"))
            .select(names.alias("activity"), "actor", "n"))


def activity_counts(activities: Sequence[Activity]) -> DataFrame:
    """Wide form: one row per actor with one ``total_<name>`` column per activity."""
    keys = activity_keys(activities)
    aggs = [F.count_if(F.col("activity") == F.lit(i).cast("tinyint")).cast("bigint")
            .alias(a.total_column) for i, a in enumerate(activities)]
    return keys.groupBy("actor").agg(*aggs).withColumnRenamed("actor", "user_id")


def current_users(dim: DataFrame) -> DataFrame:
    """Distinct current ``(user_id, username, display_name)`` triples; NULLs group together."""
    return current_rows(dim).select(*USER_KEY).distinct()


def group_by_user(dim: DataFrame) -> DataFrame:
    """Distinct current user triples with ``versions``, the number of current rows each has."""
    return (current_rows(dim).groupBy(*USER_KEY)
            .agg(F.count("*").cast("bigint").alias("versions")))


def activity_left_join(dim: DataFrame, activities: Sequence[Activity]) -> DataFrame:
    """Each distinct current user with its per-table activity counts, 0 where none.

    The users are joined to the counts on ``user_id`` first and made distinct afterwards:
    the join leaves rows hash-partitioned by ``user_id``, which already clusters the
    distinct step, so the users are shuffled once. A NULL ``user_id`` matches nothing.
    """
    counts = activity_counts(activities)
    totals = [a.total_column for a in activities]
    users = current_rows(dim).select(*USER_KEY)
    joined = users.join(counts, on="user_id", how="left")
    return (joined.select(*USER_KEY, *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t)
                                       for t in totals])
            .distinct())


def derive_columns(summary: DataFrame, as_of: datetime | date | str,
                   weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> DataFrame:
    """Every summary column, then ``engagement_score`` and ``calculated_at = as_of``."""
    return summary.withColumns({
        "engagement_score": weighted_score(weights),
        "calculated_at": at(as_of),
    })


def user_engagement(dim: DataFrame, activities: Sequence[Activity],
                    as_of: datetime | date | str,
                    weights: Mapping[str, int] = DEFAULT_WEIGHTS,
                    ordered: bool = True) -> DataFrame:
    """The engagement table: one row per distinct current user, scored and stamped.

    With ``ordered`` the rows are sorted by score (highest first) with a total tie-break;
    the order holds on the returned DataFrame, not in storage.
    """
    out = derive_columns(activity_left_join(dim, activities), as_of, weights)
    return out.orderBy(*engagement_order()) if ordered else out


def order_by_score(scored: DataFrame) -> DataFrame:
    """All scored users in score order with their 1-based ``rank``.

    A range-partitioned sort is checkpointed (to the session's checkpoint directory), so
    its partitions are fixed; each row's rank is its position within its partition plus
    the sizes of all earlier partitions. The offsets table has one row per partition,
    which bounds what is broadcast, and no step runs in a single task. Rows come back in
    rank order because the sorted partitions are kept as they are.
    """
    checkpoint_root(scored.sparkSession)
    ordered = (scored.orderBy(*engagement_order())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    located = ordered.withColumns({
        "_pid": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    sizes = located.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    ranked = located.join(F.broadcast(offsets), "_pid").withColumn(
        "rank", (F.col("_off") + F.col("_pos") + F.lit(1)).cast("bigint"))
    return ranked.select("rank", *USER_KEY, "engagement_score")


def engagement_top_k(scored: DataFrame, k: int) -> DataFrame:
    """The first ``k`` users in engagement order; Spark keeps a bounded top-k per task."""
    return scored.orderBy(*engagement_order()).limit(k)


def _activity_rows(activities: Sequence[Activity], coded: bool = False) -> DataFrame:
    parts = [
        a.df.select((F.lit(i).cast("tinyint") if coded else F.lit(a.name)).alias("activity"),
                    F.col(a.actor).cast("bigint").alias("actor"),
                    F.col(a.id).cast("bigint").alias("id"))
        .where(F.col("actor").isNotNull() & F.col("id").isNotNull())
        for i, a in enumerate(activities)
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_activity_counts(activities: Sequence[Activity], log_size: int = 12) -> DataFrame:
    """Per-actor distinct counts from theta sketches of ``2 ** log_size`` values.

    Every actor is counted in the same way, whatever the table's size: exactly while the
    sketch holds all ids, and beyond that with a standard error near ``2 ** (-log_size / 2)``.
    Sketches are made before the shuffle, so an actor's raw ids are never moved.
    """
    counts = (_activity_rows(activities, coded=True).groupBy("activity", "actor")
              .agg(F.theta_sketch_estimate(F.theta_sketch_agg("id", log_size)).alias("n")))
    aggs = [F.sum(F.when(F.col("activity") == F.lit(i).cast("tinyint"), F.col("n"))
                  .otherwise(0)).cast("bigint").alias(a.total_column)
            for i, a in enumerate(activities)]
    return counts.groupBy("actor").agg(*aggs).withColumnRenamed("actor", "user_id")


def engagement_approx(dim: DataFrame, activities: Sequence[Activity],
                      as_of: datetime | date | str, log_size: int = 12,
                      weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> DataFrame:
    """``user_engagement`` with sketched distinct counts for very large activity tables."""
    counts = approx_activity_counts(activities, log_size)
    totals = [a.total_column for a in activities]
    users = current_rows(dim).select(*USER_KEY)
    summary = (users.join(counts, "user_id", "left")
               .select(*USER_KEY, *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t)
                                    for t in totals])
               .distinct())
    return derive_columns(summary, as_of, weights)


def post_engagement(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Engagement each post received: distinct likes and distinct comments on it.

    One row per distinct non-NULL post id of ``posts``, with ``author_id`` and
    ``created_at`` of its earliest stored copy (a post moved to another author keeps its
    first author here); likes and comments on posts that do not exist
    are left out, and repeated rows count once. The repeat removal shuffles on (kind,
    post, id), so a viral post's likes spread over every task, and the counts per post
    are combined map-side before the single join to the posts.
    """
    received = (likes.select(F.lit(0).cast("tinyint").alias("kind"), "post_id", "id")
                .unionByName(comments.select(F.lit(1).cast("tinyint").alias("kind"),
                                             "post_id", "id"))
                .where(F.col("post_id").isNotNull() & F.col("id").isNotNull())
                .distinct()
                .groupBy("post_id").agg(
                    F.count_if(F.col("kind") == 0).cast("bigint").alias("likes"),
                    F.count_if(F.col("kind") == 1).cast("bigint").alias("comments")))
    # The earliest copy by time, NULL times last, then the smallest author, NULLs last.
    first = F.min(F.struct(F.col("created_at").isNull().alias("tn"), F.col("created_at").alias("t"),
                           F.col("author_id").isNull().alias("an"), F.col("author_id").alias("a")))
    known = (posts.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("post_id"))
             .agg(first.alias("_first")))
    return (known.join(received, "post_id", "left")
            .select("post_id", F.col("_first.a").alias("author_id"),
                    F.col("_first.t").alias("created_at"),
                    F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
                    F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments")))


def engagement_history(history: DataFrame, activities: Sequence[Activity],
                       days: Sequence[datetime], weights: Mapping[str, int] = DEFAULT_WEIGHTS
                       ) -> DataFrame:
    """Engagement as it stood at each of ``days`` (e.g. every daily load).

    For day ``d``: one row per distinct (user_id, username, display_name) of the history's
    versions valid at ``d`` (``from_date <= d < to_date``), counting the distinct ids each
    user gave that were created before ``d`` (an id counts from its earliest time; rows
    without a time never count). ``as_of`` is ``d``.

    ``days`` is a short list (bounded by the calendar) used as a literal array. Each id is
    placed on the first day it counts for (one repeat-removal shuffle on the activity key,
    spread across tasks for a hot actor); per actor, cumulative counts are expanded only
    over the days from its first activity on, and each version over the days it is valid,
    so the work is linear in users × days and nothing is broadcast.
    """
    day_list = sorted(days)
    n_days = len(day_list)
    arr = F.array(*[at(d) for d in day_list])

    def days_before(c):
        return F.size(F.filter(arr, lambda x: x < c))

    def days_at_or_before(c):
        return F.size(F.filter(arr, lambda x: x <= c))

    parts = [
        a.df.select(F.lit(i).cast("tinyint").alias("activity"),
                    F.col(a.actor).cast("bigint").alias("actor"),
                    F.col(a.id).cast("bigint").alias("id"), F.col("created_at"))
        .where(F.col("actor").isNotNull() & F.col("id").isNotNull()
               & F.col("created_at").isNotNull())
        for i, a in enumerate(activities)
    ]
    first_seen = (reduce(DataFrame.unionByName, parts)
                  .groupBy("activity", "actor", "id").agg(F.min("created_at").alias("t")))
    # Index of the first day strictly after the id's time; n_days means "never".
    placed = first_seen.withColumn("d0", days_at_or_before(F.col("t"))).where(
        F.col("d0") < n_days)
    totals = [a.total_column for a in activities]
    new_per_day = placed.groupBy("actor", "d0").agg(*[
        F.count_if(F.col("activity") == F.lit(i).cast("tinyint")).cast("bigint").alias(t)
        for i, t in enumerate(totals)])
    per_actor = Window.partitionBy("actor").orderBy("d0")
    running = per_actor.rowsBetween(Window.unboundedPreceding, 0)
    cumulative = new_per_day.select(
        "actor", "d0",
        F.lead("d0", 1, n_days).over(per_actor).alias("d1"),
        *[F.sum(t).over(running).alias(t) for t in totals])
    counts = cumulative.select(
        F.col("actor").alias("user_id"),
        F.explode(F.sequence(F.col("d0"), F.col("d1") - 1)).alias("day"),
        *totals)
    lo = days_before(F.col("from_date"))
    hi = F.when(F.col("to_date").isNull(), F.lit(n_days)).otherwise(days_before(F.col("to_date")))
    users = (history.where(F.col("from_date").isNotNull())
             .select(*USER_KEY, lo.alias("_lo"), hi.alias("_hi"))
             .where(F.col("_lo") < F.col("_hi"))
             .select(*USER_KEY, F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1)).alias("day"))
             .distinct())
    joined = users.join(counts, ["user_id", "day"], "left")
    summary = joined.select(
        F.element_at(arr, F.col("day") + 1).alias("as_of"), *USER_KEY,
        *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in totals])
    return summary.withColumn("engagement_score", weighted_score(weights))


def counts_schema(activities: Sequence[Activity]):
    """Schema of stored per-actor counts: ``user_id`` and one total per activity."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField("user_id", T.LongType())] + [
        T.StructField(a.total_column, T.LongType()) for a in activities])


def advance_counts(stored: DataFrame, new_keys: DataFrame,
                   activities: Sequence[Activity]) -> DataFrame:
    """Stored per-actor counts plus the counts of ``new_keys``, distinct (activity, actor,
    id) keys (activity as its position code) known to be absent from the stored counts.

    One full outer join on ``user_id``; the increments are aggregated per actor first,
    so only one row per touched actor meets the stored counts.
    """
    totals = [a.total_column for a in activities]
    inc = new_keys.groupBy(F.col("actor").alias("user_id")).agg(*[
        F.count_if(F.col("activity") == F.lit(i).cast("tinyint")).cast("bigint").alias(t)
        for i, t in enumerate(totals)])
    both = stored.alias("s").join(inc.alias("i"), "user_id", "full_outer")
    return both.select("user_id", *[
        (F.coalesce(F.col(f"s.{t}"), F.lit(0)) + F.coalesce(F.col(f"i.{t}"), F.lit(0)))
        .cast("bigint").alias(t) for t in totals])


def scores_from_counts(dim: DataFrame, counts: DataFrame, activities: Sequence[Activity],
                       as_of: datetime | date | str,
                       weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> DataFrame:
    """The engagement table from stored per-actor counts (``user_id`` and totals)."""
    totals = [a.total_column for a in activities]
    users = current_rows(dim).select(*USER_KEY)
    summary = (users.join(counts, "user_id", "left")
               .select(*USER_KEY, *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t)
                                    for t in totals])
               .distinct())
    return derive_columns(summary, as_of, weights)
