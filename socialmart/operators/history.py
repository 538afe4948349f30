"""Reading and checking the user history: attribution as of a time, integrity rules,
and day-over-day change summaries of the user extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialmart.functions.columns import changed
from socialmart.schemas import TRACKED

_VALUES = ("username", "display_name", "created_at")


def _far_future():
    """Stands in for the open end of a version's interval."""
    return F.lit("9999-12-31 00:00:00").cast("timestamp")


def activity_as_of_version(dim: DataFrame, activity: DataFrame, actor: str = "author_id",
                           id_col: str = "id", time_col: str = "created_at") -> DataFrame:
    """Attribute each activity row to the user version valid when it was created.

    One row per distinct (id, actor, time) with all three non-NULL. The version is the
    dimension row of that user with ``from_date <= time < to_date`` (open when NULL);
    among several, the latest ``from_date`` then the smallest id wins. Rows with no such
    version (before the first one, or an unknown user) get NULLs.

    A user's few versions travel as one array, so each activity row meets one row and picks
    its version there. No step after the join needs a user's rows together, which lets
    adaptive execution split the rows of a prolific author over tasks.
    """
    keys = (activity.select(F.col(id_col).alias("post_id"), F.col(actor).alias("author_id"),
                            F.col(time_col).alias("created_at"))
            .where(F.col("post_id").isNotNull() & F.col("author_id").isNotNull()
                   & F.col("created_at").isNotNull())
            .distinct())
    # In order of preference: latest from_date, then smallest id.
    version = F.struct(F.col("from_date").alias("since"), (-F.col("id")).alias("order"),
                       F.col("id"), F.col("username"), F.col("display_name"),
                       F.col("to_date").alias("until"))
    versions = (dim.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("author_id"))
                .agg(F.collect_list(version).alias("_versions")))
    valid = F.filter("_versions", lambda v: (v["since"] <= F.col("created_at"))
                     & (v["until"].isNull() | (F.col("created_at") < v["until"])))
    best = keys.join(versions, "author_id", "left").withColumn("_best", F.array_max(valid))
    return best.select("post_id", "author_id", "created_at",
                       F.col("_best.id").alias("version_id"), F.col("_best.username"),
                       F.col("_best.display_name"))


def scd2_integrity_check(dim: DataFrame) -> DataFrame:
    """Rows breaking the history's rules, one row per (check, id): ``null_key``,
    ``two_current``, ``flag_mismatch``, ``empty_interval`` and ``overlap``.

    Overlaps are found with one sorted pass per user instead of comparing all pairs: a
    version overlaps an earlier one when some earlier version ends after it starts, and a
    later one when some later non-empty version starts before it ends.
    """
    end = F.coalesce(F.col("to_date"), _far_future())
    nonempty = end > F.col("from_date")
    by_user = Window.partitionBy("user_id")
    ordered = by_user.orderBy("from_date", "id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    # Keyless rows take part in no per-user rule, so they skip the window (a window puts
    # every NULL key in one task).
    keyed = dim.where(F.col("user_id").isNotNull()).withColumns({
        "_end": end,
        "_currents": F.count_if(is_cur).over(by_user),
        "_prev_end": F.max(end).over(before),
        "_next_start": F.min(F.when(nonempty, F.col("from_date"))).over(after),
    })
    keyless = dim.where(F.col("user_id").isNull()).withColumns({
        "_end": end, "_currents": F.lit(0).cast("bigint"),
        "_prev_end": F.lit(None).cast("timestamp"), "_next_start": F.lit(None).cast("timestamp"),
    })
    w = keyed.unionByName(keyless)
    overlap = (F.col("user_id").isNotNull() & (F.col("_end") > F.col("from_date"))
               & (F.coalesce(F.col("_prev_end") > F.col("from_date"), F.lit(False))
                  | F.coalesce(F.col("_next_start") < F.col("_end"), F.lit(False))))
    checks = F.array_compact(F.array(
        F.when(F.col("user_id").isNull(), F.lit("null_key")),
        F.when(F.col("user_id").isNotNull() & is_cur & (F.col("_currents") > 1),
               F.lit("two_current")),
        F.when((is_cur & F.col("to_date").isNotNull())
               | (~is_cur & F.col("to_date").isNull()), F.lit("flag_mismatch")),
        F.when(F.col("to_date") <= F.col("from_date"), F.lit("empty_interval")),
        F.when(overlap, F.lit("overlap")),
    ))
    return w.select(F.explode(checks).alias("check"), "id", "user_id")


CHANGE_CATEGORIES = ("new", "deleted", "changed", "null_only", "unchanged", "conflict")


def snapshot_change_summary(snapshots: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Per extract after the first: how many users are new, deleted, changed, changed only
    through NULL, unchanged, or in conflict, against the previous extract.

    Users are non-NULL ids, each taken as its distinct row per extract; an id with several
    distinct rows in either extract counts as ``conflict`` only. Every category appears
    for every extract, zeros included.
    """
    vals = F.struct(*[F.col(c).alias(c) for c in _VALUES])
    per_user = (snapshots.where(F.col("id").isNotNull()).groupBy("as_of", "id")
                .agg(F.min(vals).alias("_lo"), F.max(vals).alias("_hi"))
                .select("as_of", "id", "_lo", (~F.col("_lo").eqNullSafe(F.col("_hi")))
                        .alias("_conflict")))
    days = snapshots.select("as_of").distinct()
    # One row per extract day: the window runs over the days only, and the day table is
    # broadcast (its size is bounded by the calendar), so joining it to the per-user rows
    # moves none of them; a shuffle on the day would put each day's users in one task.
    step = F.broadcast(days.withColumn("_prev", F.lag("as_of").over(Window.orderBy("as_of")))
                       .where(F.col("_prev").isNotNull()))
    today = (per_user.join(step, "as_of")
             .select(F.col("as_of").alias("day"), "id", F.col("_lo").alias("t"),
                     F.col("_conflict").alias("tc")))
    yesterday = (per_user.join(step.select(F.col("as_of").alias("day"),
                                           F.col("_prev").alias("as_of")), "as_of")
                 .select("day", "id", F.col("_lo").alias("y"), F.col("_conflict").alias("yc")))
    both = today.join(yesterday, ["day", "id"], "full_outer")
    old = {c: F.col(f"y.{c}") for c in tracked}
    new = {c: F.col(f"t.{c}") for c in tracked}
    category = (F.when(F.coalesce(F.col("tc"), F.lit(False)) | F.coalesce(F.col("yc"), F.lit(False)),
                       F.lit("conflict"))
                .when(F.col("y").isNull(), F.lit("new"))
                .when(F.col("t").isNull(), F.lit("deleted"))
                .when(F.coalesce(changed(old, new, tracked), F.lit(False)), F.lit("changed"))
                .when(changed(old, new, tracked, null_safe=True), F.lit("null_only"))
                .otherwise(F.lit("unchanged")))
    counts = both.groupBy("day", category.alias("category")).agg(F.count("*").alias("users"))
    grid = (step.select(F.col("as_of").alias("day"),
                    F.explode(F.array(*[F.lit(c) for c in CHANGE_CATEGORIES])).alias("category")))
    return (grid.join(counts, ["day", "category"], "left")
            .select(F.col("day").alias("as_of"), "category",
                    F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")))
