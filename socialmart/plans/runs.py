"""Runnable reports and jobs over a folder of source tables.

Each function takes a ``SparkSession`` and ``source_root``, a folder holding one Parquet
extract per table (``user_snapshots``, ``dim_users``, ``posts``, ``comments``, ``likes``,
``app_events``), and returns a DataFrame. Parameters have the defaults a daily operator
would use; jobs that write tables write them to a fresh warehouse folder under the
session's checkpoint directory and return what they stored, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.columns import DEFAULT_WEIGHTS, at, weighted_score
from socialmart.operators import engagement as eng
from socialmart.operators import active, audiences, drift, events, facts, history, influence, lockstep, scd2
from socialmart.operators.profile import column_profile, filled_columns
from socialmart.operators.retention import user_retention as retention
from socialmart.operators.trending import TrendRule, trending
from socialmart.plans import jobs
from socialmart.schemas import (
    APP_EVENTS, COMMENTS, DIM_USERS, FEED_LIKES, LIKES, POSTS, STG_USERS, USER_SNAPSHOTS, conform,
)
from socialmart.session import new_run_dir, stamp, use_utc
from socialmart.sources.catalog import Catalog, Connector
from socialmart.sources.files import Source, read_source_table
from socialmart.sources.formats import TableFormat
from socialmart.sources.jdbc import Database
from socialmart.sources.warehouse import Warehouse

Instant = datetime | date | str

# Default load times: the daily user extracts of 2024-05-01 to 2024-05-04, at midnight UTC.
FIRST_LOAD = "2024-05-01T00:00:00Z"
SECOND_LOAD = "2024-05-02T00:00:00Z"
THIRD_LOAD = "2024-05-03T00:00:00Z"
LAST_LOAD = "2024-05-04T00:00:00Z"
# Default instant for point-in-time reads of the history.
HISTORY_INSTANT = "2024-03-15T00:00:00Z"

# Declared schema of each source table.
SOURCE_SCHEMAS = {"user_snapshots": USER_SNAPSHOTS, "dim_users": DIM_USERS, "posts": POSTS,
            "comments": COMMENTS, "likes": LIKES, "app_events": APP_EVENTS, "feed_likes": FEED_LIKES}


def source_table(spark: SparkSession, root: Source, table: str) -> DataFrame:
    """One source table, conformed to its declared schema; SQL time functions run in UTC."""
    use_utc(spark)
    return read_source_table(spark, root, table, SOURCE_SCHEMAS[table])


def staged_at(spark: SparkSession, root: str, as_of: Instant) -> DataFrame:
    """The user extract loaded at ``as_of``, as staged rows."""
    return scd2.staged_extract(source_table(spark, root, "user_snapshots"), as_of)


def source_activities(spark: SparkSession, root: str) -> list[eng.Activity]:
    """Posts, comments and likes of the source as scored activities."""
    return eng.standard_activities(source_table(spark, root, "posts"), source_table(spark, root, "comments"),
                                   source_table(spark, root, "likes"))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


# -- engagement ------------------------------------------------------------------------
def user_engagement(spark: SparkSession, source_root: str, as_of: Instant = LAST_LOAD) -> DataFrame:
    """Score every current user (10 per post, 5 per comment, 2 per like given), store the
    engagement table (replacing it, schema included) and return it in score order."""
    wh = _warehouse(spark, "user_engagement")
    scores = eng.user_engagement(source_table(spark, source_root, "dim_users"),
                                 source_activities(spark, source_root), as_of, ordered=False)
    wh.replace(scores, jobs.ENGAGEMENT_TABLE)
    return jobs.read_engagement(wh)


def activity_left_join(spark: SparkSession, source_root: str) -> DataFrame:
    """Each distinct current user with its post, comment and like counts (0 when none)."""
    return eng.activity_left_join(source_table(spark, source_root, "dim_users"),
                                  source_activities(spark, source_root))


def group_by_user(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct current user triples with the number of current rows of each."""
    return eng.group_by_user(source_table(spark, source_root, "dim_users"))


def distinct_activity_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct activity ids per (activity table, actor)."""
    return eng.distinct_activity_counts(source_activities(spark, source_root))


def post_engagement(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct likes and comments each existing post received."""
    return eng.post_engagement(source_table(spark, source_root, "posts"),
                               source_table(spark, source_root, "comments"),
                               source_table(spark, source_root, "likes"))


def weighted_score_report(spark: SparkSession, source_root: str,
                          weights: dict[str, int] | None = None) -> DataFrame:
    """Each distinct current user's weighted score (default weights 10, 5, 2)."""
    summary = activity_left_join(spark, source_root)
    return summary.select(*eng.USER_KEY,
                          weighted_score(weights or DEFAULT_WEIGHTS).alias("engagement_score"))


def derive_columns(spark: SparkSession, source_root: str, as_of: Instant = LAST_LOAD) -> DataFrame:
    """The activity summary plus ``engagement_score`` and ``calculated_at``."""
    return eng.derive_columns(activity_left_join(spark, source_root), as_of)


def order_by_score(spark: SparkSession, source_root: str, as_of: Instant = LAST_LOAD) -> DataFrame:
    """All scored users ranked by score, highest first, with a total tie-break."""
    scored = eng.user_engagement(source_table(spark, source_root, "dim_users"),
                                 source_activities(spark, source_root), as_of, ordered=False)
    return eng.order_by_score(scored)


def engagement_top_k(spark: SparkSession, source_root: str, k: int = 100,
                     as_of: Instant = LAST_LOAD) -> DataFrame:
    """The ``k`` most engaged current users."""
    scored = eng.user_engagement(source_table(spark, source_root, "dim_users"),
                                 source_activities(spark, source_root), as_of, ordered=False)
    return eng.engagement_top_k(scored, k)


def engagement_approx(spark: SparkSession, source_root: str, as_of: Instant = LAST_LOAD,
                      log_size: int = 12) -> DataFrame:
    """Engagement scores from sketched distinct counts (exact below 4,096 per user)."""
    return eng.engagement_approx(source_table(spark, source_root, "dim_users"),
                                 source_activities(spark, source_root), as_of, log_size)


def run_timestamp(spark: SparkSession, source_root: str, as_of: Instant = LAST_LOAD) -> DataFrame:
    """Every current version's id stamped with the run's single load time; a load time
    earlier than the history's latest ``from_date`` is rejected."""
    dim = source_table(spark, source_root, "dim_users")
    _, latest = scd2.history_bounds(dim)
    scd2.check_as_of(as_of, latest)
    return scd2.current_rows(dim).select("id", at(as_of).alias("stamped_at"))


# -- history reads ---------------------------------------------------------------------
def current_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Open versions of the user history."""
    return scd2.current_rows(source_table(spark, source_root, "dim_users"))


def dim_point_in_time(spark: SparkSession, source_root: str,
                      t: Instant = HISTORY_INSTANT) -> DataFrame:
    """The history as it stood at instant ``t``."""
    return scd2.point_in_time(source_table(spark, source_root, "dim_users"), t)


def dim_current_view(spark: SparkSession, source_root: str) -> DataFrame:
    """One current version per user, resolving keys with several open versions."""
    return scd2.one_current_version(source_table(spark, source_root, "dim_users"))


def app_events_daily_activity(spark: SparkSession, source_root: str) -> DataFrame:
    """Per UTC day and folded event type, distinct events and distinct users."""
    from socialmart.operators.events import daily_activity

    return daily_activity(source_table(spark, source_root, "app_events"))


def activity_as_of_version(spark: SparkSession, source_root: str) -> DataFrame:
    """Each post with the author version valid when it was created."""
    return history.activity_as_of_version(source_table(spark, source_root, "dim_users"),
                                          source_table(spark, source_root, "posts"))


def scd2_integrity_check(spark: SparkSession, source_root: str) -> DataFrame:
    """History rows that break its rules, one row per (check, id)."""
    return history.scd2_integrity_check(source_table(spark, source_root, "dim_users"))


def snapshot_change_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Per daily extract, users new, deleted, changed, changed only through NULL,
    unchanged or in conflict against the day before."""
    return history.snapshot_change_summary(source_table(spark, source_root, "user_snapshots"))


# -- merge building blocks ---------------------------------------------------------------
def rename_key(spark: SparkSession, source_root: str) -> DataFrame:
    """The user extracts with ``id`` renamed to the business key ``user_id``."""
    return scd2.rename_key(source_table(spark, source_root, "user_snapshots"))


def change_predicate(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """Per staged row and current version of the same user: changed, in 3-valued logic."""
    return scd2.change_predicate(staged_at(spark, source_root, as_of),
                                 source_table(spark, source_root, "dim_users"))


def changed_rows(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """Staged rows that differ from a current version of their user."""
    return scd2.changed_rows(staged_at(spark, source_root, as_of),
                             source_table(spark, source_root, "dim_users"))


def matched_rows(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """Current versions that the extract changes (the versions a merge closes)."""
    return scd2.matched_rows(staged_at(spark, source_root, as_of),
                             source_table(spark, source_root, "dim_users"))


def unmatched_rows(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """Staged rows with no current version of their user (the new users)."""
    return scd2.unmatched_rows(staged_at(spark, source_root, as_of),
                               source_table(spark, source_root, "dim_users"))


def project_merge_key(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """Staged rows keyed for a single-statement merge, plus NULL-keyed inserts."""
    return scd2.project_merge_key(staged_at(spark, source_root, as_of),
                                  source_table(spark, source_root, "dim_users"))


def merge_source_union(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """Bag union of the staged rows and the NULL-keyed copies of changed rows."""
    return scd2.merge_source_union(staged_at(spark, source_root, as_of),
                                   source_table(spark, source_root, "dim_users"))


def scd2_expire(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """The history with every changed current version closed at ``as_of``."""
    return scd2.scd2_expire(source_table(spark, source_root, "dim_users"),
                            staged_at(spark, source_root, as_of), as_of)


def scd2_insert(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """New open versions for new and changed users of the extract."""
    return scd2.scd2_insert(source_table(spark, source_root, "dim_users"),
                            staged_at(spark, source_root, as_of), as_of)


def surrogate_keys(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """Fresh, repeatable ids for the distinct keyed staged rows, above every history id."""
    dim = source_table(spark, source_root, "dim_users")
    base, _ = scd2.history_bounds(dim)
    rows = staged_at(spark, source_root, as_of).where(F.col("user_id").isNotNull()).distinct()
    return scd2.assign_keys(rows, base, order=scd2.STAGED_COLUMNS).select(
        "id", *scd2.STAGED_COLUMNS)


def column_defaults(spark: SparkSession, source_root: str, as_of: Instant = LAST_LOAD) -> DataFrame:
    """Extract rows as history rows with omitted columns filled by their defaults."""
    staged = conform(staged_at(spark, source_root, as_of), STG_USERS)
    return scd2.column_defaults(staged, as_of)


def validate_staged_users(spark: SparkSession, source_root: str) -> DataFrame:
    """Store and return the staged rows of every extract that a merge must not apply."""
    wh = _warehouse(spark, "validate_staged_users")
    bad = scd2.validate_staged_users(source_table(spark, source_root, "user_snapshots"))
    wh.overwrite(bad, jobs.QUARANTINE_USERS)
    return wh.read(jobs.QUARANTINE_USERS)


# -- merges ----------------------------------------------------------------------------
def _merge_job(spark: SparkSession, source_root: str, as_of: Instant, label: str,
               null_safe: bool = False, close_missing: bool = False) -> DataFrame:
    wh = _warehouse(spark, label)
    jobs.seed_table(spark, source_root, wh, "dim_users")
    jobs.stage_users(spark, source_root, wh, as_of)
    jobs.merge_staged_users(wh, as_of, null_safe=null_safe, close_missing=close_missing)
    return wh.read("dim_users")


def scd2_merge(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """Apply the extract at ``as_of`` to the stored history; return the new snapshot."""
    return _merge_job(spark, source_root, as_of, "scd2_merge")


def scd2_merge_null_safe(spark: SparkSession, source_root: str,
                         as_of: Instant = FIRST_LOAD) -> DataFrame:
    """The history merge in which changes to or from NULL also open a version."""
    return _merge_job(spark, source_root, as_of, "scd2_merge_null_safe", null_safe=True)


def close_deleted_users(spark: SparkSession, source_root: str,
                        as_of: Instant = LAST_LOAD) -> DataFrame:
    """The history merge that also closes users missing from the extract."""
    return _merge_job(spark, source_root, as_of, "close_deleted_users", close_missing=True)


def engagement_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Scores at every daily load: the history is rebuilt from all extracts, and each day
    counts the users valid that day and the activity created before it."""
    wh = _warehouse(spark, "engagement_history")
    jobs.seed_table(spark, source_root, wh, "dim_users")
    history = jobs.scd2_replay(spark, source_root, wh)
    days = jobs.extract_days(source_table(spark, source_root, "user_snapshots"))
    return eng.engagement_history(history, source_activities(spark, source_root), days)


def scd2_replay(spark: SparkSession, source_root: str) -> DataFrame:
    """Rebuild the history by applying every daily extract in order."""
    wh = _warehouse(spark, "scd2_replay")
    jobs.seed_table(spark, source_root, wh, "dim_users")
    return jobs.scd2_replay(spark, source_root, wh)


def history_backfill(spark: SparkSession, source_root: str, late: Instant = SECOND_LOAD) -> DataFrame:
    """Rebuild the history from all daily extracts but one, then apply that one as if it had
    come in time."""
    wh = _warehouse(spark, "history_backfill")
    jobs.seed_table(spark, source_root, wh, "dim_users")
    jobs.scd2_replay(spark, source_root, wh, missing=[late])
    return jobs.backfill_users(spark, source_root, wh, late)


# -- loads and tables --------------------------------------------------------------------
def stage_users(spark: SparkSession, source_root: str, as_of: Instant = SECOND_LOAD) -> DataFrame:
    """Replace staging with the extract at ``as_of`` and return the stored staging."""
    use_utc(spark)
    wh = _warehouse(spark, "stage_users")
    jobs.stage_users(spark, source_root, wh, as_of)
    return wh.read("stg_users")


def load_facts(spark: SparkSession, source_root: str) -> DataFrame:
    """Append full copies of the four activity tables; return the stored posts."""
    use_utc(spark)
    wh = _warehouse(spark, "load_facts")
    jobs.load_facts(spark, source_root, wh)
    return wh.read("posts")


def load_facts_once(spark: SparkSession, source_root: str) -> DataFrame:
    """Load the activity tables rerun-safely twice; return the stored likes."""
    use_utc(spark)
    wh = _warehouse(spark, "load_facts_once")
    jobs.load_facts(spark, source_root, wh, mode="once")
    jobs.load_facts(spark, source_root, wh, mode="once")
    return wh.read("likes")


def daily_refresh(spark: SparkSession, source_root: str, as_of: Instant = FIRST_LOAD) -> DataFrame:
    """One daily run over a warehouse started from the held history; returns the stored
    engagement table in score order."""
    use_utc(spark)
    wh = _warehouse(spark, "daily_refresh")
    jobs.seed_table(spark, source_root, wh, "dim_users")
    return jobs.daily_refresh(spark, source_root, wh, as_of)


def fact_dedup(spark: SparkSession, source_root: str) -> DataFrame:
    """Replace the stored posts by their distinct rows and return them."""
    use_utc(spark)
    wh = _warehouse(spark, "fact_dedup")
    jobs.load_facts(spark, source_root, wh, tables=("posts",))
    return jobs.dedup_stored(wh, "posts")


def orphan_activity(spark: SparkSession, source_root: str) -> DataFrame:
    """Store and return activity rows that no current or past user can own."""
    wh = _warehouse(spark, "orphan_activity")
    tables = {t: source_table(spark, source_root, t) for t in ("posts", "comments", "likes")}
    bad = facts.orphan_activity(tables, source_table(spark, source_root, "dim_users"))
    wh.overwrite(bad, "quarantine_activity")
    return wh.read("quarantine_activity")


def incremental_extract(spark: SparkSession, source_root: str, mark: int | None = None) -> DataFrame:
    """Append the likes above a high-water mark (default: the median id), store the new
    mark only after the append, and return the appended rows with ``new_mark``."""
    use_utc(spark)
    if mark is None:
        mark = facts.lower_median(source_table(spark, source_root, "likes"))
    wh = _warehouse(spark, "incremental_extract")
    _, new_mark = jobs.load_increment(spark, source_root, wh, "likes", initial_mark=mark)
    return wh.read("likes").withColumn("new_mark", F.lit(new_mark).cast("bigint"))


def jdbc_scan(spark: SparkSession, source_root: str, table: str = "comments") -> DataFrame:
    """Read one source table whole, with its declared columns and types."""
    return source_table(spark, source_root, table)


def jdbc_partitioned_scan(spark: SparkSession, source: Source, table: str = "likes", column: str = "id",
                          lower: int | None = None, upper: int | None = None, num_ranges: int = 8) -> DataFrame:
    """Read one large source table in parallel, every row once.

    A database is read in ``num_ranges`` ranges of ``column`` between two bounds, by default its least and
    greatest value; rows outside them are read too. Files are read in one scan, which Spark splits by size.
    """
    if isinstance(source, Database):
        source = replace(source, split_column=column, num_ranges=num_ranges, bounds=None if lower is None or upper is None else (lower, upper))
    return source_table(spark, source, table)


def source_load(spark: SparkSession, source: Source, as_of: Instant = LAST_LOAD,
                users_table: str = jobs.SNAPSHOTS_TABLE) -> DataFrame:
    """Load the activity tables and the users from a database or from files, and report
    rows, values and distinct values of every stored column."""
    use_utc(spark)
    wh = _warehouse(spark, "source_load")
    tables = [*jobs.load_facts(spark, source, wh), "stg_users"]
    jobs.stage_users(spark, source, wh, as_of, users_table)
    return column_profile({t: wh.read(t) for t in tables})


def table_export(spark: SparkSession, source_root: str, table: str = "comments",
                 formats: Sequence[str] = ("parquet", "json", "csv")) -> DataFrame:
    """Export a stored table in each format over an earlier export, and read all of them
    back: whatever the format, the rows are those of the table."""
    use_utc(spark)
    wh = _warehouse(spark, "table_export")
    jobs.load_fact_table(spark, source_root, wh, table)
    out = []
    for name in formats:
        target = Warehouse(spark, f"{wh.root}/exports/{name}", fmt=TableFormat(name))
        jobs.export_table(wh, table, target, mode="append")
        jobs.export_table(wh, table, target, mode="overwrite")
        out.append(target.read(table).select(F.lit(name).alias("format"), "*"))
    return reduce(DataFrame.unionAll, out)


def warehouse_publish(spark: SparkSession, source: Source, namespace: str | None = None, as_of: Instant = LAST_LOAD,
                      connector: Connector = Connector()) -> DataFrame:
    """Create the warehouse's tables in a catalog through a connector, fill them, and report
    every column as read back by name. Without a ``namespace`` a new one is made."""
    use_utc(spark)
    folder = new_run_dir(spark, "warehouse_publish")
    catalog = Catalog(spark, namespace or folder.rsplit("/", 1)[1].replace("-", "_"), connector)
    tables = jobs.publish(spark, source, catalog, as_of, None if namespace else folder)
    return reduce(DataFrame.unionAll, (filled_columns(t, catalog.read(t)) for t in tables))


def table_scan(spark: SparkSession, source_root: str, table: str = "dim_users") -> DataFrame:
    """Read a stored warehouse table by name (the latest fully written snapshot)."""
    use_utc(spark)
    wh = _warehouse(spark, "table_scan")
    jobs.seed_table(spark, source_root, wh, table)
    return wh.read(table)


def sink_append(spark: SparkSession, source_root: str) -> DataFrame:
    """Append the posts to an empty stored table twice and read it back."""
    wh = _warehouse(spark, "sink_append")
    posts = source_table(spark, source_root, "posts")
    wh.create("posts")
    wh.append(posts, "posts")
    wh.append(posts, "posts")
    return wh.read("posts")


def replace_table_as(spark: SparkSession, source_root: str,
                     start: Instant = "2024-04-01T00:00:00Z",
                     end: Instant = "2024-05-01T00:00:00Z") -> DataFrame:
    """Store the app events of one month (UTC) as a table created from the query
    result, replacing any earlier table and schema, and read it back."""
    wh = _warehouse(spark, "replace_table_as")
    events = source_table(spark, source_root, "app_events")
    month = events.where((F.col("created_at") >= at(start)) & (F.col("created_at") < at(end)))
    wh.replace(month, "app_events_month")
    return wh.read("app_events_month")


def preview(spark: SparkSession, source_root: str, table: str = "user_snapshots",
            n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table in (as_of, id) order, NULL ids last; the remaining
    columns break ties so the same rows come back every time. Spark keeps a bounded top-n
    per task, so no task holds more than ``n`` rows per partition."""
    df = source_table(spark, source_root, table)
    first = [F.col("as_of").asc_nulls_last(), F.col("id").asc_nulls_last()]
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in ("as_of", "id")]
    return df.orderBy(*first, *rest).limit(n)


def replicate_table(spark: SparkSession, source_root: str, table: str = "user_snapshots",
                    target: str | None = None) -> DataFrame:
    """Preview a source table, copy it whole into the warehouse, read the copy back."""
    use_utc(spark)
    wh = _warehouse(spark, "replicate_table")
    return jobs.replicate_table(spark, source_root, wh, table, target)


# -- streaming -------------------------------------------------------------------------
def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    from socialmart.streaming.sources import read_stream

    use_utc(spark)
    return read_stream(spark, root, table, SOURCE_SCHEMAS[table])


def streaming_fact_load(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the likes into the warehouse, each distinct source row once; returns the
    stored table."""
    from socialmart.streaming.facts import append_once

    wh = _warehouse(spark, "streaming_fact_load")
    append_once(_stream(spark, source_root, "likes"), wh, "likes", f"{wh.root}/_checkpoints/likes")
    return wh.read("likes")


def streaming_engagement(spark: SparkSession, source_root: str,
                         as_of: Instant = LAST_LOAD) -> DataFrame:
    """Scores kept current from streamed posts, comments and likes; returns the stored
    table after all available input."""
    from socialmart.streaming.engagement import streaming_engagement as run

    wh = _warehouse(spark, "streaming_engagement")
    acts = eng.standard_activities(_stream(spark, source_root, "posts"),
                                   _stream(spark, source_root, "comments"),
                                   _stream(spark, source_root, "likes"))
    return run(acts, source_table(spark, source_root, "dim_users"), wh, as_of,
               f"{wh.root}/_checkpoints/engagement")


def streaming_scd2_merge(spark: SparkSession, source_root: str) -> DataFrame:
    """Apply the streamed daily user extracts to the history; returns it."""
    from socialmart.streaming.history import streaming_scd2_merge as run

    wh = _warehouse(spark, "streaming_scd2_merge")
    jobs.seed_table(spark, source_root, wh, "dim_users")
    return run(_stream(spark, source_root, "user_snapshots"), wh, f"{wh.root}/_checkpoints/users",
               input_complete=True)


def streaming_refresh(spark: SparkSession, source_root: str) -> DataFrame:
    """The refresh driven by streams of every source; returns the stored scores."""
    from socialmart.streaming.refresh import streaming_refresh as run

    wh = _warehouse(spark, "streaming_refresh")
    jobs.seed_table(spark, source_root, wh, "dim_users")
    streams = {t: _stream(spark, source_root, t)
               for t in ("user_snapshots", "comments", "app_events", "likes", "posts")}
    return run(streams, wh, f"{wh.root}/_checkpoints/refresh", input_complete=True)


def trending_posts(spark: SparkSession, source_root: str, rule: TrendRule = TrendRule(), delay: str | None = None) -> DataFrame:
    """The posts that draw the most recent likes and comments, hour by hour, from streams of both."""
    from socialmart.streaming.trending import ATTENTION_TABLE, follow_attention

    wh = _warehouse(spark, "trending_posts")
    follow_attention(_stream(spark, source_root, "likes"), _stream(spark, source_root, "comments"), wh,
                     f"{wh.root}/_checkpoints/attention", rule, delay)
    return trending(wh.read(ATTENTION_TABLE), rule)


def engagement_incremental(spark: SparkSession, source_root: str, as_of: Instant = LAST_LOAD,
                           first_load: Instant = FIRST_LOAD) -> DataFrame:
    """Scores after two loads of new activity only: stored per-actor counts cover the rows up to
    the median id, and are then advanced by the rest; returns the stored scores."""
    wh = _warehouse(spark, "engagement_incremental")
    jobs.seed_table(spark, source_root, wh, "dim_users")
    middle = {t: facts.lower_median(source_table(spark, source_root, t)) for t in jobs.SCORED_TABLES}
    jobs.advance_engagement(spark, source_root, wh, first_load, upto=middle)
    jobs.advance_engagement(spark, source_root, wh, as_of)
    return jobs.read_engagement(wh)


def event_sessions(spark: SparkSession, source_root: str, pause_minutes: int = 30) -> DataFrame:
    """Each user's visits, separated by pauses of more than half an hour."""
    return events.sessions(source_table(spark, source_root, "app_events"), pause_minutes)


def event_metadata(spark: SparkSession, source_root: str) -> DataFrame:
    """App events with their metadata as typed columns; malformed rows are also stored apart."""
    wh = _warehouse(spark, "event_metadata")
    typed = events.typed_metadata(source_table(spark, source_root, "app_events"))
    columns = ["id", "event_type", "user_id", "target_id", "metadata", "created_at"]
    wh.overwrite(typed.where("state = 'malformed'").select(columns), "malformed_events", label="run")
    return typed.drop("metadata")


def user_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """Per sign-up month, the share of users still active in every later month."""
    tables = {t: source_table(spark, source_root, t) for t in ("posts", "comments", "likes", "app_events")}
    return retention(source_table(spark, source_root, "dim_users"), tables)


def rolling_active_users(spark: SparkSession, source_root: str, last_load: Instant = LAST_LOAD) -> DataFrame:
    """Per day, the users active in the last 7 and 28 days and those who came back, from stored daily
    sketches. Activity from ``last_load`` on comes in a load of its own, as a new day does."""
    wh = _warehouse(spark, "rolling_active_users")
    tables = [source_table(spark, source_root, t) for t in ("app_events", "likes")]
    jobs.add_active_users(wh, [t.where(F.col("created_at") < at(last_load)) for t in tables], "earlier")
    jobs.add_active_users(wh, [t.where(F.col("created_at") >= at(last_load)) for t in tables], stamp(last_load))
    return active.rolling_users(wh.read(jobs.ACTIVE_TABLE))


def load_drift(spark: SparkSession, source_root: str, last_load: Instant = LAST_LOAD) -> DataFrame:
    """Per day and column of the activity tables, how far values moved from the day before, from stored
    summaries. Days from ``last_load`` on are summed up in a run of their own, as a new day is."""
    wh = _warehouse(spark, "load_drift")
    tables = {t: source_table(spark, source_root, t) for t in ("posts", "comments", "likes", "app_events")}
    jobs.add_load_summaries(wh, {t: df.where(F.col("created_at") < at(last_load)) for t, df in tables.items()}, "earlier")
    jobs.add_load_summaries(wh, {t: df.where(F.col("created_at") >= at(last_load)) for t, df in tables.items()}, stamp(last_load))
    return drift.load_drift(wh.read(jobs.LOAD_COUNTS), wh.read(jobs.LOAD_VALUES))


def event_funnel(spark: SparkSession, source_root: str, steps: Sequence[str] = events.FUNNEL, days: int = 7) -> DataFrame:
    """How far each user gets through viewing, liking and sharing posts within a week."""
    return events.funnel(source_table(spark, source_root, "app_events"), steps, days)


# -- who matters to whom -----------------------------------------------------------------
def influence_rank(spark: SparkSession, source_root: str) -> DataFrame:
    """Every user's influence: attention from influential users counts more."""
    return influence.influence_rank(*(source_table(spark, source_root, t) for t in ("posts", "comments", "likes")))


def lockstep_likes(spark: SparkSession, source_root: str,
                   rule: lockstep.LockstepRule = lockstep.LockstepRule()) -> DataFrame:
    """Groups of accounts that like the same posts within minutes of each other, on three posts or more."""
    return lockstep.lockstep_groups(source_table(spark, source_root, "feed_likes"), rule)


def shared_audiences(spark: SparkSession, source_root: str,
                     rule: audiences.AudienceRule = audiences.AudienceRule()) -> DataFrame:
    """Pairs of posts that largely the same users like."""
    return audiences.shared_audiences(source_table(spark, source_root, "likes"), rule)
