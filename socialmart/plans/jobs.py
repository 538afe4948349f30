"""Warehouse jobs: fact loads, user staging, history merge, score rebuild, daily refresh.

Every job takes its sources and a ``Warehouse`` explicitly, and one load time ``as_of``
for everything a run writes. Stages of a daily run record a marker when they commit, so a
restarted run skips what is already done and reaches the same stored state as one clean
run.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.columns import at, engagement_order
from socialmart.operators import engagement as eng
from socialmart.operators import active, drift, scd2
from socialmart.operators.backfill import backfill
from socialmart.operators.facts import fact_dedup, high_water_mark, incremental_rows, new_rows
from socialmart.schemas import APP_EVENTS, DIM_USERS, FACT_TABLES, STG_USERS, USER_ENGAGEMENT, USER_SNAPSHOTS, USERS, conform
from socialmart.session import stamp, utc_instant
from socialmart.sources.catalog import Catalog
from socialmart.sources.files import Source, read_source_table
from socialmart.sources.warehouse import Warehouse

ENGAGEMENT_TABLE = "user_engagement_metrics"
QUARANTINE_USERS = "quarantine_stg_users"


def seed_table(spark: SparkSession, source: Source, wh: Warehouse, table: str) -> str:
    """Start a warehouse table from a source extract (e.g. the history held so far)."""
    df = read_source_table(spark, source, table, wh.declared.get(table))
    return wh.overwrite(df, table, "seed", scd2.part_of_history() if table == "dim_users" else None)


# -- fact load -------------------------------------------------------------------------
LOAD_MODES = ("append", "once", "increment")


def load_fact_table(spark: SparkSession, source: Source, wh: Warehouse, table: str,
                    mode: str = "append", run: str | None = None) -> str:
    """Load the source ``table`` into its stored copy, conformed to the declared schema.

    ``append`` adds the whole source, keeping every row and duplicate (a full daily copy).
    ``once`` adds only rows without an equal stored row (exact repeats inside the source
    once), so a retry or rerun adds nothing. ``increment`` adds only rows above the
    stored high-water mark on ``id`` (see ``load_increment``).

    With ``run`` (a daily run's key), ``append`` and ``increment`` write the run's rows to
    a folder of their own that a rerun of the same run replaces, so even a run stopped
    between the write and its stage marker stores each source row once per run.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"load mode must be one of {LOAD_MODES}")
    if mode == "increment":
        load_increment(spark, source, wh, table, run=run)
        return wh.current(table)[2]
    schema = wh.declared[table]
    src = read_source_table(spark, source, table, schema)
    if mode == "once":
        stored = conform(wh.read(table), schema) if wh.exists(table) else None
        return wh.append(new_rows(src, stored), table)
    if run is not None:
        return wh.write_batch(src, table, f"run-{run}")
    return wh.append(src, table)


def load_facts(spark: SparkSession, source: Source, wh: Warehouse,
               tables: Sequence[str] = tuple(FACT_TABLES), mode: str = "append",
               run: str | None = None) -> list[str]:
    """Load every activity table in order; a failure stops before the next table.

    With ``run`` each finished table is recorded, and tables already recorded for that
    run are skipped.
    """
    done = []
    for table in tables:
        stage = f"load_{table}"
        if run is not None and wh.stage_done(run, stage):
            continue
        load_fact_table(spark, source, wh, table, mode=mode, run=run)
        if run is not None:
            wh.mark_done(run, stage)
        done.append(table)
    return done


def load_increment(spark: SparkSession, source: Source, wh: Warehouse, table: str,
                   key: str = "id", initial_mark: int | None = None,
                   run: str | None = None, upto: int | None = None,
                   store_mark: bool = True) -> tuple[DataFrame, int]:
    """Append only the source rows whose ``key`` is above the stored high-water mark.

    ``upto`` leaves rows with a larger ``key`` for a later load.

    The mark is read from the warehouse (``initial_mark`` the first time; without either,
    everything with a non-NULL key is new). The new mark, the largest key appended, is
    stored only after the append has committed, and never moves backwards. Without
    ``store_mark`` the caller stores it, with ``store_mark_of``, once the counts cover the rows.

    With ``run`` the mark the run started from is recorded and the rows go to that run's
    own folder, so repeating the run, even after it stored its new mark, extracts the
    same rows and replaces its folder: no row is lost or stored twice. Returns the rows
    extracted by this run and the new mark.
    """
    mark_key = f"{table}.{key}.mark"
    stored = wh.get_value(mark_key)
    mark = int(stored) if stored is not None else initial_mark
    src = read_source_table(spark, source, table, wh.declared.get(table))
    if mark is None:
        mark = (src.agg(F.min(key)).first()[0] or 0) - 1
    if run is not None:
        start_key = f"{mark_key}.start.{run}"
        started = wh.get_value(start_key)
        if started is None:
            wh.set_value(start_key, str(mark))
        else:
            mark = int(started)
    fresh = incremental_rows(src, mark, key)
    if upto is not None:
        fresh = fresh.where(F.col(key) <= upto)
    new_mark = high_water_mark(fresh, mark, key)
    if run is not None:
        wh.write_batch(fresh, table, f"run-{run}")
    else:
        wh.append(fresh, table)
    if store_mark:
        store_mark_of(wh, table, new_mark, key)
    return fresh, new_mark


def store_mark_of(wh: Warehouse, table: str, mark: int, key: str = "id") -> None:
    """Move a table's high-water mark up to ``mark``."""
    stored = wh.get_value(f"{table}.{key}.mark")
    if stored is None or mark > int(stored):
        wh.set_value(f"{table}.{key}.mark", str(mark))


def advance_engagement(spark: SparkSession, source: Source, wh: Warehouse, as_of: datetime | date | str,
                       upto: Mapping[str, int] | None = None) -> str:
    """Load the activity beyond each table's mark and bring counts and scores up to date.

    The marks are stored last. A run that stops before that loads the same rows again, in place of
    those it left, and counts in full; so nothing is lost or counted twice. ``upto`` leaves rows
    with larger ids to a later load.
    """
    marks = {}
    for table in SCORED_TABLES:
        wh.create(table)
        marks[table] = load_increment(spark, source, wh, table, run=stamp(as_of), upto=(upto or {}).get(table), store_mark=False)[1]
    path = rebuild_engagement(wh, as_of, incremental=True, marks=marks)
    for table, mark in marks.items():
        store_mark_of(wh, table, mark)
    return path


# -- users -----------------------------------------------------------------------------
SNAPSHOTS_TABLE = "user_snapshots"


def extract_at(spark: SparkSession, source: Source, as_of: datetime | date | str,
               users_table: str = SNAPSHOTS_TABLE) -> DataFrame:
    """The user extract taken at ``as_of``, renamed to staging columns.

    A ``users_table`` without an ``as_of`` column, as the application's database has it,
    holds the users as they are now and is taken whole.
    """
    users = read_source_table(spark, source, users_table)
    if "as_of" not in users.columns:
        return scd2.rename_key(conform(users, USERS))
    return scd2.staged_extract(conform(users, USER_SNAPSHOTS), as_of)


def stage_users(spark: SparkSession, source: Source, wh: Warehouse,
                as_of: datetime | date | str, users_table: str = SNAPSHOTS_TABLE) -> str:
    """Replace staging with the extract at ``as_of`` (id renamed to user_id)."""
    users = extract_at(spark, source, as_of, users_table)
    return wh.overwrite(conform(users, STG_USERS), "stg_users", label=stamp(as_of))


def merge_staged_users(wh: Warehouse, as_of: datetime | date | str, null_safe: bool = False,
                       close_missing: bool = False) -> str:
    """Merge stored staging into the stored history and store the result as a new snapshot.

    The day's quarantined staged rows are added to ``quarantine_stg_users`` first (in a
    folder of that day, replaced if the day is merged again), so the table keeps every
    day's refused rows. A history snapshot already written for this ``as_of`` is not
    written again. Versions closed before this merge are not written again either: their
    files stay in the table.
    """
    label = stamp(as_of)
    cur = wh.current("dim_users")
    if cur is not None and cur[1] == label:
        return cur[2]
    dim = wh.read("dim_users")
    staged = wh.read("stg_users")
    if close_missing:
        scd2.require_users(staged)
    result = scd2.scd2_merge(dim, staged, as_of, null_safe=null_safe,
                             close_missing=close_missing)
    return store_history(wh, result, as_of, label)


def store_history(wh: Warehouse, result: scd2.MergeResult, as_of: datetime | date | str, label: str,
                  all_rows: bool = False) -> str:
    """Store a merge's quarantined rows, then the next history as a new snapshot.

    ``all_rows`` writes settled versions again too, for a merge that may change them.
    """
    refused = result.quarantine.withColumn("as_of", F.lit(utc_instant(as_of)).cast("timestamp"))
    wh.write_batch(refused, QUARANTINE_USERS, f"day-{stamp(as_of)}")
    # Open and settled versions lie in folders of their own, so the settled ones just stay. A
    # history written in another way is split once.
    settled = None if all_rows else wh.folders_of("dim_users", scd2.SETTLED)
    rows = result.dimension if settled is None else result.active
    return wh.overwrite(rows, "dim_users", label, scd2.part_of_history(), settled)


COUNTS_TABLE = "activity_counts"
SCORED_TABLES = ("posts", "comments", "likes")


def _stored_activities(wh: Warehouse, rows: dict[str, DataFrame] | None = None
                       ) -> list[eng.Activity]:
    frames = rows or {t: wh.read(t) for t in SCORED_TABLES}
    return eng.standard_activities(frames["posts"], frames["comments"], frames["likes"])


def refresh_counts(wh: Warehouse, run: str, marks: Mapping[str, int] | None = None) -> DataFrame:
    """Stored per-actor distinct counts that cover the activity tables as they are now.

    Each counts snapshot records what the activity tables held when it was computed and
    their high-water marks. If since then the only change is this run's own folder in
    each table, written by a high-water-mark load that started from exactly the recorded
    mark (so its ids lie above every counted id and every key is new), the counts are
    advanced by that folder's rows alone: the daily cost follows the new rows, not the
    whole history. Any other change (a full append, a repeat-removal rewrite, a failed
    write's leftovers, a load from another mark) leads to a full recount, so the counts
    are always exact. ``marks`` are those that the tables will have once this run is complete.
    """
    acts = _stored_activities(wh)
    wh.declared[COUNTS_TABLE] = eng.counts_schema(acts)
    now = {"tables": {t: wh.contents(t) for t in SCORED_TABLES},
           "marks": {t: str(marks[t]) if marks else wh.get_value(f"{t}.id.mark") for t in SCORED_TABLES}}
    cur = wh.current(COUNTS_TABLE)
    basis = None
    if cur is not None:
        text = wh.get_value(f"{COUNTS_TABLE}.basis.{cur[2].rsplit('/', 1)[1]}")
        basis = json.loads(text) if text else None
    if basis == now:
        return wh.read(COUNTS_TABLE)

    def only_this_run(t: str) -> bool:
        added = [*basis["tables"][t], wh.batch_folder(t, f"run-{run}")]
        started = wh.get_value(f"{t}.id.mark.start.{run}")
        return added == now["tables"][t] and started is not None and started == basis["marks"][t]

    if basis is not None and all(only_this_run(t) for t in SCORED_TABLES):
        fresh = {t: wh.read_batch(t, f"run-{run}") for t in SCORED_TABLES}
        counts = eng.advance_counts(wh.read(COUNTS_TABLE),
                                    eng.activity_keys(_stored_activities(wh, fresh)), acts)
    else:
        counts = eng.activity_counts(acts)
    path = wh.overwrite(counts, COUNTS_TABLE, label=run)
    wh.set_value(f"{COUNTS_TABLE}.basis.{path.rsplit('/', 1)[1]}", json.dumps(now))
    return wh.read(COUNTS_TABLE)


def rebuild_engagement(wh: Warehouse, as_of: datetime | date | str, incremental: bool = False,
                       marks: Mapping[str, int] | None = None) -> str:
    """Replace the stored engagement table (schema included) from the stored tables.

    With ``incremental`` the scores come from stored per-actor counts kept current by
    ``refresh_counts``; otherwise every stored activity row is counted again.
    """
    dim = wh.read("dim_users")
    if incremental:
        counts = refresh_counts(wh, stamp(as_of), marks)
        scores = eng.scores_from_counts(dim, counts, _stored_activities(wh), as_of)
    else:
        scores = eng.user_engagement(dim, _stored_activities(wh), as_of, ordered=False)
    return wh.replace(scores, ENGAGEMENT_TABLE, label=stamp(as_of))


def read_engagement(wh: Warehouse) -> DataFrame:
    """The stored engagement table in score order."""
    return wh.read(ENGAGEMENT_TABLE).orderBy(*engagement_order())


# -- the daily run ---------------------------------------------------------------------
DAILY_STAGES = ("load_facts", "stage_users", "merge_users", "engagement")


def daily_refresh(spark: SparkSession, source: Source, wh: Warehouse,
                  as_of: datetime | date | str, load: str = "append",
                  users_table: str = SNAPSHOTS_TABLE) -> DataFrame:
    """One daily run: append the activity tables, stage the day's user extract, merge it
    into the history, rebuild the scores; every stage uses the same ``as_of``.

    Stages run in order and the run stops at the first failure: stored tables written by
    earlier stages stay readable, later ones are untouched. Each finished stage is
    recorded for ``as_of``, so starting the run again resumes after the last finished
    stage. ``load`` is the fact load mode (``append``, ``once`` or ``increment``, see
    ``load_fact_table``); with ``increment`` the scores come from stored per-actor counts
    advanced by the run's new rows only (``refresh_counts``). Returns the stored
    engagement table, in score order.
    """
    run = stamp(as_of)
    if not wh.stage_done(run, "load_facts"):
        load_facts(spark, source, wh, mode=load, run=run)
        wh.mark_done(run, "load_facts")
    if not wh.stage_done(run, "stage_users"):
        stage_users(spark, source, wh, as_of, users_table)
        wh.mark_done(run, "stage_users")
    if not wh.stage_done(run, "merge_users"):
        merge_staged_users(wh, as_of)
        wh.mark_done(run, "merge_users")
    if not wh.stage_done(run, "engagement"):
        rebuild_engagement(wh, as_of, incremental=load == "increment")
        wh.mark_done(run, "engagement")
    return read_engagement(wh)


def extract_days(snapshots: DataFrame) -> list[datetime]:
    """Distinct load times of the user extracts, ascending, as UTC instants.

    One value per extract day, so what reaches the driver is bounded by the calendar.
    """
    micros = snapshots.select(F.unix_micros("as_of").alias("t")).distinct().orderBy("t")
    return [datetime.fromtimestamp(r[0] / 1_000_000, tz=timezone.utc)
            for r in micros.collect() if r[0] is not None]


def backfill_users(spark: SparkSession, source: Source, wh: Warehouse, as_of: datetime | date | str,
                   null_safe: bool = False) -> DataFrame:
    """Apply the extract taken at ``as_of`` to a stored history that later days were merged into.

    The extracts of those days are read again, but only for users whose history changes. Extracts
    that are still missing may follow in any order. The corrected history is a new snapshot; the
    earlier one stays readable until it is written whole. Returns the stored history.
    """
    snaps = read_source_table(spark, source, SNAPSHOTS_TABLE, USER_SNAPSHOTS)
    late = conform(scd2.staged_extract(snaps, as_of), STG_USERS)
    merged = [d for d in extract_days(snaps) if d > utc_instant(as_of) and wh.stage_done(stamp(d), "merge_users")]
    later = scd2.rename_key(snaps.where(F.col("as_of").isin([at(d) for d in merged]) if merged else F.lit(False)))
    result = backfill(wh.read("dim_users"), late, as_of, later, null_safe=null_safe)
    store_history(wh, result, as_of, f"late-{stamp(as_of)}", all_rows=True)
    wh.mark_done(stamp(as_of), "merge_users")
    return wh.read("dim_users")


def scd2_replay(spark: SparkSession, source: Source, wh: Warehouse,
                null_safe: bool = False, missing: Sequence[datetime | date | str] = ()) -> DataFrame:
    """Apply every daily user extract to the stored history in ``as_of`` order.

    Each day is staged and merged as ``scd2_merge`` does and stored as its own snapshot,
    which also cuts the plan's lineage between days. Days whose snapshot already exists
    are skipped, so a stopped replay resumes from the last completed day. So are the days in
    ``missing``, whose extracts have not arrived (see ``backfill_users``).
    """
    snaps = read_source_table(spark, source, "user_snapshots", USER_SNAPSHOTS)
    absent = {stamp(d) for d in missing}
    for day in extract_days(snaps):
        run = stamp(day)
        if run in absent or wh.stage_done(run, "merge_users"):
            continue
        wh.overwrite(conform(scd2.staged_extract(snaps, day), STG_USERS), "stg_users", label=run)
        merge_staged_users(wh, day, null_safe=null_safe)
        wh.mark_done(run, "merge_users")
    return wh.read("dim_users")


def dedup_stored(wh: Warehouse, table: str) -> DataFrame:
    """Replace a stored activity table by its distinct rows; the new snapshot becomes
    current only after it is completely written."""
    wh.overwrite(fact_dedup(wh.read(table)), table, label="dedup")
    return wh.read(table)


def replicate_table(spark: SparkSession, source: Source, wh: Warehouse, table: str,
                    target: str | None = None, preview_rows: int = 20) -> DataFrame:
    """Show up to ``preview_rows`` source rows, then copy the table whole into the
    warehouse under ``target`` (default the same name), replacing earlier content and
    keeping the source's columns, order and types."""
    src = read_source_table(spark, source, table)
    src.limit(preview_rows).show(preview_rows, truncate=False)
    name = target or table
    wh.replace(src, name, label="copy")
    return wh.read(name)


EXPORT_MODES = ("append", "overwrite")


def export_table(wh: Warehouse, table: str, target: Warehouse, mode: str = "overwrite") -> str:
    """Write a stored table for another system, in ``target``'s format; return its folder.

    ``overwrite`` writes a new folder that holds these rows only, ``append`` adds them to the
    current one. Folders of earlier exports stay until their owner removes them.
    """
    if mode not in EXPORT_MODES:
        raise ValueError(f"export mode must be one of {EXPORT_MODES}")
    write = target.add_files if mode == "append" else target.overwrite
    return write(wh.read(table), table)


# What the warehouse publishes by name. The app events are known as events there.
PUBLISHED = {**{t: s for t, s in FACT_TABLES.items() if t != "app_events"}, "events": APP_EVENTS, "users_raw": USERS,
             "stg_users": STG_USERS, "dim_users": DIM_USERS, ENGAGEMENT_TABLE: USER_ENGAGEMENT}


def publish(spark: SparkSession, source: Source, catalog: Catalog, as_of: datetime | date | str,
            location: str | None = None) -> list[str]:
    """Create the declared tables in a catalog and fill them from the source; return their names.

    Activity is added to what the tables hold, as a daily load does. The user history, the users
    staged at ``as_of`` and the scores replace what was there. ``users_raw`` is only created: it
    takes copies that are made by hand.
    """
    catalog.create_namespace(location)
    for name, schema in PUBLISHED.items():
        catalog.create(name, schema)
    for table, schema in FACT_TABLES.items():
        catalog.append(read_source_table(spark, source, table, schema), "events" if table == "app_events" else table)
    catalog.overwrite(extract_at(spark, source, as_of), "stg_users")
    catalog.overwrite(read_source_table(spark, source, "dim_users", DIM_USERS), "dim_users")
    activities = eng.standard_activities(catalog.read("posts"), catalog.read("comments"), catalog.read("likes"))
    catalog.overwrite(eng.user_engagement(catalog.read("dim_users"), activities, as_of, ordered=False), ENGAGEMENT_TABLE)
    return list(PUBLISHED)


# -- daily sketches of active users ------------------------------------------------------
ACTIVE_TABLE = "active_users"


def add_active_users(wh: Warehouse, tables: Sequence[DataFrame], run: str) -> None:
    """Store a sketch of the users active on each day of newly loaded activity.

    Nothing stored is read again. Rows of earlier days that arrive late just add another sketch
    of their day. A repeated ``run`` takes the place of its first attempt.
    """
    wh.write_batch(active.daily_sketches(tables), ACTIVE_TABLE, f"run-{run}")


# -- summaries of loads --------------------------------------------------------------------
LOAD_COUNTS, LOAD_VALUES = "load_counts", "load_values"


def add_load_summaries(wh: Warehouse, tables: Mapping[str, DataFrame], run: str) -> None:
    """Store what newly loaded whole days of activity look like, for comparison with other days.

    Earlier activity is not read. A repeated ``run`` takes the place of its first attempt.
    """
    wh.write_batch(drift.load_values(tables), LOAD_VALUES, f"run-{run}")
    wh.write_batch(drift.load_counts(tables), LOAD_COUNTS, f"run-{run}")
