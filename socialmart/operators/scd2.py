"""Type 2 slowly changing dimension for user profiles.

Every version of a user is one row: ``id`` (surrogate key), ``user_id`` (business key),
the tracked ``username`` and ``display_name``, the carried ``created_at``, and its validity
interval ``[from_date, to_date)`` with ``is_current`` true while ``to_date`` is NULL.

Applying a daily extract (``scd2_merge``):

* Staged rows with a NULL key, or keys staged with different values, are quarantined;
  exact repeats count once.
* A staged user without a current version gets a new open version.
* A staged user whose username or display name differs from a current version (both
  sides non-NULL; case, white space and Unicode form count) closes that version at
  ``as_of`` and opens one new version. A change only to or from NULL is not a change
  (three-valued ``<>``), unless ``null_safe`` is set.
* ``created_at`` is carried, never compared. Absent users stay current (unless
  ``close_missing``), and closed versions and NULL-key rows are never touched.

Plan shape: the extract is reduced to one row per user by a single map-side-combined
aggregate (min and max of the value struct tell a clean key from a conflicting one and
give its row). Closed versions pass through without a shuffle; only current versions
are joined to the extract on ``user_id``. Whether a user gets a new version comes from
a second, narrow join of the current keys and tracked values; the extract's aggregate
is shared by both joins. New ids are numbered within hash buckets of the user key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmart.functions.columns import at, changed
from socialmart.schemas import DIM_USERS, STG_USERS, TRACKED
from socialmart.session import utc_instant

STAGED_COLUMNS = tuple(f.name for f in STG_USERS.fields)
DIM_COLUMNS = tuple(f.name for f in DIM_USERS.fields)
VALUE_COLUMNS = ("username", "display_name", "created_at")

# Surrogate keys are numbered within this many hash buckets of the business key.
DEFAULT_KEY_BUCKETS = 256


class MergeRejected(ValueError):
    """The extract cannot be applied (load time before the history, or empty extract)."""


# -- reading the history ---------------------------------------------------------------
def current_rows(dim: DataFrame) -> DataFrame:
    """Open versions: ``is_current`` true; false and NULL flags are dropped.

    Written as an equality so that it reaches the Parquet scan, where row groups of
    closed versions are skipped by their statistics.
    """
    return dim.where(F.col("is_current") == F.lit(True))


def one_current_version(dim: DataFrame) -> DataFrame:
    """One open version per non-NULL user: where a dirty history holds several current
    rows for a key, the latest ``from_date`` wins, then the highest id.

    A window per user key; each key has few versions, so no task holds a large group.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("from_date").desc_nulls_last(),
                                              F.col("id").desc_nulls_last())
    return (current_rows(dim).where(F.col("user_id").isNotNull())
            .withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank"))


SETTLED = "settled"


def part_of_history() -> Column:
    """``open`` for the current versions of users, which a merge may close; ``settled`` for
    all other rows, which no merge changes."""
    is_open = F.coalesce(F.col("is_current"), F.lit(False)) & F.col("user_id").isNotNull()
    return F.when(is_open, "open").otherwise(SETTLED)


def point_in_time(dim: DataFrame, t: datetime | date | str) -> DataFrame:
    """Versions valid at instant ``t``: ``from_date <= t < to_date`` (open if NULL).

    Intervals are half open, so at a boundary the later version is the valid one.
    """
    ts = at(t)
    return dim.where((F.col("from_date") <= ts)
                     & (F.col("to_date").isNull() | (ts < F.col("to_date"))))


# -- staging ---------------------------------------------------------------------------
def rename_key(users: DataFrame, source: str = "id", target: str = "user_id") -> DataFrame:
    """Rename the source id to the business key; other columns stay as and where they are."""
    return users.withColumnRenamed(source, target)


def staged_extract(snapshots: DataFrame, as_of: datetime | date | str) -> DataFrame:
    """The extract loaded at ``as_of`` as staged rows (``user_id`` and the values).

    Repeats and NULL ids are kept; the equality filter on ``as_of`` reaches the Parquet
    scan as a pushed filter.
    """
    return (rename_key(snapshots.where(F.col("as_of") == at(as_of)))
            .select(*STAGED_COLUMNS))


# -- change detection ------------------------------------------------------------------
def _value_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in VALUE_COLUMNS])


def change_pairs(staged: DataFrame, dim: DataFrame, tracked: Sequence[str] = TRACKED,
                 null_safe: bool = False) -> DataFrame:
    """One row per (staged row, current version) of the same non-NULL ``user_id``.

    Columns: the staged ``user_id``, values and ``created_at``, the version's ``dim_id``,
    and ``changed`` in three-valued logic (NULL when the only differences involve NULL).
    Repeated staged rows give repeated pairs.
    """
    cur = current_rows(dim).select(
        F.col("id").alias("dim_id"), F.col("user_id").alias("_d_user_id"),
        *[F.col(c).alias(f"_d_{c}") for c in tracked])
    pairs = staged.join(cur, staged["user_id"] == cur["_d_user_id"], "inner")
    old = {c: F.col(f"_d_{c}") for c in tracked}
    new = {c: F.col(c) for c in tracked}
    return pairs.withColumn("changed", changed(old, new, tracked, null_safe)).drop(
        "_d_user_id", *[f"_d_{c}" for c in tracked])


def change_predicate(staged: DataFrame, dim: DataFrame, tracked: Sequence[str] = TRACKED,
                     null_safe: bool = False) -> DataFrame:
    """Per pair of staged row and current version: ``user_id, dim_id, username,
    display_name`` (staged values) and ``changed``."""
    return change_pairs(staged, dim, tracked, null_safe).select(
        "user_id", "dim_id", "username", "display_name", "changed")


def changed_rows(staged: DataFrame, dim: DataFrame, tracked: Sequence[str] = TRACKED,
                 null_safe: bool = False) -> DataFrame:
    """Staged rows that differ from a current version of their user, once per such pair."""
    return (change_pairs(staged, dim, tracked, null_safe)
            .where(F.coalesce(F.col("changed"), F.lit(False)))
            .select(*STAGED_COLUMNS))


def matched_rows(staged: DataFrame, dim: DataFrame, tracked: Sequence[str] = TRACKED,
                 null_safe: bool = False) -> DataFrame:
    """Current versions that some staged row of the same user changes: the versions a
    merge closes. Each version once, all columns unchanged."""
    cur = current_rows(dim)
    s = staged.select("user_id", *tracked)
    old = {c: cur[c] for c in tracked}
    new = {c: s[c] for c in tracked}
    cond = (cur["user_id"] == s["user_id"]) & F.coalesce(
        changed(old, new, tracked, null_safe), F.lit(False))
    return cur.join(s, cond, "left_semi")


def unmatched_rows(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged rows whose ``user_id`` has no current version (NULL keys never match)."""
    cur_keys = current_rows(dim).select("user_id").where(F.col("user_id").isNotNull())
    return staged.join(cur_keys, staged["user_id"] == cur_keys["user_id"], "left_anti")


def project_merge_key(staged: DataFrame, dim: DataFrame, tracked: Sequence[str] = TRACKED,
                      null_safe: bool = False) -> DataFrame:
    """The source of a single-statement merge: every staged row keyed by its ``user_id``,
    plus a NULL-keyed copy per (staged row, changed current version) pair, which can never
    match and so becomes the insert of the new version."""
    keyed = staged.select(F.col("user_id").alias("merge_key"), *STAGED_COLUMNS)
    unkeyed = changed_rows(staged, dim, tracked, null_safe).select(
        F.lit(None).cast("bigint").alias("merge_key"), *STAGED_COLUMNS)
    return keyed.unionByName(unkeyed)


merge_source_union = project_merge_key


# -- validation ------------------------------------------------------------------------
def staged_by_user(staged: DataFrame) -> DataFrame:
    """One row per non-NULL staged ``user_id``: its values (when clean) and ``_conflict``.

    A key is clean when all its staged rows carry one (username, display_name,
    created_at), NULL equal to NULL; min and max of that struct agree exactly then, so
    one aggregate with map-side combine decides it, however hot the key.
    """
    per_user = (staged.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.min(_value_struct()).alias("_lo"), F.max(_value_struct()).alias("_hi")))
    return per_user.select(
        "user_id",
        *[F.col(f"_lo.{c}").alias(c) for c in VALUE_COLUMNS],
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"))


def quarantined_rows(staged: DataFrame) -> DataFrame:
    """Distinct staged rows the merge must not apply, with ``reason``: ``null_id`` or
    ``conflicting_values`` (the key is staged with two or more distinct values)."""
    conflicts = staged_by_user(staged).where("_conflict").select("user_id")
    bad_keys = staged.join(conflicts, "user_id", "left_semi").withColumn(
        "reason", F.lit("conflicting_values"))
    null_keys = staged.where(F.col("user_id").isNull()).withColumn("reason", F.lit("null_id"))
    return bad_keys.unionByName(null_keys).distinct()


def validate_staged_users(snapshots: DataFrame) -> DataFrame:
    """Offending rows of every extract in ``snapshots`` (keyed by ``as_of``): distinct
    rows with a NULL id or with an id staged with conflicting values that day."""
    keyed = snapshots.withColumn("_day", F.col("as_of"))
    per_day_user = (keyed.where(F.col("id").isNotNull())
                    .groupBy("_day", "id")
                    .agg(F.min(_value_struct()).alias("_lo"), F.max(_value_struct()).alias("_hi"))
                    .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
                    .select("_day", "id"))
    conflicting = (keyed.join(per_day_user, ["_day", "id"], "left_semi")
                   .withColumn("reason", F.lit("conflicting_values")))
    null_ids = keyed.where(F.col("id").isNull()).withColumn("reason", F.lit("null_id"))
    return (conflicting.unionByName(null_ids).drop("_day").distinct()
            .select("as_of", "id", "username", "display_name", "created_at", "reason"))


# -- surrogate keys --------------------------------------------------------------------
def assign_keys(rows: DataFrame, base: int, order: Sequence[str],
                buckets: int = DEFAULT_KEY_BUCKETS, key: str = "user_id") -> DataFrame:
    """Give every row a fresh ``id`` above ``base``: unique, repeatable, with gaps.

    Rows are spread over ``buckets`` hash buckets of ``key`` and numbered within their
    bucket in ``order``; ``id = base + (n - 1) * buckets + bucket + 1``. No step runs in a
    single task, and the same input always gets the same ids. ``order`` must make rows of
    one bucket distinct for the ids to be repeatable.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (rows.withColumn("_bucket", bucket)
            .withColumn("_n", F.row_number().over(w))
            .withColumn("id", (F.lit(int(base)) + (F.col("_n") - 1) * F.lit(buckets)
                               + F.col("_bucket") + F.lit(1)).cast("bigint"))
            .drop("_bucket", "_n"))


def history_bounds(dim: DataFrame) -> tuple[int, int | None]:
    """Highest surrogate id (0 when empty) and latest ``from_date`` of the dimension, the
    latter in microseconds since the epoch (NULL-free instants, no time zone involved)."""
    row = dim.agg(F.max("id").alias("m"), F.unix_micros(F.max("from_date")).alias("f")).first()
    return int(row["m"] or 0), row["f"]


def _micros(value: datetime | date | str) -> int:
    delta = utc_instant(value) - datetime(1970, 1, 1, tzinfo=utc_instant(value).tzinfo)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def check_as_of(as_of: datetime | date | str, latest_from_micros: int | None) -> None:
    """Reject a load time earlier than the latest ``from_date`` already in the history."""
    if latest_from_micros is not None and _micros(as_of) < latest_from_micros:
        raise MergeRejected(
            f"load time {utc_instant(as_of).isoformat()} is earlier than the latest "
            f"from_date already in the history")


# -- the merge -------------------------------------------------------------------------
@dataclass(frozen=True)
class MergeResult:
    """The next dimension, the staged rows that were quarantined instead of applied, and
    ``active``: the dimension without the rows that were settled before (``part_of_history``)."""

    dimension: DataFrame
    quarantine: DataFrame
    active: DataFrame


def scd2_expire(dim: DataFrame, staged: DataFrame, as_of: datetime | date | str,
                tracked: Sequence[str] = TRACKED, null_safe: bool = False) -> DataFrame:
    """All dimension rows, with each current version that a staged row of its user
    changes closed at ``as_of`` (``to_date = as_of``, ``is_current`` false)."""
    cur = current_rows(dim)
    settled = dim.where(~F.coalesce(F.col("is_current"), F.lit(False)))
    s = staged.select(F.col("user_id").alias("_s_user_id"),
                      *[F.col(c).alias(f"_s_{c}") for c in tracked]).where(
        F.col("_s_user_id").isNotNull()).distinct()
    old = {c: cur[c] for c in tracked}
    new = {c: s[f"_s_{c}"] for c in tracked}
    cond = (cur["user_id"] == s["_s_user_id"]) & F.coalesce(
        changed(old, new, tracked, null_safe), F.lit(False))
    # Semi and anti join on the same keys: each version once, however many staged rows
    # change it, and the two joins share their shuffles.
    closing = _apply_close(cur.join(s, cond, "left_semi"), F.lit(True), as_of)
    staying = cur.join(s, cond, "left_anti")
    return (settled.select(*DIM_COLUMNS).unionByName(closing.select(*DIM_COLUMNS))
            .unionByName(staying.select(*DIM_COLUMNS)))


def _apply_close(df: DataFrame, close: Column, as_of: datetime | date | str) -> DataFrame:
    return df.withColumns({
        "to_date": F.when(close, at(as_of)).otherwise(F.col("to_date")),
        "is_current": F.when(close, F.lit(False)).otherwise(F.col("is_current")),
    })


def new_versions(rows: DataFrame, as_of: datetime | date | str, base: int,
                 buckets: int = DEFAULT_KEY_BUCKETS) -> DataFrame:
    """Open versions for staged rows: values as staged, ``from_date = as_of``, open
    interval, current, fresh ids above ``base``."""
    opened = rows.select(*STAGED_COLUMNS).withColumns({
        "from_date": at(as_of),
        "to_date": F.lit(None).cast("timestamp"),
        "is_current": F.lit(True),
    })
    return assign_keys(opened, base, order=STAGED_COLUMNS, buckets=buckets).select(*DIM_COLUMNS)


def scd2_insert(dim: DataFrame, staged: DataFrame, as_of: datetime | date | str,
                tracked: Sequence[str] = TRACKED, null_safe: bool = False,
                buckets: int = DEFAULT_KEY_BUCKETS, base: int | None = None) -> DataFrame:
    """New versions for clean staged users that have no current version or change one."""
    if base is None:
        base, _ = history_bounds(dim)
    clean = staged_by_user(staged).where(~F.col("_conflict")).drop("_conflict")
    flags = _user_flags(dim, clean, tracked, null_safe)
    opening = clean.join(flags, "user_id", "left").where(
        F.col("_has_current").isNull() | F.col("_any_change"))
    return new_versions(opening, as_of, base, buckets)


def _user_flags(dim: DataFrame, clean: DataFrame, tracked: Sequence[str],
                null_safe: bool) -> DataFrame:
    cur = current_rows(dim).where(F.col("user_id").isNotNull())
    old = {c: cur[c] for c in tracked}
    new = {c: clean[c] for c in tracked}
    pairs = cur.join(clean, cur["user_id"] == clean["user_id"], "inner").select(
        cur["user_id"].alias("user_id"),
        F.coalesce(changed(old, new, tracked, null_safe), F.lit(False)).alias("_chg"))
    return pairs.groupBy("user_id").agg(F.lit(True).alias("_has_current"),
                                       F.max("_chg").alias("_any_change"))


def scd2_merge(dim: DataFrame, staged: DataFrame, as_of: datetime | date | str,
               tracked: Sequence[str] = TRACKED, null_safe: bool = False,
               close_missing: bool = False,
               buckets: int = DEFAULT_KEY_BUCKETS) -> MergeResult:
    """Apply one extract (``staged``: user_id, username, display_name, created_at) to the
    history ``dim`` at load time ``as_of``; see the module notes for the rules.

    With ``close_missing`` the current versions of users absent from the extract are
    closed too (a quarantined key counts as present) and an extract without rows is refused;
    see ``require_users`` for extracts whose keys are all NULL.
    Raises ``MergeRejected`` when ``as_of`` is earlier than the latest ``from_date``.
    """
    base, latest_from = history_bounds(dim)
    check_as_of(as_of, latest_from)
    if close_missing and staged.isEmpty():
        raise MergeRejected("refusing to close every user on an empty extract")

    per_user = staged_by_user(staged)
    s = per_user.select(F.col("user_id").alias("_s_user_id"),
                        *[F.col(c).alias(f"_s_{c}") for c in VALUE_COLUMNS], "_conflict")
    # Closed versions, rows with a NULL flag and rows without a user never change: they pass
    # through without a shuffle, and only the current versions of users are joined to the extract.
    # (Not current, NULL flag included, written so that it reaches the scan.)
    settled = dim.where((F.col("is_current") == F.lit(False)) | F.col("is_current").isNull()
                        | F.col("user_id").isNull()).select(*DIM_COLUMNS)
    joined = current_rows(dim).where(F.col("user_id").isNotNull()).join(s, F.col("user_id") == s["_s_user_id"], "left")

    applied = F.col("_s_user_id").isNotNull() & ~F.col("_conflict")
    old = {c: F.col(c) for c in tracked}
    new = {c: F.col(f"_s_{c}") for c in tracked}
    differs = applied & F.coalesce(changed(old, new, tracked, null_safe), F.lit(False))
    close = differs
    if close_missing:
        close = close | (F.col("user_id").isNotNull() & F.col("_s_user_id").isNull())
    marked = joined.withColumn("_close", differs).withColumn("_close_any", close)

    kept = _apply_close(marked, F.col("_close_any"), as_of).select(*DIM_COLUMNS)

    # Users with a current version, and whether any of those versions changes; computed
    # from the join above, which is already partitioned by user_id.
    flags = (marked.where(F.col("_s_user_id").isNotNull())
             .groupBy(F.col("_s_user_id").alias("user_id"))
             .agg(F.max("_close").alias("_any_change")))
    clean = per_user.where(~F.col("_conflict")).drop("_conflict")
    opening = clean.join(flags, "user_id", "left").where(
        F.col("_any_change").isNull() | F.col("_any_change"))
    opened = new_versions(opening, as_of, base, buckets)

    active = kept.unionByName(opened)
    return MergeResult(settled.unionByName(active), quarantined_rows(staged), active)


def require_users(staged: DataFrame) -> None:
    """Refuse an extract without any key: closing the users missing from it would close them all."""
    if staged.where(F.col("user_id").isNotNull()).isEmpty():
        raise MergeRejected("refusing to close every user on an extract without users")


def close_deleted_users(dim: DataFrame, staged: DataFrame, as_of: datetime | date | str,
                        tracked: Sequence[str] = TRACKED,
                        buckets: int = DEFAULT_KEY_BUCKETS) -> MergeResult:
    """``scd2_merge`` that also closes users missing from an extract, which must have some users."""
    require_users(staged)
    return scd2_merge(dim, staged, as_of, tracked, close_missing=True, buckets=buckets)


def column_defaults(staged: DataFrame, as_of: datetime | date | str,
                    base: int = 0, buckets: int = DEFAULT_KEY_BUCKETS) -> DataFrame:
    """Staged rows as dimension rows, omitted columns filled with their defaults:
    ``from_date`` the load time, ``to_date`` NULL, ``is_current`` true, a fresh ``id``.

    Only omitted columns are filled: a column present in ``staged`` keeps its value,
    an explicit NULL included.
    """
    defaults = {"from_date": at(as_of), "to_date": F.lit(None).cast("timestamp"),
                "is_current": F.lit(True)}
    present = set(staged.columns)
    filled = staged.withColumns({k: v for k, v in defaults.items() if k not in present})
    order = [c for c in DIM_COLUMNS if c != "id" and c in filled.columns]
    if "id" in present:
        return filled.select(*DIM_COLUMNS)
    return assign_keys(filled, base, order=order, buckets=buckets).select(*DIM_COLUMNS)
