"""Applying a daily user extract that arrives after later days were merged.

In time, the extract would have been compared with the versions open at its load time, and each
later extract with what it left. So only users whose late row differs from the version valid then,
or who had none, can have another history. For these, the versions open at that time are
restored, and the late row and all later ones are applied again, user by user, by the rules of the
daily merge. That ends a version earlier, splits it in two, or makes a later one needless. All other
versions pass through unread.

Plan shape: the late extract is compared with the versions open at its load time, once; the later
extracts are cut to the affected users before they are grouped. A user has one row per extract at
most, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmart.functions.columns import at, changed
from socialmart.operators.scd2 import (
    DEFAULT_KEY_BUCKETS, DIM_COLUMNS, VALUE_COLUMNS, MergeResult, assign_keys, history_bounds, quarantined_rows,
    staged_by_user,
)
from socialmart.schemas import TRACKED

_STATE = [c for c in DIM_COLUMNS if c != "user_id"]


def _clean_rows(extracts: DataFrame) -> DataFrame:
    """One row per user and load time: the staged values of users staged with one set of values."""
    values = F.struct(*VALUE_COLUMNS)
    per_day = extracts.where("user_id is not null").groupBy("user_id", "as_of").agg(F.min(values).alias("lo"), F.max(values).alias("hi"))
    return per_day.where(F.col("lo").eqNullSafe(F.col("hi"))).select("user_id", "as_of", "lo.*")


def _replayed(tracked: Sequence[str], null_safe: bool) -> Column:
    """A user's versions after the merges in ``days``, from the versions ``open`` before them.

    A version that is opened as it was opened before, by the same values at the same time,
    keeps the id it has in ``later``; others get a NULL id.
    """

    def differs(version: Column, day: Column) -> Column:
        return F.coalesce(changed(version, day, tracked, null_safe), F.lit(False))

    def opened(day: Column) -> Column:
        same = lambda v: v["from_date"].eqNullSafe(day["as_of"]) & F.forall(F.array(*(v[c].eqNullSafe(day[c]) for c in VALUE_COLUMNS)), lambda x: x)
        fields = {c: day[c] for c in VALUE_COLUMNS} | {
            "id": F.get(F.filter("later", same), F.lit(0))["id"], "from_date": day["as_of"],
            "to_date": F.lit(None).cast("timestamp"), "is_current": F.lit(True)}
        return F.struct(*(fields[c].alias(c) for c in _STATE))

    def closed(version: Column, day: Column) -> Column:
        fields = {c: version[c] for c in _STATE} | {"to_date": day["as_of"], "is_current": F.lit(False)}
        return F.struct(*(fields[c].alias(c) for c in _STATE))

    def merge(state: Column, day: Column) -> Column:
        moves = (F.size(state["open"]) == 0) | F.exists(state["open"], lambda v: differs(v, day))
        stay = F.filter(state["open"], lambda v: ~differs(v, day))
        gone = F.transform(F.filter(state["open"], lambda v: differs(v, day)), lambda v: closed(v, day))
        return F.struct(F.when(moves, F.concat(stay, F.array(opened(day)))).otherwise(stay).alias("open"),
                        F.concat(state["closed"], gone).alias("closed"))

    start = F.struct(F.col("open"), F.filter("open", lambda v: F.lit(False)).alias("closed"))
    return F.aggregate("days", start, merge, lambda state: F.concat(state["closed"], state["open"]))


def backfill(dim: DataFrame, late: DataFrame, as_of: datetime | date | str, later: DataFrame,
             tracked: Sequence[str] = TRACKED, null_safe: bool = False,
             buckets: int = DEFAULT_KEY_BUCKETS) -> MergeResult:
    """The history ``dim`` as it were if the extract ``late``, taken at ``as_of``, had come in time.

    ``late`` has staged rows, and ``later`` those of every extract after ``as_of`` that was merged, with
    its load time in ``as_of``. Rows of ``late`` with NULL ids and with ids staged with differing values are
    quarantined. Versions keep their ids as far as they keep their values and their start. An extract
    that was applied before changes nothing, an empty one neither. Of the result, ``active`` holds all
    versions that were not closed at ``as_of``.
    """
    t = at(as_of)
    clean = staged_by_user(late).where("not _conflict").drop("_conflict")
    movable = F.coalesce(F.col("user_id").isNotNull() & (F.col("is_current") | (F.col("to_date") > t) | (F.col("from_date") > t)), F.lit(False))
    moving = dim.where(movable)

    valid = moving.where(F.col("from_date") <= t).select("user_id", F.lit(True).alias("_valid"), *(F.col(c).alias(f"_{c}") for c in tracked))
    old, new = {c: F.col(f"_{c}") for c in tracked}, {c: F.col(c) for c in tracked}
    moved = F.col("_valid").isNull() | changed(old, new, tracked, null_safe)
    affected = clean.join(valid, "user_id", "left").where(moved).select("user_id").distinct()

    rows = clean.withColumn("as_of", t).unionByName(_clean_rows(later))
    day = F.struct("as_of", *VALUE_COLUMNS)
    days = rows.join(affected, "user_id", "left_semi").groupBy("user_id").agg(F.sort_array(F.collect_list(day)).alias("days"))
    versions = moving.groupBy("user_id").agg(F.collect_list(F.struct(*_STATE)).alias("versions"))
    users = days.join(versions, "user_id", "left")
    none = F.array().cast(versions.schema["versions"].dataType)
    users = users.withColumn("versions", F.coalesce("versions", none))

    def reopened(v: Column) -> Column:
        # A version that was closed later was open then; one that still is stays as it is.
        still = F.coalesce(v["is_current"], F.lit(False))
        fields = {c: v[c] for c in _STATE} | {"to_date": F.when(still, v["to_date"]), "is_current": F.lit(True)}
        return F.struct(*(fields[c].alias(c) for c in _STATE))

    users = users.select("user_id", "days", F.transform(F.filter("versions", lambda v: v["from_date"] <= t), reopened).alias("open"),
                         F.filter("versions", lambda v: v["from_date"] > t).alias("later"))
    replayed = users.select("user_id", F.explode(_replayed(tracked, null_safe)).alias("v")).select("user_id", "v.*").select(*DIM_COLUMNS)
    base, _ = history_bounds(dim)
    fresh = assign_keys(replayed.where("id is null"), base, ("user_id", "from_date"), buckets)
    active = (moving.join(affected, "user_id", "left_anti").select(*DIM_COLUMNS)
              .unionByName(replayed.where("id is not null")).unionByName(fresh.select(*DIM_COLUMNS)))
    return MergeResult(dim.where(~movable).select(*DIM_COLUMNS).unionByName(active), quarantined_rows(late), active)
