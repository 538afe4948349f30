"""App telemetry: daily activity per event type from the loaded ``app_events``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_day(c: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def normalized_event_type(c: Column) -> Column:
    """Fold raw variants of an event type: surrounding white space trimmed, letters in
    lower case, hyphens and inner blanks as underscores; blank becomes NULL."""
    bare = F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    folded = F.regexp_replace(bare, r"[\s\-]+", "_")
    return F.when(folded == "", F.lit(None)).otherwise(folded)


def daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC day and folded event type: distinct events (by id) and distinct users.

    Reloaded copies of an event count once. Ids, users and a presence marker of each
    (day, type) go through one repeat removal, shuffled on (day, type, kind, value), so a
    busy day or type is spread over all tasks (the marker collapses map-side); the counts
    per (day, type) are then combined map-side too. Events without a time are left out;
    a NULL event type is a group of its own.
    """
    base = (events.where(F.col("created_at").isNotNull())
            .select(utc_day(F.col("created_at")).alias("day"),
                    normalized_event_type(F.col("event_type")).alias("event_type"),
                    "id", "user_id"))
    keys = ["day", "event_type"]
    kinds = [(0, F.col("id")), (1, F.col("user_id")), (2, F.lit(None).cast("bigint"))]
    parts = [base.select(*keys, F.lit(k).cast("tinyint").alias("kind"), v.alias("value"))
             .where(v.isNotNull() if k < 2 else F.lit(True)) for k, v in kinds]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return tagged.groupBy(*keys).agg(
        F.count_if(F.col("kind") == 0).cast("bigint").alias("events"),
        F.count_if(F.col("kind") == 1).cast("bigint").alias("users"))


def sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each user's visits: events that follow one another within ``pause_minutes``.

    One row per visit with its first and last time, distinct events and distinct posts.
    Events without an id, user or time are left out. A user's events are put in order day
    by day, and only one row per user and day carries a visit over midnight, so a user with
    a large share of all events does not hold up one task.
    """
    rows = (events.select("id", "user_id", "target_id", "created_at").dropna(subset=["id", "user_id", "created_at"])
            .withColumn("_day", utc_day(F.col("created_at"))))
    day = Window.partitionBy("user_id", "_day")
    days = Window.partitionBy("user_id").orderBy("_day")
    micros = F.lit(pause_minutes * 60_000_000)

    def starts(time: Column, before: Column) -> Column:
        return before.isNull() | (F.unix_micros(time) - F.unix_micros(before) > micros)

    ends = rows.groupBy("user_id", "_day").agg(F.max("created_at").alias("_last"))
    ends = ends.select("user_id", "_day", F.lag("_last").over(days).alias("_earlier"))
    times = rows.select("user_id", "_day", "created_at").distinct().join(ends, ["user_id", "_day"])
    before = F.coalesce(F.lag("created_at").over(day.orderBy("created_at")), F.col("_earlier"))
    opened = times.withColumn("_start", F.when(starts(F.col("created_at"), before), F.col("created_at")))
    # The visit still open when a day begins is the last one that started on an earlier day.
    carried = opened.groupBy("user_id", "_day").agg(F.max("_start").alias("_latest"))
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("user_id", "_day", F.max("_latest").over(earlier).alias("_carried"))
    own = F.max("_start").over(day.orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0))
    placed = (opened.withColumn("_own", own).join(carried, ["user_id", "_day"])
              .select("user_id", "created_at", F.coalesce("_own", "_carried").alias("session_start")))
    return (rows.join(placed, ["user_id", "created_at"]).groupBy("user_id", "session_start")
            .agg(F.max("created_at").alias("session_end"), F.count_distinct("id").alias("events"),
                 F.count_distinct("target_id").alias("posts")))


_MEMBERS = ("device", "app_version", "session", "ms", "query")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "columnNameOfCorruptRecord": "_broken"}


def typed_metadata(events: DataFrame) -> DataFrame:
    """Every event with its metadata's members as columns, and the text's ``state``.

    ``state`` is ``missing`` for no text, ``ok`` for exactly one JSON object and else
    ``malformed``; members are read from ``ok`` texts only. The parser stops at the end of a
    value, so the text is parsed inside an object and inside an array: text that follows the
    value breaks at least one of them.
    """
    fields = ", ".join(f"{m} string" for m in _MEMBERS)
    text = F.col("metadata")
    inner = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")),
                        f"v struct<{fields}>, _broken string", _STRICT_JSON)
    listed = F.from_json(F.concat(F.lit('{"v":['), text, F.lit("]}")),
                         f"v array<struct<{fields}>>, _broken string", _STRICT_JSON)
    parsed = events.withColumns({"_one": inner, "_list": listed})
    sound = (F.col("_one._broken").isNull() & F.col("_one.v").isNotNull()
             & F.col("_list._broken").isNull() & (F.size("_list.v") == 1))
    state = (F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit("missing"))
             .when(F.coalesce(sound, F.lit(False)), F.lit("ok")).otherwise(F.lit("malformed")))
    parsed = parsed.withColumn("state", state)
    members = {m: F.when(F.col("state") == "ok", F.col(f"_one.v.{m}")) for m in _MEMBERS}
    members["ms"] = members["ms"].try_cast("bigint")
    return parsed.select("id", "event_type", "user_id", "target_id", "created_at", "state",
                         *[c.alias(m) for m, c in members.items()], "metadata")


FUNNEL = ("view_post", "like_post", "share_post")


def _latest_before(events: DataFrame, value: str) -> DataFrame:
    """Add ``before``, the greatest ``value`` among the user's strictly earlier events.

    Within a day it is a running maximum; earlier days add one row per user and day, so a busy user's
    events are never brought into one task.
    """
    day = Window.partitionBy("user_id", "day").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(F.max(value).alias("_top")).select(
        "user_id", "day", F.max("_top").over(earlier).alias("_carried"))
    return (events.withColumn("_own", F.max(value).over(day)).join(days, ["user_id", "day"])
            .withColumn("before", F.greatest("_own", "_carried")).drop("_own", "_carried"))


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL, days: int = 7) -> DataFrame:
    """How far each user gets through ``steps`` in order, the last at most ``days`` days after the first.

    One row per user who takes the first step: the highest step reached and the earliest time at which it
    was. Other events may lie between; events of one instant do not follow each other. Types match whatever their case,
    the white space around them, and hyphen or underscore. Events without a user or time are left out.

    Each event that completes a step carries the latest time at which such a series of steps can have begun, since
    that leaves most time for the steps to come.
    """
    def folded(c: Column) -> Column:
        return F.translate(F.regexp_replace(F.lower(c), r"^\s+|\s+$", ""), "-", "_")

    names = [s.strip().lower().replace("-", "_") for s in steps]
    if not names:
        raise ValueError("a funnel needs a step")
    taken = events.select("user_id", folded(F.col("event_type")).alias("type"), F.unix_micros("created_at").alias("t"))
    taken = taken.where(F.col("type").isin(names)).dropna().distinct().withColumn("day", F.floor(F.col("t") / 86_400_000_000))
    taken = taken.withColumn("begun", F.when(F.col("type") == names[0], F.col("t")))
    reached = [F.min(F.when(F.col("type") == names[0], F.col("t"))).alias("at_1")]
    for k, name in enumerate(names[1:], 2):
        in_time = (F.col("type") == name) & (F.col("t") - F.col("before") <= days * 86_400_000_000)
        taken = _latest_before(taken, "begun").withColumn("begun", F.when(in_time, F.col("before"))).drop("before")
        taken = taken.withColumn(f"at_{k}", F.when(F.col("begun").isNotNull(), F.col("t")))
        reached.append(F.min(f"at_{k}").alias(f"at_{k}"))
    users = taken.groupBy("user_id").agg(*reached).where("at_1 is not null")
    last = [F.when(F.col(f"at_{k}").isNotNull(), F.struct(F.lit(k).alias("steps"), F.timestamp_micros(f"at_{k}").alias("reached_at"))) for k in range(len(names), 0, -1)]
    return users.select("user_id", F.coalesce(*last).alias("r")).select("user_id", "r.*")
