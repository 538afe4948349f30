"""Filtering of page captures by dated lists of hosts, as the lists stood when each page was fetched.

A list entry states from when on a host is listed or no longer listed. The entries of a host become
validity intervals, and each capture is joined with the intervals that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column | str) -> Column:
    """The host of a URL in small letters, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """When each host was listed: ``host``, ``category``, ``since``, ``until`` (null while it is).

    ``entries`` has ``host``, ``category``, ``dated_at`` and ``listed``. An entry holds until the next
    one of its host and category. Of entries with one date, a listing wins. Entries with a null are void.
    """
    named = entries.select(F.lower("host").alias("host"), "category", "dated_at", "listed").dropna()
    dated = named.groupBy("host", "category", "dated_at").agg(F.max("listed").alias("listed"))
    following = F.lead("dated_at").over(Window.partitionBy("host", "category").orderBy("dated_at"))
    return dated.withColumn("until", following).where("listed").select("host", "category", F.col("dated_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture with the entry that was active for its host, or a host above it, at its fetch time.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; other columns are ignored. Returns these
    with ``blocked``, and ``listed_host``, ``category`` and ``since`` of the most specific active entry
    (of several, the first category). Captures without a host or time are not blocked. Rows that
    repeat a capture each give a row.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    visits = captures.select(host_of("url").alias("visited"), "fetched_at").dropna().distinct()
    labels = F.split("visited", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = visits.select("visited", "fetched_at", F.posexplode(above).alias("depth", "host"))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = tried.join(intervals(entries), "host").where(active)
    best = hits.groupBy("visited", "fetched_at").agg(F.min(F.struct("depth", "category", F.col("host").alias("listed_host"), "since")).alias("hit"))
    judged = captures.withColumn("visited", host_of("url")).join(best, ["visited", "fetched_at"], "left")
    return judged.select("page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"), "hit.listed_host", "hit.category", "hit.since")
