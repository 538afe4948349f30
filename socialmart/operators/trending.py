"""Posts that draw the most recent attention, hour by hour.

Attention fades by half in a fixed time. So the likes and comments that a post drew in one hour can be
summed up as of the end of that hour, and the sum fades as a whole from then on: no row is read again.
Points are never negative, so a post without new attention cannot rise: it is followed through later
hours only where it may still reach their lists.
Sums are exact decimals, which no order of arrival changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialmart.functions.columns import at
from socialmart.session import written

_HOUR = 3_600_000_000
_POINTS = "decimal(38,18)"
ATTENTION = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("post_id", T.LongType()),
                          T.StructField("points", T.DecimalType(38, 18))])


@dataclass(frozen=True)
class TrendRule:
    """A like gives ``like`` points and a comment ``comment``; they halve every ``half_life`` hours and
    count for ``hours`` hours. An hour's list has the best ``k`` posts."""

    half_life: float = 6
    hours: int = 24
    like: int = 2
    comment: int = 5
    k: int = 10

    def fade(self, hours: Column) -> Column:
        return F.pow(F.lit(0.5), hours / self.half_life)


def attention(rows: DataFrame, rule: TrendRule) -> DataFrame:
    """Points per UTC hour and post at the end of that hour, from rows with ``weight``, ``post_id`` and ``created_at``."""
    time = F.unix_micros("created_at")
    start = F.floor(time / F.lit(_HOUR).cast("decimal(20,0)")) * _HOUR
    left = (start + _HOUR - time).cast("double") / _HOUR
    return (rows.select(F.timestamp_micros(start.cast("bigint")).alias("hour"), "post_id",
                        (F.col("weight") * rule.fade(left)).cast(_POINTS).alias("points"))
            .groupBy("hour", "post_id").agg(F.sum("points").cast(_POINTS).alias("points")))


def _recent(stored: DataFrame, rule: TrendRule) -> DataFrame:
    """For every post and hour ``n`` in which it drew attention: what was ``given`` in the hours that count
    then, the ``total`` left of it, and the ``next`` hour with new attention."""
    hourly = (stored.select("post_id", F.floor(F.unix_micros("hour") / F.lit(_HOUR).cast("decimal(20,0)")).cast("bigint").alias("n"), "points")
              .repartition("post_id").groupBy("post_id", "n").agg(F.sum("points").alias("points")))
    own = Window.partitionBy("post_id").orderBy("n")
    given = F.collect_list(F.struct("n", "points")).over(own.rangeBetween(1 - rule.hours, 0))
    hourly = hourly.select("post_id", "n", given.alias("given"), F.coalesce(F.lead("n").over(own), F.col("n") + rule.hours).alias("next"))
    left = F.aggregate("given", F.lit(0.0), lambda s, g: s + g["points"].cast("double") * rule.fade(F.col("n") - g["n"]))
    return hourly.withColumn("total", left)


def _points_at(rows: DataFrame, rule: TrendRule) -> DataFrame:
    """What is left in hour ``at`` of each part of ``given`` that still counts then."""
    parts = rows.select("*", F.explode("given").alias("part")).drop("given").withColumn("age", F.col("at") - F.col("part.n"))
    return parts.where(F.col("age") < rule.hours).withColumn("points", (F.col("part.points").cast("double") * rule.fade(F.col("age"))).cast(_POINTS)).drop("part", "age")


def _least_listed(recent: DataFrame, rule: TrendRule) -> DataFrame:
    """A score that ``k`` posts are known to reach in hour ``at``: the best of each hour, followed until they count no more."""
    best = Window.partitionBy("n").orderBy(F.desc("total"))
    tops = recent.withColumn("place", F.row_number().over(best)).where(F.col("place") <= rule.k)
    tops = tops.select("n", "post_id", "given", F.explode(F.sequence(F.col("n"), F.col("n") + (rule.hours - 1))).alias("at"))
    held = _points_at(tops, rule).groupBy("n", "at", "post_id").agg(F.sum("points").cast("double").alias("score"))
    return (held.groupBy("n", "at").agg(F.count("*").alias("posts"), F.min("score").alias("least")).where(F.col("posts") >= rule.k)
            .groupBy("at").agg(F.max("least").alias("least")))


def trending(stored: DataFrame, rule: TrendRule, first_hour=None) -> DataFrame:
    """The best posts of every hour in which any post has points (``hour``, ``rank``, ``post_id``, ``score``).

    ``stored`` may hold several rows per hour and post. With ``first_hour`` only lists from then on are
    made, and only the attention that counts for them is read. Of equal scores, the smaller post comes first.
    """
    if first_hour is not None:
        stored = stored.where(F.col("hour") > at(first_hour) - F.expr(f"INTERVAL {rule.hours} HOURS"))
    recent = written(_recent(stored, rule), "recent-attention")
    age = F.explode(F.sequence(F.lit(0), F.least(F.lit(rule.hours), F.col("next") - F.col("n")).cast("int") - 1)).alias("age")
    later = recent.select("*", age).withColumn("at", F.col("n") + F.col("age"))
    if first_hour is not None:
        later = later.where(F.timestamp_micros(F.col("at") * _HOUR) >= at(first_hour))
    # A post without new attention only fades; most do not come near the best of the hour.
    most = F.col("total") * rule.fade(F.col("age"))
    later = later.join(F.broadcast(_least_listed(recent, rule)), "at", "left").where(F.col("least").isNull() | (most * (1 + 1e-9) + 1e-9 >= F.col("least")))
    scores = (_points_at(later.select("at", "post_id", "given"), rule).groupBy("at", "post_id").agg(F.sum("points").alias("score"))
              .select(F.timestamp_micros(F.col("at") * _HOUR).alias("hour"), "post_id", "score"))
    # Scores that differ only by rounding are equal. Spark keeps k rows an hour in each task before it shuffles.
    best = Window.partitionBy("hour").orderBy(F.round("score", 12).desc(), "post_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= rule.k)
            .select("hour", "rank", "post_id", F.col("score").cast("double").alias("score")))
