"""Distinct users of the last days, from one small sketch of users per day.

Sketches of several days merge into that of all their users, and two of them tell how many users they
share. So no day's activity is read twice, and a user who is active every day is never counted again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmart.operators.events import utc_day

#: Sketches keep up to 2 ** 14 users exactly. Beyond that the standard error is 0.8 %, and a sketch takes 128 KB.
LOG_SIZE = 14


def daily_sketches(tables: Sequence[DataFrame], log_size: int = LOG_SIZE) -> DataFrame:
    """A sketch of the users with any row in ``tables`` per UTC day (``day``, ``users``).

    Rows without a user or a time are left out. A busy day is summed up before the shuffle.
    """
    rows = [t.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .select(utc_day(F.col("created_at")).alias("day"), "user_id") for t in tables]
    return reduce(DataFrame.unionAll, rows).groupBy("day").agg(F.theta_sketch_agg("user_id", log_size).alias("users"))


def _ahead(sketches: DataFrame, steps: int, length: int) -> DataFrame:
    """Every sketch again for each of the next ``steps`` periods of ``length`` days, itself included."""
    return (sketches.select("day", "users", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("age"))
            .withColumn("day", F.date_add("day", F.col("age") * length)))


def rolling_users(sketches: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """Per day, the distinct users of the last 7 and 28 days, and those of the last 7 who were also
    active in the 7 days before.

    ``sketches`` may hold several rows per day. Days without an active user in 28 days have no row.
    """
    weeks = _ahead(sketches, 7, 1).groupBy("day").agg(F.theta_union_agg("users", log_size).alias("users"))

    def week(age: int) -> Column:
        return F.max(F.when(F.col("age") == age, F.col("users")))

    months = _ahead(weeks, 4, 7).groupBy("day").agg(
        week(0).alias("last"), week(1).alias("before"), F.theta_union_agg("users", log_size).alias("all"))

    def users(sketch: Column | str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return months.select("day", users("last").alias("active_7"), users("all").alias("active_28"),
                         users(F.theta_intersection("last", "before")).alias("returning_7"))
