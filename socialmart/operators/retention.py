"""How long users stay active after they signed up."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmart.operators.events import utc_day
from socialmart.schemas import ACTOR_COLUMN


def _month(time: str) -> Column:
    return F.trunc(utc_day(F.col(time)), "month")


def user_retention(dim: DataFrame, tables: Mapping[str, DataFrame],
                   actors: Mapping[str, str] = ACTOR_COLUMN) -> DataFrame:
    """Per sign-up month and later month, the users active then and their share of the cohort.

    A user signed up at the earliest time any of their versions states. Each activity table is
    reduced to one row per user and month before anything is joined.
    """
    signed = (dim.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("created_at").alias("_at"))
              .where(F.col("_at").isNotNull()).select("user_id", _month("_at").alias("cohort_month")))
    parts = [df.where(F.col("id").isNotNull() & F.col("created_at").isNotNull() & F.col(actors[t]).isNotNull())
             .select(F.col(actors[t]).alias("user_id"), _month("created_at").alias("activity_month"))
             for t, df in tables.items()]
    active = reduce(DataFrame.unionByName, parts).distinct()
    sizes = signed.groupBy("cohort_month").agg(F.count("*").alias("users"))
    counts = (active.join(signed, "user_id").where(F.col("activity_month") >= F.col("cohort_month"))
              .groupBy("cohort_month", "activity_month").agg(F.count("*").alias("active_users")))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", "users", "active_users",
        (F.col("active_users") / F.col("users")).alias("retention"))
