"""Activity tables (posts, comments, likes, app events): repeats, orphans and increments.

The warehouse copies of activity tables are appended to by full daily loads, so exact
repeats are normal; these operators remove or avoid them and find rows no user can own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialmart.functions.columns import row_digest
from socialmart.schemas import ACTOR_COLUMN


def fact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct whole row; NULL equals NULL and text compares byte for byte.

    Rows that share an id but differ anywhere (an edited post) are all kept, so every
    distinct-id count is unchanged.
    """
    return df.distinct()


#: Fixed-width types whose values are equal only if their texts are, unlike 0.0 and -0.0.
_FIXED = {T.LongType(), T.TimestampType(), T.BooleanType()}


def new_rows(source: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Distinct source rows that have no equal row in ``stored`` (NULL equal to NULL).

    Rows with texts are compared by a digest of all their columns, so of the stored table,
    which only grows, 32 bytes a row are shuffled and never a text. Rows of ids and times are
    shorter than a digest once compressed and are compared as they are. Appending the result
    makes a load rerun-safe. Both sides need the same column types; ``stored`` is None if
    nothing is stored yet.
    """
    types = {f.dataType for f in source.schema}
    if stored is None and types <= {*_FIXED, T.StringType()}:
        return fact_dedup(source)
    if stored is not None and types <= _FIXED:
        return source.subtract(stored.select(*source.columns))
    keyed = source.withColumn("_row", row_digest(source.schema))
    if stored is not None:
        known = stored.select(*source.columns).select(row_digest(source.schema).alias("_row"))
        keyed = keyed.join(known, "_row", "left_anti")
    return keyed.dropDuplicates(["_row"]).drop("_row")


def incremental_rows(df: DataFrame, mark: int, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is above the stored high-water ``mark`` (NULL keys never are).

    The comparison is pushed into the Parquet scan, so only row groups past the mark
    are read.
    """
    return df.where(F.col(key) > F.lit(int(mark)))


def high_water_mark(rows: DataFrame, mark: int, key: str = "id") -> int:
    """The largest ``key`` among ``rows``, or ``mark`` when there are none."""
    top = rows.agg(F.max(key)).first()[0]
    return int(mark) if top is None else max(int(top), int(mark))


def kth_smallest(df: DataFrame, key: str, k: int, accuracy: int = 100_000,
                 small: int = 50_000) -> int | None:
    """The ``k``-th smallest (1-based) non-NULL value of ``key``, exactly, at any size.

    Approximate percentiles bracket the wanted rank, one pass counts the values below and
    inside the bracket, and the search continues inside it; each round shrinks the
    candidates by about ``accuracy / 20``. Once at most ``small`` candidates remain they
    are sorted and the exact one is taken. No step holds more than a bounded number of
    values, however large the table.
    """
    v = F.col("_v")
    rest = df.select(F.col(key).alias("_v")).where(v.isNotNull())
    below, remaining = 0, rest.count()
    if k < 1 or k > remaining:
        return None
    while remaining > small:
        want = (k - below) / remaining
        eps = 10 / accuracy
        while True:
            lo, hi = rest.agg(F.percentile_approx(
                v, [max(want - eps, 0.0), min(want + eps, 1.0)], accuracy)).first()[0]
            c = rest.agg(F.count_if(v < lo).alias("lt"),
                         F.count_if((v >= lo) & (v <= hi)).alias("inside")).first()
            if c["lt"] < k - below <= c["lt"] + c["inside"]:
                break
            eps *= 4
        if lo == hi:
            return lo
        if c["inside"] >= remaining:
            break
        below += c["lt"]
        remaining = c["inside"]
        rest = rest.where((v >= lo) & (v <= hi))
    return rest.orderBy(v).offset(k - below - 1).limit(1).first()[0]


def lower_median(df: DataFrame, key: str = "id") -> int | None:
    """The lower median of the non-NULL values of ``key`` (the ``ceil(n / 2)``-th smallest).

    As a high-water mark it selects exactly the values above the true median.
    """
    n = df.where(F.col(key).isNotNull()).count()
    return kth_smallest(df, key, (n + 1) // 2) if n else None


def orphan_activity(tables: Mapping[str, DataFrame], dim: DataFrame,
                    actors: Mapping[str, str] = ACTOR_COLUMN) -> DataFrame:
    """Activity rows no current or past user can own, with the first reason that applies.

    ``null_id`` (id NULL), ``null_actor`` (actor NULL), ``unknown_actor`` (actor equal to no
    ``user_id`` of any dimension version). Repeats are kept. Rows with a NULL are labelled
    where they are read; only the others are compared with the known users.
    """
    tagged = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("source"), F.col("id").cast("bigint").alias("id"),
                         F.col(actors[name]).cast("bigint").alias("actor"),
                         F.col("created_at"))
        tagged = part if tagged is None else tagged.unionByName(part)
    known = dim.select(F.col("user_id").alias("actor")).where(F.col("actor").isNotNull())
    keyless = F.col("id").isNull() | F.col("actor").isNull()
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("null_actor"))
    return (tagged.where(keyless).withColumn("reason", reason)
            .unionByName(tagged.where(~keyless).join(known, "actor", "left_anti")
                         .withColumn("reason", F.lit("unknown_actor"))))
