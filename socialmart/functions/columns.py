"""Column expressions: all built-in Spark functions, so they stay inside generated code."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialmart.session import utc_instant

# Points per distinct activity: 10 per post, 5 per comment, 2 per like.
DEFAULT_WEIGHTS: Mapping[str, int] = {"total_posts": 10, "total_comments": 5, "total_likes": 2}


def at(value: datetime | date | str) -> Column:
    """A timestamp literal for one instant, independent of the session time zone."""
    return F.lit(utc_instant(value)).cast("timestamp")


def changed(
    old: Mapping[str, Column] | object,
    new: Mapping[str, Column] | object,
    tracked: Iterable[str],
    null_safe: bool = False,
) -> Column:
    """Whether any tracked column differs between two row versions.

    ``old`` and ``new`` are DataFrames or aliases whose columns are looked up by name.
    In the default three-valued form, ``a <> b`` is NULL when either side is NULL, so a
    change only to or from NULL yields NULL (unknown) unless another column really
    differs; callers treat NULL as "no change". With ``null_safe`` a NULL on exactly one
    side counts as a change and the result is never NULL.
    """
    terms = []
    for c in tracked:
        o, n = old[c], new[c]
        terms.append(~o.eqNullSafe(n) if null_safe else o != n)
    return reduce(or_, terms)


def exact_text(field: T.StructField) -> Column:
    """A column's value as text that differs whenever the values differ; NULL stays NULL."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def row_digest(schema: T.StructType) -> Column:
    """A 256-bit digest of a whole row, equal for equal rows only (NULL equals NULL)."""
    values = F.array(*(exact_text(f) for f in schema))
    return F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256))


def weighted_score(weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> Column:
    """Integer weighted sum of count columns; exact BIGINT arithmetic, never NULL."""
    return reduce(
        add, [F.coalesce(F.col(c), F.lit(0)).cast("bigint") * F.lit(int(w)).cast("bigint")
              for c, w in weights.items()]
    )


def engagement_order() -> list[Column]:
    """Total order of scored users: score high to low, then user, name, display name."""
    return [
        F.col("engagement_score").desc(),
        F.col("user_id").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("display_name").asc_nulls_last(),
    ]
