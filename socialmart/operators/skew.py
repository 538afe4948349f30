"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one row in so many; so there are fewer hot keys than this.
SHARES = 5000


def join_unique(rows: DataFrame, table: DataFrame, keys: list[str], count: str, total: int | None = None) -> DataFrame:
    """Inner join of ``rows`` to a ``table`` that has each key once and tells in ``count`` how many rows have it.

    Rows of hot keys stay where they are and meet a copy of the few table rows they need; all others are
    shuffled, and no key brings more than one row in ``SHARES`` into a task. Both inputs are read twice, so
    they should be written tables. Null keys meet nothing. ``count`` is left out of the result. ``total``
    is the number of ``rows``, if the caller knows it.
    """
    most = (rows.count() if total is None else total) // SHARES
    hot = table.where(F.col(count) > most).drop(count)
    spread = rows.join(F.broadcast(hot), keys)
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return spread.unionByName(others.join(table.where(F.col(count) <= most).drop(count), keys))
