"""Relational sources over JDBC, read whole or in parallel ranges of an integer column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from socialmart.schemas import conform


@dataclass(frozen=True)
class RangeSplit:
    """Split a read into ``num_ranges`` ranges of ``column`` between two bounds.

    Bounds decide how the work is split, never which rows are read: the first range also
    takes every value below ``lower`` and every NULL, the last every value from ``upper``.
    """

    column: str
    lower: int
    upper: int
    num_ranges: int

    def __post_init__(self) -> None:
        if self.num_ranges < 1:
            raise ValueError("num_ranges must be at least 1")
        if self.upper < self.lower:
            raise ValueError("upper bound is below lower bound")


def range_predicates(split: RangeSplit) -> list[str]:
    """SQL predicates, one per range, that together select every row exactly once."""
    c = split.column
    n = max(1, min(split.num_ranges, split.upper - split.lower + 1))
    span = split.upper - split.lower
    cuts = [split.lower + (span * i) // n for i in range(1, n)]
    if n == 1:
        return ["1 = 1"]
    preds = [f"({c} < {cuts[0]} OR {c} IS NULL)"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"({c} >= {lo} AND {c} < {hi})")
    preds.append(f"({c} >= {cuts[-1]})")
    return preds


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    split: RangeSplit | None = None,
    schema: T.StructType | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read one table over JDBC.

    Without ``split`` the read is one task, as a plain ``spark.read.jdbc`` call gives. With
    ``split`` every range is its own task (and its own database query), so a large table is
    read in parallel; ``range_predicates`` guarantees the ranges cover the table once.
    ``schema`` conforms the result to the declared column order and types by name.
    """
    if not url:
        raise ValueError("a JDBC url is required")
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    if split is None:
        df = spark.read.jdbc(url=url, table=table, properties=props)
    else:
        df = spark.read.jdbc(url=url, table=table, predicates=range_predicates(split),
                             properties=props)
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class Database:
    """A relational source, read over JDBC in place of a folder of extracts.

    Each table is read in up to ``num_ranges`` parallel queries over ranges of
    ``split_column`` between ``bounds``. Without these the database is asked for the column's
    least and greatest value first. The queries are separate transactions, so load from a replica or at a quiet time.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str = "id"
    num_ranges: int = 8
    bounds: tuple[int, int] | None = None

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Every row of ``table``, each once."""
        split = None
        if self.num_ranges > 1:
            c = self.split_column
            query = f"(SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {table}) bounds"
            low, high = self.bounds or read_jdbc(spark, self.url, query, self.properties).first()
            if low is not None:
                split = RangeSplit(c, int(low), int(high), self.num_ranges)
        return read_jdbc(spark, self.url, table, self.properties, split, schema)
