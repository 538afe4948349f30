"""Tables that stay dealt by a key, for joins that repeat."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from socialmart.session import new_run_dir


@contextmanager
def dealt_tables(spark: SparkSession, key: str, buckets: int) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that writes a table in ``buckets`` of ``key`` to a fresh folder and reads it back.

    Joins of such tables on ``key``, with each other or with rows repartitioned alike, do not shuffle them
    again. Rows should come repartitioned so, or every task writes a file for each bucket. The tables have
    names in the catalog until the block ends; their files stay like those of other written tables.
    """
    names: list[str] = []

    def dealt(df: DataFrame, label: str) -> DataFrame:
        names.append(f"{label}_{uuid4().hex}")
        df.write.format("parquet").bucketBy(buckets, key).option("path", new_run_dir(spark, label)).saveAsTable(names[-1])
        return spark.table(names[-1])

    try:
        yield dealt
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
