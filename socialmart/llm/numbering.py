"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, order: list[str], rows: int = 100_000) -> DataFrame:
    """Add ``number``, gapless from 0 within each ``group``, without bringing a group into one task.

    Rows are dealt by a hash into parts of about ``rows`` rows, numbered within them, and moved up by
    the size of the parts before. ``df`` must give the same rows when read twice.
    """
    parts = max(df.count() // rows, 1)
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = df.groupBy(group, "_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(group).orderBy("_part")) - F.col("_size")
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return df.withColumn("_own", own).join(sizes.select(group, "_part", before.alias("_before")), [group, "_part"]).withColumn("number", F.col("_own") + F.col("_before")).drop("_part", "_own", "_before")
