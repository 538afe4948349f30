"""What stored tables hold, column by column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.functions.columns import exact_text


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, non-NULL values and distinct values of every column of every table.

    Each value is counted by its digest, so long texts are not shuffled and a value that fills
    a column is counted before the shuffle. An empty table has a row per column with zeros.
    """
    def values(name: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(f.name).alias("column_name"), F.sha2(exact_text(f), 256).alias("value"))
                 for f in df.schema]
        return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))

    key = ["table_name", "column_name"]
    cells = reduce(DataFrame.unionAll, (values(name, df) for name, df in tables.items()))
    counts = cells.groupBy(*key, "value").agg(F.count("*").alias("n")).groupBy(*key).agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
        F.count("value").alias("distinct_values"))
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns],
                                    "table_name string, column_name string")
    return columns.join(counts, key, "left").fillna(0)


def filled_columns(name: str, df: DataFrame) -> DataFrame:
    """One row per column of a table: its place, name and type, the table's rows and those with a value."""
    counts = df.agg(F.count("*").alias("row_count"), *(F.count(f"`{c}`").alias(f"_{i}") for i, c in enumerate(df.columns)))
    columns = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), F.col("row_count"), F.col(f"_{i}").alias("non_null"))
               for i, f in enumerate(df.schema)]
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))
