"""Source extracts: a folder of Parquet files, one file or folder per table, or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from socialmart.schemas import conform
from socialmart.sources.jdbc import Database

#: A folder of Parquet extracts by its path, or a database.
Source = str | Database


def source_path(root: str, table: str) -> str:
    """Location of ``table`` in a folder of Parquet extracts named ``<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_source_table(
    spark: SparkSession,
    source: Source,
    table: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read every row of one source table.

    With ``schema`` the rows are conformed to it by name (declared order and types). Files
    are read in one scan, which Spark splits by size; a database is read in ranges.
    """
    if isinstance(source, Database):
        return source.read(spark, table, schema)
    df = spark.read.parquet(source_path(source, table))
    return df if schema is None else conform(df, schema)
