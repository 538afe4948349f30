"""Written tables that cut lineage, and the columns of a documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialmart.session import new_run_dir


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of bounded size: texts may be long, and rows alone do not bound it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    The table outlives the executors that computed it, and later reads do not repeat the work.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table stored as one Parquet file or folder under ``root``."""
    bound_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")
