"""Streaming reads of source extracts and the run loop shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_path(root: str, table: str) -> str:
    """A path pattern matching exactly ``<root>/<table>.parquet``.

    File streams watch folders or patterns; the one-character class makes the pattern
    match a single extract file or a folder of that name alike.
    """
    return f"{root.rstrip('/')}/{table}.parque[t]"


def read_stream(spark: SparkSession, root: str, table: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one source table with its declared schema.

    Every file is read whole within one micro-batch; ``max_files_per_trigger`` bounds how
    many files a micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(root, table))


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source asks
    for, then stop; progress is saved under ``checkpoint`` for the next start."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
