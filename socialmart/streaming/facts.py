"""Continuous, rerun-safe appends of activity rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from socialmart.functions.columns import row_digest
from socialmart.sources.warehouse import Warehouse
from socialmart.streaming.sources import run_available


def distinct_stream(stream: DataFrame) -> DataFrame:
    """Each distinct whole row once across all micro-batches (NULL equal to NULL).

    A digest of 32 bytes for each row seen so far lives in the state store, partitioned across
    tasks and saved with the checkpoint; texts do not. There is no watermark: late rows and rows
    with clock errors are kept, as a rerun-safe load must keep them.
    """
    return stream.withColumn("_row", row_digest(stream.schema)).dropDuplicates(["_row"]).drop("_row")


def append_once(stream: DataFrame, wh: Warehouse, table: str, checkpoint: str) -> None:
    """Append the distinct rows of ``stream`` to ``table``, each source row once.

    Rows leave the state store as new only once, and each micro-batch writes to its own
    folder, replaced if the batch is replayed after a failure; a restart from
    ``checkpoint`` therefore neither loses nor repeats a row.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        wh.write_batch(batch, table, f"{batch_id:09d}")

    wh.create(table)
    run_available(distinct_stream(stream).writeStream.foreachBatch(write), checkpoint)
