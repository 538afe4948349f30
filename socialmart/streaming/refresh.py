"""The daily refresh driven by streams: append facts once, merge extracts, rebuild scores.

All sources are read as streams and combined into one stream of tagged rows (``_table``
names the source; columns of the same name have the same type in every table). Exact
repeats are dropped by digests in the state store, so each micro-batch carries only rows never
seen before. Per batch: each activity table's new rows are appended under the batch id
(replaced if the batch is replayed), the user extracts the batch completes are merged
in ``as_of`` order, and the score table is rebuilt for the last merged day. Once the
available input is processed, the last buffered extract is merged and scores rebuilt.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.plans import jobs
from socialmart.schemas import FACT_TABLES, USER_SNAPSHOTS
from socialmart.sources.warehouse import Warehouse
from socialmart.streaming.facts import distinct_stream
from socialmart.streaming.history import applied_days, apply_extract_batch, flush
from socialmart.streaming.sources import run_available

EXTRACTS = "user_snapshots"


def tagged_stream(streams: Mapping[str, DataFrame]) -> DataFrame:
    """One stream of all sources' rows, tagged with ``_table``, each distinct row once."""
    tagged = [df.withColumn("_table", F.lit(name)) for name, df in streams.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return distinct_stream(out)


def refresh_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch of the streaming refresh."""
    batch = batch.persist()
    try:
        key = f"{batch_id:09d}"
        for table, schema in FACT_TABLES.items():
            rows = batch.where(F.col("_table") == table).select(*schema.fieldNames())
            wh.write_batch(rows, table, key)
        extracts = batch.where(F.col("_table") == EXTRACTS).select(*USER_SNAPSHOTS.fieldNames())
        apply_extract_batch(wh, extracts, batch_id)
        days = applied_days(wh)
        if days:
            jobs.rebuild_engagement(wh, days[-1])
    finally:
        batch.unpersist()


def streaming_refresh(streams: Mapping[str, DataFrame], wh: Warehouse,
                      checkpoint: str, input_complete: bool = False) -> DataFrame:
    """Run the refresh over every available micro-batch; returns the stored scores in
    score order. ``streams`` maps source table names to their streams. The newest user
    extract stays pending unless ``input_complete`` says that all its rows have arrived."""
    for table in FACT_TABLES:
        wh.create(table)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(wh, batch, batch_id)

    run_available(tagged_stream(streams).writeStream.foreachBatch(on_batch), checkpoint)
    if input_complete and flush(wh):
        jobs.rebuild_engagement(wh, applied_days(wh)[-1])
    if not wh.exists(jobs.ENGAGEMENT_TABLE):
        # No extract has arrived yet, so there is no load time to score at.
        wh.create(jobs.ENGAGEMENT_TABLE)
    return jobs.read_engagement(wh)
