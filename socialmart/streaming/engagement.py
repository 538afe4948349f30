"""Engagement scores kept current while activity streams in.

Distinct ``(activity, actor, id)`` keys are kept in the state store, so each micro-batch
emits only keys never seen before: exact distinct counts across batches, late rows
included. The per-actor counts are stored as a table and advanced by each batch's new
keys (a join of the stored counts with the batch's increments), and the score table is
rebuilt from them. Each batch's counts snapshot is labelled with the batch id, so a
replayed batch is recognised and not counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.functions.columns import DEFAULT_WEIGHTS
from socialmart.operators import engagement as eng
from socialmart.sources.warehouse import Warehouse
from socialmart.streaming.sources import run_available

COUNTS_TABLE = "activity_counts"
SCORES_TABLE = "user_engagement_metrics"


def new_keys_stream(activities: Sequence[eng.Activity]) -> DataFrame:
    """The union of the activity streams as ``(activity, actor, id)``, each key once."""
    parts = [
        a.df.select(F.lit(i).cast("tinyint").alias("activity"),
                    F.col(a.actor).cast("bigint").alias("actor"),
                    F.col(a.id).cast("bigint").alias("id"))
        .where(F.col("actor").isNotNull() & F.col("id").isNotNull())
        for i, a in enumerate(activities)
    ]
    return reduce(DataFrame.unionByName, parts).dropDuplicates()


def batch_label(batch_id: int) -> str:
    return f"b{batch_id:09d}"


def apply_new_keys(wh: Warehouse, new_keys: DataFrame, batch_id: int,
                   activities: Sequence[eng.Activity]) -> None:
    """Advance the stored counts by one micro-batch's new keys, once per batch id."""
    label = batch_label(batch_id)
    cur = wh.current(COUNTS_TABLE)
    if cur is not None and cur[1] == label:
        return
    stored = wh.read(COUNTS_TABLE)
    wh.overwrite(eng.advance_counts(stored, new_keys, activities), COUNTS_TABLE, label=label)


def streaming_engagement(activities: Sequence[eng.Activity], dim: DataFrame, wh: Warehouse,
                         as_of: datetime | date | str, checkpoint: str,
                         weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> DataFrame:
    """Keep ``wh``'s engagement table current from streaming activities and a static
    history; returns the stored table after all available input is processed."""
    wh.declared[COUNTS_TABLE] = eng.counts_schema(activities)
    wh.create(COUNTS_TABLE)

    def on_batch(new_keys: DataFrame, batch_id: int) -> None:
        apply_new_keys(wh, new_keys, batch_id, activities)
        wh.replace(eng.scores_from_counts(dim, wh.read(COUNTS_TABLE), activities, as_of,
                                          weights),
                   SCORES_TABLE, label=batch_label(batch_id))

    run_available(new_keys_stream(activities).writeStream.foreachBatch(on_batch), checkpoint)
    if not wh.exists(SCORES_TABLE):
        wh.replace(eng.scores_from_counts(dim, wh.read(COUNTS_TABLE), activities, as_of,
                                          weights), SCORES_TABLE)
    return wh.read(SCORES_TABLE)
