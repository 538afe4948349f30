"""Hourly attention to posts, kept as likes and comments stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from socialmart.operators.trending import ATTENTION, TrendRule, attention
from socialmart.sources.warehouse import Warehouse
from socialmart.streaming.sources import run_available

ATTENTION_TABLE = "post_attention"
LATE_TABLE = "late_attention"


def _once(likes: DataFrame, comments: DataFrame, rule: TrendRule, delay: str | None) -> DataFrame:
    """Every like and comment once, told apart by id, post and time."""
    key = ["id", "post_id", "created_at"]
    rows = (likes.select(*key, F.lit(rule.like).alias("weight"), F.lit("like").alias("kind"))
            .unionByName(comments.select(*key, F.lit(rule.comment).alias("weight"), F.lit("comment").alias("kind"))))
    for c in key:
        rows = rows.where(F.col(c).isNotNull())
    if delay is not None:
        rows = rows.withWatermark("created_at", delay)
    return rows.dropDuplicates(["kind", *key])


def follow_attention(likes: DataFrame, comments: DataFrame, wh: Warehouse, checkpoint: str,
                     rule: TrendRule = TrendRule(), delay: str | None = None) -> StreamingQuery:
    """Add all available likes and comments to the stored hourly attention.

    ``delay`` is how long after the newest row seen before a row may come, such as ``2 days``. Rows
    seen are remembered for that long, to tell repeats. Later ones do not count: ``late_attention``
    tells how many of them each batch held. Without a delay every row counts and is remembered for good.
    A restart from ``checkpoint`` goes on where the last run stopped.
    """
    wh.create(ATTENTION_TABLE, ATTENTION)

    def store(batch: DataFrame, batch_id: int) -> None:
        wh.write_batch(attention(batch, rule), ATTENTION_TABLE, f"{batch_id:09d}")

    query = run_available(_once(likes, comments, rule, delay).writeStream.foreachBatch(store), checkpoint)
    late = [(p.batchId, sum(s.numRowsDroppedByWatermark for s in p.stateOperators)) for p in query.recentProgress]
    late = [(batch, rows) for batch, rows in late if rows]
    if late:
        wh.append(wh.spark.createDataFrame(late, "batch bigint, late_rows bigint"), LATE_TABLE)
    return query
