"""Jump consistent hashing: stable keys to shards without a table of shards.

A key jumps from shard to shard as shards are appended: from ``b`` to the next one at
floor((b + 1) / r), with r a random number in (0, 1] that the key and the number of the jump decide.
Its shard is the last one it reaches below the number of shards. So one more shard takes about an
equal part of the keys from every other, and no key moves anywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmart.llm.numbering import numbered

#: A key jumps about ln(shards) times; more than this has a chance below 1e-18 with a million shards.
MOST_JUMPS = 64


def jump_shard(key: Column | str, shards: int) -> Column:
    """The shard of a key, from 0 to ``shards`` - 1. Null keys share a shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    key = F.col(key) if isinstance(key, str) else key

    def jump(at: Column, step: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / float(1 << 53)
        further = F.floor(F.least((at["next"] + 1) / chance, F.lit(float(shards))))
        inside = at["next"] < shards
        return F.struct(F.when(inside, at["next"]).otherwise(at["shard"]).alias("shard"), F.when(inside, further).otherwise(at["next"]).alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(0), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Place documents: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes and one more, ``slot`` the place in the shard without gaps, and
    ``grown_shard`` the shard if there were one more. Null texts count as empty. Rows that repeat a
    ``doc_id`` share a shard and have slots of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        jump_shard("doc_id", shards).alias("shard"), jump_shard("doc_id", shards + 1).alias("grown_shard"),
    )
    return numbered(placed, "shard", ["doc_id"]).select("doc_id", "size", "text_crc32", "shard", F.col("number").alias("slot"), "grown_shard")
