"""A set of hashes as a bit table of bounded size, to drop rows before a shuffle.

The table stays small enough to be sent to every task. It may keep a row
that has no partner, more often the fuller it is, but never drops one that has; an exact join follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.words import mix

BITS, MOST_BITS = 1 << 23, 1 << 27


def bit_table(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bits set by the 64-bit hashes in ``column``. At most ``bits`` / 64 rows reach this process."""
    at = F.col(column).bitwiseAND(F.lit(bits - 1))
    rows = hashes.where(F.col(column).isNotNull()).groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("set")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["set"].to_numpy()
    return table.view(np.uint64)


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table."""
    at = hashes.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def id_table(ids: DataFrame) -> np.ndarray:
    """The bits set by the long ids in the only column of ``ids``: 16 or more for each id, as far as the size allows, so that few others pass."""
    (name,) = ids.columns
    bits = 1 << (16 * ids.count()).bit_length()
    return bit_table(ids.select(F.xxhash64(name).alias("h")), "h", min(max(bits, BITS), MOST_BITS))


def rows_near(df: DataFrame, key: str, table: np.ndarray) -> DataFrame:
    """The rows of ``df`` whose long ``key`` is in the ``table`` of ids, and few others; nothing is shuffled."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_table(table, batch.column("_h").to_numpy()))).drop_columns(["_h"])

    return df.withColumn("_h", F.xxhash64(key)).mapInArrow(keep, df.schema)


def rows_of(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose long ``key`` is in the only column of ``ids``; most others never reach the shuffle."""
    return rows_near(df, key, id_table(ids)).join(ids.toDF(key).distinct(), key, "left_semi")
