"""Whitening of vectors with integer entries, each distinct vector fitted and projected once.

Equal vectors are grouped first. The fit counts a group once or as often as it has rows. Tasks centre their
distinct vectors and multiply them into a partial covariance matrix; the sum's eigenvectors, scaled, turn
the vectors into uncorrelated entries of variance one. The results of a group are joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.hot import join_unique
from socialmart.llm.store import written

#: Components with a smaller part of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class WhiteningRule:
    """``components`` to keep, and whether equal vectors count as often as they occur (``by_count``) or once."""

    components: int = 16
    by_count: bool = False


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(vectors: DataFrame, column: str, values: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``values(vectors, weights)``, a vector or matrix; only sums reach this process."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = values(_matrix(batch.column(column)), batch.column("weight").to_numpy())
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select(column, "weight").mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(sums.num_rows, sums["value"].type.to_pandas_dtype())
    out[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return out


def _covariance(vectors: DataFrame, column: str, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Weighted covariance with divisor ``n`` of what ``centred`` makes of the vectors."""

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        x = centred(x)
        return (x * weight[:, None]).T @ x

    total = _total(vectors, column, products, "double")
    size = round(len(total) ** 0.5)
    return total.reshape(size, size) / n


def whiten(vectors: DataFrame, key: str, column: str, rule: WhiteningRule = WhiteningRule()) -> DataFrame:
    """Whiten the integer vectors in ``column``; the rows keep their ``key``.

    Returns for each row ``n``, the weight of the whole fit; ``deviation``, the exact squared distance from the
    mean times n squared; ``whitened``, its entries by falling variance; and for all rows alike ``explained``, the
    share of the variance that each component has, and ``identity_error``, the largest difference between the
    covariance of the whitened vectors and the identity. Components without variance are left out, so equal
    vectors alone have none. Rows with a null or empty vector, a null entry, or another length than most distinct
    vectors have (of equally common lengths the largest) are left out. Other columns are ignored.
    """
    rows = vectors.select(F.col(key), F.col(column).cast("array<long>").alias("x"))
    rows = rows.where(F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda c: c.isNull()))
    # Two hashes with different starts stand for the vector where only equality counts.
    rows = rows.withColumns({"a": F.xxhash64("x"), "b": F.xxhash64(F.lit(1), "x")})
    distinct = written(rows.groupBy("a", "b").agg(F.first("x").alias("x"), F.count("*").alias("rows")), "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    distinct = distinct.where(F.size("x") == (usual.length if usual else 0)).withColumn("weight", F.col("rows") if rule.by_count else F.lit(1).cast("long"))
    n = distinct.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    sums = _total(distinct, "x", lambda x, weight: (x * weight[:, None]).sum(0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    covariance = _covariance(distinct, "x", max(n, 1), centred)
    variance, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[: rule.components]
    order = order[variance[order] > LEAST_VARIANCE * variance.max(initial=0)]
    axes = axes[:, order]
    explained = variance[order] / max(variance.sum(), 1e-300)
    projection = axes / np.sqrt(variance[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            deviation = [str(d) for d in ((n * x - sums).astype(object) ** 2).sum(1)]
            out = centred(x) @ projection
            ends = np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]
            columns = [batch.column(c) for c in ("a", "b", "rows", "weight")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(deviation), pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))], ["a", "b", "rows", "weight", "deviation", "whitened"])

    done = written(distinct.mapInArrow(project, "a long, b long, rows long, weight long, deviation string, whitened array<double>"), "whitened-vectors")
    error = 0.0
    if len(order):
        mean = _total(done, "whitened", lambda w, weight: (w * weight[:, None]).sum(0), "double") / n
        error = float(np.abs(_covariance(done, "whitened", n, lambda w: w - mean) - np.eye(len(order))).max())
    back = join_unique(written(rows.select(key, "a", "b"), "vector-keys"), done.drop("weight"), ["a", "b"], "rows")
    return back.select(
        key, F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.array(*map(F.lit, explained.tolist())).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
