"""Rejection of documents whose statistics are unlike those of their language and source.

The statistics of a document form a vector. For each language and source, a minimum-covariance-
determinant estimate gives the centre and spread of the bulk of its vectors, whatever the rest looks
like: starting from quartiles, the share of vectors nearest to the estimate is found and a new
estimate made from it, until the determinant shrinks no more. A source's estimate is drawn towards that of its
language, the more the fewer documents it has, so that a small source is judged too and no verdict jumps as
one grows. A document far from the estimate in Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialmart.llm.store import written
from socialmart.llm.words import byte_hashes, slices, split_words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
#: The statistics of a vector; each is brought to a scale on which sound documents vary alike.
VECTOR = {
    "word_length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / n_words)",
    "dup_lines": "sqrt(n_dup_lines / n_lines)",
    "repeats": "sqrt(n_repeat_words / n_words)",
    "capitals": "sqrt(n_capitals / word_chars)",
}
SIZE = len(VECTOR)
PAIRS = list(combinations_with_replacement(range(SIZE), 2))
BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class OutlierRule:
    """``bulk`` is the share of vectors an estimate is made from. ``spread`` is added to every deviation, so that
    statistics that hardly vary count as equal. A document of ``doubt`` words counts half its squared distance, a
    longer one more, since rates of short texts vary by chance. A source of ``pull`` documents is judged half by its
    own estimate and half by its language's. ``consistency`` makes the bulk's covariance that of normal data, of
    which a part of ``chance`` is rejected."""

    bulk: float = 0.75
    spread: float = 0.06
    doubt: int = 50
    pull: int = 200
    most_steps: int = 12
    chance: float = 1e-10
    consistency: float = 1.64

    @property
    def limit(self) -> float:
        """The squared distance that normal data exceed by ``chance``: a chi-square quantile, by Wilson and Hilferty."""
        part = 2 / (9 * SIZE)
        return SIZE * (1 - part - NormalDist().inv_cdf(self.chance) * part**0.5) ** 3


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which are not the first of their kind there."""
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again, any_ = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return any_, again


def document_counts(documents: DataFrame, window: int = 5) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every text; a null text has none of anything."""
    symbol, capital = np.zeros(256, bool), np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    capital[65:91] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, n = split_words(part.column("text")), part.num_rows
                owner = words.owner()

                def per_text(flags: np.ndarray) -> np.ndarray:
                    total = np.concatenate([[0], np.cumsum(flags)])
                    return np.bincount(owner, total[words.ends] - total[words.starts], n).astype(np.int64)

                first, of = words.windows(window)
                twice, _ = _repeated(words.window_hashes(first, window), of)
                edge = np.zeros(len(owner) + 1, np.int64)
                edge[first[twice]] += 1
                edge[first[twice] + window] -= 1
                covered = np.cumsum(edge[:-1]) > 0
                # A line runs from the byte after a line feed, or a text's start, to the next of these.
                lines, line_owner = _lines(part.column("text"), words.data)
                has = np.searchsorted(words.starts, lines[:, 1]) > np.searchsorted(words.starts, lines[:, 0])
                lines, line_owner = lines[has], line_owner[has]
                _, again = _repeated(byte_hashes(words.data, lines[:, 0], lines[:, 1]), line_owner)
                columns = [words.counts, per_text((words.data & 0xC0) != 0x80), per_text(symbol[words.data]), np.bincount(line_owner[again], minlength=n), np.bincount(owner[covered], minlength=n), np.bincount(line_owner, minlength=n), per_text(capital[words.data])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), part.column("source"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "lang", "source", *COUNTS])

    rows = documents.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("lang", "source", "text")))
    return rows.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _lines(texts: pa.Array, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every line, and the line's text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    feeds = np.flatnonzero(data == 10)
    starts = np.concatenate([ends - sizes, feeds + 1])
    stops = np.concatenate([feeds, ends])
    owner = np.concatenate([np.arange(len(sizes)), np.searchsorted(ends, feeds, "right")])
    order = np.lexsort((starts, owner))
    return np.column_stack([starts[order], np.sort(stops, kind="stable")]), owner[order]


def _distance(est: str = "e") -> Column:
    """Squared Mahalanobis distance of a row's vector from its estimate's ``centre``, by its ``inverse``."""
    apart = [F.col(name) - F.col(f"{est}.centre")[i] for i, name in enumerate(VECTOR)]
    return sum((apart[i] * apart[j] * F.col(f"{est}.inverse")[k] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))


def _inverses(estimates: DataFrame, rule: OutlierRule) -> DataFrame:
    """Add the ``inverse`` of each covariance, widened by the rule's spread, and the ``determinant``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.array(batch.column("covariance").to_pylist(), float).reshape(-1, len(PAIRS))
            cov = np.zeros((len(flat), SIZE, SIZE))
            for k, (i, j) in enumerate(PAIRS):
                cov[:, i, j] = cov[:, j, i] = flat[:, k]
            cov += np.eye(SIZE) * rule.spread**2
            inverse = np.linalg.inv(cov)
            flat = np.column_stack([inverse[:, i, j] for i, j in PAIRS])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(flat.tolist(), pa.list_(pa.float64())), pa.array(np.linalg.det(cov))], [*batch.schema.names, "inverse", "determinant"])

    schema = T.StructType([*estimates.schema, T.StructField("inverse", T.ArrayType(T.DoubleType())), T.StructField("determinant", T.DoubleType())])
    return estimates.mapInArrow(solve, schema)


def robust_estimates(vectors: DataFrame, rule: OutlierRule) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``pool``: ``n`` vectors, ``centre``, ``covariance``, ``inverse``, ``determinant``.

    Each step sums the vectors of a pool by distance, in classes eight to a doubling, and takes the nearest
    classes that hold the bulk. So a pool of any size costs one pass with sums made before the shuffle. A pool keeps the
    estimate of least determinant; steps end when none finds a smaller one.
    """
    quarters = vectors.groupBy("pool").agg(F.count("*").alias("n"), *(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in VECTOR))
    middle = [F.col(name)[1] for name in VECTOR]
    wide = [F.pow((F.col(name)[2] - F.col(name)[0]) / 1.35, 2) for name in VECTOR]
    start = quarters.select("pool", "n", F.array(*middle).alias("centre"), F.array(*(wide[i] if i == j else F.lit(0.0) for i, j in PAIRS)).alias("covariance"))
    best = written(_inverses(start, rule).withColumns({"determinant": F.lit(float("inf")), "moving": F.lit(True)}), "estimates")
    names = list(VECTOR)
    for _ in range(rule.most_steps):
        near = vectors.join(best.where("moving").alias("e"), "pool").withColumn("class", F.floor(F.log2(_distance() + 1e-6) * BINS_PER_DOUBLING))
        parts = [F.sum(n).alias(f"s{i}") for i, n in enumerate(names)] + [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{k}") for k, (i, j) in enumerate(PAIRS)]
        classes = near.groupBy("pool", "class").agg(F.count("*").alias("size"), *parts)
        pool = Window.partitionBy("pool")
        before = F.sum("size").over(pool.orderBy("class")) - F.col("size")
        classes = classes.withColumn("inside", before < rule.bulk * F.sum("size").over(pool)).where("inside")
        sums = classes.groupBy("pool").agg(F.sum("size").alias("size"), *(F.sum(f"s{i}").alias(f"s{i}") for i in range(SIZE)), *(F.sum(f"p{k}").alias(f"p{k}") for k in range(len(PAIRS))))
        mean = [F.col(f"s{i}") / F.col("size") for i in range(SIZE)]
        products = [(F.col(f"p{k}") / F.col("size") - mean[i] * mean[j]) * rule.consistency for k, (i, j) in enumerate(PAIRS)]
        new = _inverses(sums.select("pool", F.array(*mean).alias("centre"), F.array(*products).alias("covariance")), rule)
        smaller = F.col("new.determinant") < F.col("old.determinant") * (1 - 1e-6)
        chosen = [F.when(smaller, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ("centre", "covariance", "inverse", "determinant")]
        best = best.alias("old").join(new.alias("new"), "pool", "left")
        best = written(best.select("pool", "old.n", *chosen, F.coalesce(smaller, F.lit(False)).alias("moving")), "estimates")
        if best.where("moving").isEmpty():
            break
    return best.drop("moving")


def _pool(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def judge_quality(documents: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Counts of every document, ``base_failed``, ``distance`` and ``kept``.

    ``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. A document
    of fewer than 10 words, or with more than a fifth of its words in repeated 5-word windows, fails
    at once and takes no part in the estimates. Null languages and sources are values of their own.
    Rows that repeat a ``doc_id`` are judged each; an empty table gives an empty one.
    """
    counts = written(document_counts(documents), "counts")
    counts = counts.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    counts = counts.withColumns({"_language": _pool("lang"), "_source": _pool("lang", "source")})
    counts = counts.withColumns({n: F.when(~F.col("base_failed"), F.expr(v)) for n, v in VECTOR.items()})
    sound = counts.where(~F.col("base_failed"))
    vectors = sound.select("_language", "_source", *VECTOR).select(F.explode(F.array("_language", "_source")).alias("pool"), *VECTOR)
    estimates = robust_estimates(vectors, rule)
    pools = sound.select("_language", "_source").distinct()
    both = pools.join(estimates.alias("s"), F.col("s.pool") == F.col("_source")).join(estimates.alias("l"), F.col("l.pool") == F.col("_language"))
    own = F.col("s.n") / (F.col("s.n") + rule.pull)
    drawn = [F.zip_with(f"s.{c}", f"l.{c}", lambda s, l: own * s + (1 - own) * l).alias(c) for c in ("centre", "covariance")]
    final = written(_inverses(both.select("_source", *drawn), rule), "source-estimates")
    judged = counts.join(final.alias("e"), "_source", "left")
    judged = judged.withColumn("distance", _distance() * F.col("n_words") / (F.col("n_words") + rule.doubt))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.col("distance") <= rule.limit)).alias("kept"), "distance")
