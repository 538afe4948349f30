"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has one coordinate for each of ``bins`` bins. In round i every shingle is hashed into a bin,
and the least hash of the first round that reaches a bin becomes its coordinate. After ``bins`` such
rounds, round ``bins`` + j puts every shingle into bin j, so every coordinate fills. Two sketches
agree in a coordinate with a probability equal to the Jaccard similarity of the sets, and the share
that agrees is concentrated around it.

Documents that share all coordinates of a band are candidates. Each link is confirmed on the full
sets. Candidates are first compared with one pivot of their band, so that a large group of copies
costs one comparison for each member. What those links leave apart is then compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmart.llm.bits import rows_of
from socialmart.llm.graph import components
from socialmart.llm.store import written
from socialmart.llm.words import Words, mix, slices, split_words

EMPTY = np.uint64(2**64 - 1)
SKETCH_LONGS = 8
_EVEN_BITS = 0x5555555555555555


@dataclass(frozen=True)
class NearRule:
    """Documents are linked if their sets of ``shingle``-word shingles have at least ``percent`` % in common.

    With 36 bands of 7 coordinates, a pair at 85 % is missed by every band once in a million times.
    ``slack`` is how far a sketch may fall short of ``percent`` before the pair is no candidate: five
    standard deviations.
    """

    shingle: int = 5
    percent: int = 80
    bins: int = 256
    band: int = 7
    slack: float = 0.13


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and their text, in text order. Fewer words than ``size`` form one shingle."""
    first, owner = words.windows(size)
    hashes = words.window_hashes(first, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = mix(words.counts[short].astype(np.uint64))
        for k in range(size - 1):
            at = words.bounds[:-1][short] + k
            there = at < words.bounds[1:][short]
            whole[there] = mix(whole[there] * np.uint64(3) + words.hashes[at[there]])
        hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def sketches(hashes: np.ndarray, owner: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each text; rows of texts without shingles stay empty."""
    out = np.full(texts * bins, EMPTY)
    for i in range(2 * bins):
        if not len(hashes):
            break
        value = mix(hashes + np.uint64((i * 0x9E3779B97F4A7C15) % 2**64))
        at = owner * bins + ((value % np.uint64(bins)).astype(np.int64) if i < bins else i - bins)
        free = out[at] == EMPTY
        np.minimum.at(out, at[free], value[free] >> np.uint64(8))
        left = (out.reshape(texts, bins) == EMPTY).any(1)[owner]
        if not left.all():
            hashes, owner = hashes[left], owner[left]
    return out.reshape(texts, bins)


def _signatures(documents: DataFrame, rule: NearRule) -> DataFrame:
    """Per document: its number of shingles, two digests of the set, the bands, and two bits of every coordinate."""
    bands = rule.bins // rule.band

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, bands * rule.band + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                hashes, owner = shingle_sets(split_words(part.column("text"), lower=True), rule.shingle)
                size = np.bincount(owner, minlength=n)
                digest = []
                for seed in (1, 2):
                    total = np.zeros(len(hashes) + 1, np.uint64)
                    np.cumsum(mix(hashes ^ np.uint64(seed * 0x5851F42D4C957F2D)), out=total[1:])
                    ends = np.cumsum(size)
                    digest.append((total[ends] - total[ends - size]).view(np.int64))
                sketch = sketches(hashes, owner, n, rule.bins)
                band = mix((sketch[:, : bands * rule.band] * weights).reshape(n, bands, rule.band).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                two = (mix(sketch) & np.uint64(3)).reshape(n, SKETCH_LONGS, -1)
                bits = (two << (2 * np.arange(two.shape[2], dtype=np.uint64))).sum(2, dtype=np.uint64)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1).view(np.int64)), x.shape[1]).cast(pa.list_(pa.int64())) for x in (band, bits)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), *map(pa.array, digest), *lists], ["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "bits"])

    return documents.mapInArrow(sign, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, bits array<long>")


def _may_link(rule: NearRule) -> Column:
    """Whether the sizes and sketches of rows ``x`` and ``y`` leave room for a link."""
    differ = F.lit(0)
    for k in range(SKETCH_LONGS):
        d = F.col("x.bits")[k].bitwiseXOR(F.col("y.bits")[k])
        differ = differ + F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(_EVEN_BITS)))
    least = rule.percent / 100 - rule.slack
    fits = 100 * F.least("x.n", "y.n") >= rule.percent * F.greatest("x.n", "y.n")
    return fits & (differ <= int(rule.bins * 0.75 * (1 - least)))


def _confirmed(pairs: DataFrame, texts: DataFrame, rule: NearRule) -> DataFrame:
    """Those of the distinct pairs (``a``, ``b``) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "a_text", rows=512):
                sets = [shingle_sets(split_words(part.column(c), lower=True), rule.shingle) for c in ("a_text", "b_text")]
                both = sum(np.bincount(o, minlength=part.num_rows) for _, o in sets)
                hashes, owner = (np.concatenate(x) for x in zip(*sets))
                order = np.argsort(hashes)
                order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
                hashes, owner = hashes[order], owner[order]
                same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
                common = np.bincount(owner[1:][same], minlength=part.num_rows)
                yield part.select(["a", "b"]).filter(pa.array((100 * common >= rule.percent * (both - common)) & (common > 0)))

    ids = pairs.select("a").union(pairs.select("b"))
    texts = written(rows_of(texts, "doc_id", ids), "candidate-texts")
    sides = pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
    return written(sides.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long").distinct(), "links")


def _sets(texts: DataFrame, rule: NearRule) -> DataFrame:
    """Each text's full set of shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner = shingle_sets(split_words(part.column("text"), lower=True), rule.shingle)
                ends = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))], ["id", "shingles"])

    return texts.mapInArrow(collect, "id long, shingles array<long>")


def near_duplicates(documents: DataFrame, rule: NearRule = NearRule()) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``documents`` has a long ``doc_id`` and a ``text``; other columns are ignored. Letters A to Z are
    folded. ``component_id`` is the least ``doc_id`` that links reach, and only that document is
    ``kept``. Null texts and texts without words have no shingles, link with nothing and are kept.
    Documents with equal sets stand as one in all comparisons. Rows that repeat a ``doc_id`` each
    give a row; an empty table gives an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = written(_signatures(texts, rule), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("class_id"))
    signed = signed.join(classes, ["digest_a", "digest_b"], "left")
    alone = written(signed.where("doc_id = class_id").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits", "bands"), "distinct-sets")

    banded = alone.select("id", F.explode("bands").alias("band"))
    # Counted where they meet: most bands are of one document, and to count them apart would shuffle them twice.
    banded = written(banded.withColumn("size", F.count("*").over(Window.partitionBy("band"))).where("size > 1"), "bands")
    fame = banded.groupBy("id").agg(F.sum("size").alias("fame"))
    pivots = banded.join(fame, "id").groupBy("band").agg(F.max(F.struct("fame", (-F.col("id")).alias("lowest"))).alias("top")).select("band", (-F.col("top.lowest")).alias("pivot"))
    near_pivot = written(banded.join(pivots, "band").select("pivot", "id").distinct(), "pivots")
    pairs = near_pivot.where("id != pivot").select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct()
    sketch = alone.select("id", "n", "bits")
    pairs = written(pairs.join(sketch.alias("x"), F.col("a") == F.col("x.id")).join(sketch.alias("y"), F.col("b") == F.col("y.id")).where(_may_link(rule)).select("a", "b"), "pivot-pairs")
    reached = components(_confirmed(pairs, texts, rule))

    # Two linked documents share a band and so its pivot. Where a pivot's documents are still in several
    # groups, those of different groups are compared on their full sets inside the join, which returns links only.
    group = near_pivot.join(reached.withColumnRenamed("node", "id"), "id", "left").select("pivot", "id", F.coalesce("component_id", "id").alias("group"))
    parted = group.groupBy("pivot").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("pivot")
    group = group.join(parted, "pivot", "left_semi").join(sketch, "id")
    apart = (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.group") != F.col("y.group")) & _may_link(rule)
    open_ = written(group.alias("x").join(group.alias("y"), apart, "left_semi"), "apart")
    open_ = open_.join(_sets(written(rows_of(texts, "doc_id", open_.select("id")), "apart-texts"), rule), "id")
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    # The share of all shingles, written so that the sets of a pair are intersected once.
    linked = apart & (F.col("x.group") < F.col("y.group")) & ((100 + rule.percent) * common >= rule.percent * (F.col("x.n") + F.col("y.n")))
    more = written(open_.alias("x").join(open_.alias("y"), linked).select(F.col("x.group").alias("a"), F.col("y.group").alias("b")).distinct(), "links-between")
    if not more.isEmpty():
        reached = components(reached.toDF("a", "b").unionByName(more))

    out = signed.select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")).join(reached.withColumnRenamed("node", "class_id"), "class_id", "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
