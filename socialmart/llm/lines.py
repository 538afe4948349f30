"""Removal of lines that many documents share, found with two Bloom filters.

A first filter holds the hashes of lines seen once, a second one those seen again. Tasks fill both for
their own documents and send only the places of set bits; where two tasks set the same bit of the first
filter, it is set in the second. So every line that stands in two documents is in the second filter, and
few others are. Only lines found there are shuffled, as digests, for an exact count and for the document
that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.hot import join_unique
from socialmart.llm.store import written
from socialmart.llm.words import SEPARATORS, byte_hashes, cut_out, lowered, mix, slices, text_bytes

BLOCK_BITS = 1 << 16
#: Places that a task holds before it sends them.
HELD = 1 << 22
#: Sets the digests of a batch's texts apart.
OWN = np.int64(0x1E3779B97F4A7C15)

_SOLID = np.ones(256, bool)
_SOLID[list(SEPARATORS)] = False


@dataclass(frozen=True)
class LineRule:
    """Lines of ``least_chars`` characters or more that ``least_documents`` documents hold lose all but one of these.

    A filter has 16 bits a line at 64 bytes a line, but ``most_bits`` at most, which bounds what is sent to every
    task. Beyond that more lines are shuffled that prove unique; the result is the same.
    """

    least_chars: int = 20
    least_documents: int = 3
    most_bits: int = 1 << 30


@dataclass
class Lines:
    """The lines of some texts: text t has lines bounds[t] to bounds[t + 1]; line i is data[starts[i]:ends[i]].

    The key of a line is key_data[key_starts[i]:key_ends[i]]: without white space at both ends, A to Z folded."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    key_data: np.ndarray
    key_starts: np.ndarray
    key_ends: np.ndarray

    def long_keys(self, least: int) -> np.ndarray:
        """The lines whose key has ``least`` characters or more."""
        chars = np.concatenate([[0], np.cumsum((self.key_data & 0xC0) != 0x80)])
        return np.flatnonzero(chars[self.key_ends] - chars[self.key_starts] >= least)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_lines(texts: pa.Array) -> Lines:
    """Cut texts at line feeds; a null or empty text has one empty line."""
    data, at = text_bytes(texts)
    feeds = np.flatnonzero(data == 10)
    bounds = np.searchsorted(feeds, at) + np.arange(len(at))
    starts, ends = np.zeros(bounds[-1], np.int64), np.zeros(bounds[-1], np.int64)
    first, last = np.zeros(bounds[-1], bool), np.zeros(bounds[-1], bool)
    first[bounds[:-1]] = last[bounds[1:] - 1] = True
    starts[first], starts[~first] = at[:-1], feeds + 1
    ends[last], ends[~last] = at[1:], feeds
    solid = np.flatnonzero(_SOLID[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = low < high
    key_starts, key_ends = starts.copy(), starts.copy()
    key_starts[some], key_ends[some] = solid[low[some]], solid[high[some] - 1] + 1
    return Lines(starts, ends, bounds, data, lowered(data), key_starts, key_ends)


def _places(lines: Lines, chosen: np.ndarray, bits: int) -> np.ndarray:
    """Two bits for each line's key, both in one block of the filter."""
    hashes = byte_hashes(lines.key_data, lines.key_starts[chosen], lines.key_ends[chosen])
    block = (mix(hashes) % np.uint64(bits // BLOCK_BITS)).astype(np.int64) * BLOCK_BITS
    return np.column_stack([block + (hashes >> np.uint64(s) & np.uint64(BLOCK_BITS - 1)).astype(np.int64) for s in (20, 44)])


def _digests(lines: Lines, chosen: np.ndarray) -> np.ndarray:
    """128 bits for each line's key, as two integers."""
    data = memoryview(lines.key_data)
    spans = zip(lines.key_starts[chosen].tolist(), lines.key_ends[chosen].tolist())
    return np.frombuffer(b"".join(blake2b(data[a:b], digest_size=16).digest() for a, b in spans), np.int64).reshape(-1, 2)


def _packed(places: np.ndarray) -> pa.RecordBatch:
    """Places in the filter by block, each in two bytes: those that occur, and those that occur again."""
    found, times = np.unique(places, return_counts=True)
    blocks = np.unique(found // BLOCK_BITS)

    def column(of: np.ndarray) -> pa.Array:
        ends = np.searchsorted(of, np.append(blocks, blocks[-1] + 1 if len(blocks) else 0) * BLOCK_BITS) * 2
        return pa.Array.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer((of % BLOCK_BITS).astype("<u2"))])

    return pa.RecordBatch.from_arrays([pa.array(blocks), column(found), column(found[times > 1])], ["block", "seen", "again"])


def _seen_again(texts: DataFrame, rule: LineRule, bits: int) -> np.ndarray:
    """The second filter, as bytes; ``bits`` / 8 of them reach this process whatever the table holds."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text"):
                lines = split_lines(part.column("text"))
                chosen = lines.long_keys(rule.least_chars)
                own = np.column_stack([lines.owner()[chosen], _places(lines, chosen, bits)])
                held.append(np.unique(own, axis=0)[:, 1:].ravel())
                if sum(map(len, held)) > HELD:
                    yield _packed(np.concatenate(held))
                    held = []
        if held:
            yield _packed(np.concatenate(held))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of their block; one block is held at a time."""
        block, times = None, np.zeros(BLOCK_BITS, np.int8)

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([np.packbits(times > 1, bitorder="little").tobytes()])], ["block", "bits"])

        for batch in batches:
            for at, seen, again in zip(batch.column("block").to_pylist(), batch.column("seen"), batch.column("again")):
                if at != block:
                    if block is not None:
                        yield full()
                    block, times[:] = at, 0
                places = np.frombuffer(seen.as_buffer(), "<u2")
                times[places] = np.minimum(times[places] + 1, 2)
                times[np.frombuffer(again.as_buffer(), "<u2")] = 2
        if block is not None:
            yield full()

    filled = texts.select("text").mapInArrow(fill, "block long, seen binary, again binary")
    merged = filled.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block long, bits binary").toArrow()
    out = np.zeros((bits // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for at, own in zip(merged["block"].to_pylist(), merged["bits"].to_pylist()):
        out[at] = np.frombuffer(own, np.uint8)
    return out.ravel()


def _suspected(lines: Lines, rule: LineRule, again: np.ndarray) -> np.ndarray:
    """The lines that may stand in two documents."""
    chosen = lines.long_keys(rule.least_chars)
    places = _places(lines, chosen, len(again) * 8)
    return chosen[(again[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(1)]


def _without(part: pa.RecordBatch, drops: np.ndarray, owner: np.ndarray, rule: LineRule) -> pa.RecordBatch:
    """The texts without the lines that have one of their text's digests."""
    lines = split_lines(part.column("text"))
    chosen = lines.long_keys(rule.least_chars)
    of = lines.owner()
    chosen = chosen[np.isin(of[chosen], owner)]
    gone = np.zeros(len(of), bool)
    gone[chosen[np.isin(_digests(lines, chosen)[:, 0] + of[chosen] * OWN, drops + owner * OWN)]] = True
    n_dropped = np.diff(np.concatenate([[0], np.cumsum(gone)])[lines.bounds])
    # A kept line takes the line feed before it along, unless it is the first kept one of its text.
    kept = np.flatnonzero(~gone)
    of = of[kept]
    starts, ends = lines.starts[kept], lines.ends[kept]
    starts[1:] -= of[1:] == of[:-1]
    at = np.concatenate([[0], np.cumsum(np.bincount(of, ends - starts, part.num_rows))]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), part.num_rows, [None, pa.py_buffer(at), pa.py_buffer(cut_out(lines.data, starts, ends))])
    return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(lines.bounds)), pa.array(n_dropped), text], ["doc_id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(documents: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Drop lines that many documents hold from all of these but the one with the largest ``doc_id``.

    Lines count as equal without white space at their ends and without the case of A to Z. Returns ``doc_id``,
    ``n_lines`` before dropping, ``n_dropped`` and the ``text`` that is left. A null or empty text is one empty
    line. Rows that repeat a ``doc_id`` are documents each, with one fate for a line they share. A null id is
    smaller than all others. Other columns are ignored; an empty table gives an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(BLOCK_BITS * 16, 1 << (size // 4).bit_length()), rule.most_bits)
    again = texts.sparkSession.sparkContext.broadcast(_seen_again(texts, rule, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = split_lines(part.column("text"))
                chosen = _suspected(lines, rule, again.value)
                rows = np.unique(np.column_stack([lines.owner()[chosen], _digests(lines, chosen)]), axis=0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows[:, 0])), pa.array(rows[:, 1]), pa.array(rows[:, 2])], ["doc_id", "a", "b"])

    def dealt(suspected: bool) -> DataFrame:
        """The documents that have a suspected line, or the others."""

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    lines = split_lines(part.column("text"))
                    has = np.zeros(part.num_rows, bool)
                    has[lines.owner()[_suspected(lines, rule, again.value)]] = True
                    yield part.filter(pa.array(has == suspected))

        return texts.mapInArrow(choose, texts.schema)

    found = written(texts.mapInArrow(suspects, "doc_id long, a long, b long"), "suspected-lines")
    repeated = found.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= rule.least_documents)
    drops = join_unique(found, written(repeated, "repeated-lines"), ["a", "b"], "n").where("not (doc_id <=> keeper)")
    drops = drops.groupBy("doc_id").agg(F.collect_set("a").alias("drops")).withColumnRenamed("doc_id", "of")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = part.column("drops")
                size = pc.list_value_length(own).fill_null(0).to_numpy(zero_copy_only=False)
                yield _without(part, own.flatten().to_numpy(), np.repeat(np.arange(part.num_rows), size), rule)

    schema = "doc_id long, n_lines long, n_dropped long, text string"
    changed = dealt(True).join(drops, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of").mapInArrow(cut, schema)
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    return changed.unionByName(dealt(False).select("doc_id", n_lines.cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), "text"))
