"""Best-fit packing of tokenized documents into training sequences, under several capacities at once.

What a sequence still holds is a vector: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are placed longest first, each into the open sequence where it fits in every
component and leaves the least residual norm. Pieces of one length are interchangeable, so the
choice is made for all of them together, on the number of pieces of each length; that table never has
more rows than a sequence has tokens. Pieces then find their place by their number within their
length, which Spark assigns in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.numbering import numbered
from socialmart.llm.store import written
from socialmart.llm.tokens import word_encoder
from socialmart.llm.words import ranges, slices


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. ``documents`` and ``attention`` default to what ``tokens`` implies."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def cut_pieces(documents: DataFrame, tokenizer: str, longest: int, with_ids: bool = False) -> DataFrame:
    """Tokenize and cut documents: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and the ``ids`` if asked for.

    Each document's ids end with id 0. Longer ones are cut into pieces of ``longest`` ids, of which
    the first may be shorter. A null text counts as empty and gives a piece with id 0 alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], 0).astype("<u4")
                size = np.diff(bounds) + 1
                pieces = -(-size // longest)
                document, piece = np.repeat(np.arange(len(size)), pieces), ranges(np.zeros_like(pieces), pieces)
                # The first piece takes what the full ones leave over.
                start = np.where(piece > 0, size[document] - (pieces[document] - piece) * longest, 0)
                length = np.where(piece > 0, longest, size[document] - (pieces[document] - 1) * longest)
                low = (np.cumsum(size) - size)[document] + start
                sums = [zlib.crc32(ids[i:j]) for i, j in zip(low.tolist(), (low + length).tolist())]
                owner = part.column("doc_id").take(pa.array(document))
                columns = [owner, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
                if with_ids:
                    # Pieces follow each other without gaps.
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(low, len(ids)).astype(np.int32)), pa.array(ids.view("<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Plan the packing of ``counts[length]`` pieces of each length.

    Sequences with equal contents are kept as one kind with a number of copies. Returns runs
    (length, first piece, pieces, first sequence, offset): the pieces numbered from ``first piece``
    go to the sequences numbered from ``first sequence``, one each, at ``offset``.
    """
    full = capacity.vector()
    # One row per kind of open sequence: what is left of each capacity; its first sequence and copies.
    left, kinds, runs, used = np.zeros((0, 3)), np.zeros((0, 2), np.int64), [], 0
    for length in sorted(counts, reverse=True):
        todo, done = counts[length], 0
        need = np.array([length, 1, length**2], float)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while todo:
            after = left - need
            fits = np.flatnonzero((after >= 0).all(1))
            if len(fits):
                k = fits[np.argmin(((after[fits] / full) ** 2).sum(1))]
            else:
                # New sequences: as many as the rest of this length can fill.
                each = int(min(full // need))
                left, kinds = np.vstack([left, full]), np.vstack([kinds, [used, -(-todo // each)]])
                k = len(kinds) - 1
                used += int(kinds[k, 1])
            first, copies = kinds[k].tolist()
            n = min(todo, copies)
            runs.append((length, done, n, first, int(full[0] - left[k, 0])))
            todo, done = todo - n, done + n
            if n < copies:
                left, kinds = np.vstack([left, left[k]]), np.vstack([kinds, [first + n, copies - n]])
                kinds[k, 1] = n
            left[k] -= need
            if (left[k] < 1).any():
                left, kinds = np.delete(left, k, 0), np.delete(kinds, k, 0)
    return runs


def pack(documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), with_ids: bool = False) -> DataFrame:
    """Pack every document: the columns of ``cut_pieces`` with ``sequence_id`` and ``offset``.

    ``documents`` has a long ``doc_id`` and a ``text``; other columns are ignored. Rows that repeat a
    ``doc_id`` are packed each. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    pieces = written(cut_pieces(documents, tokenizer, capacity.tokens, with_ids), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(best_fit(counts, capacity), "length long, first long, pieces long, sequence long, offset long")
    # The number of runs depends on the capacities alone, so the plan may go to every task.
    placed = numbered(pieces, "length", ["doc_id", "piece"])
    inside = (placed["length"] == runs["length"]) & (placed["number"] >= runs["first"]) & (placed["number"] < runs["first"] + runs["pieces"])
    return placed.join(F.broadcast(runs), inside).select("doc_id", "piece", "start", placed["length"], "ids_crc32", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset", *["ids"] * with_ids)
