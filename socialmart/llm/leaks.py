"""Benchmark items in documents, also where their numbers, names or units were changed.

Words become templates: a number, a name (a capital letter inside a sentence) and a unit after a number
are replaced by typed placeholders, other words are folded. Names in a row are one name, so that one of
another length leaves the words after it in place. Windows of template words are joined by
hash. A document holds an item where enough of the item's windows occur in order and every value of the
item is replaced by one and the same value throughout. Items without such a window, because they are short
or mostly numbers and names, are matched word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.bits import bit_table, in_table
from socialmart.llm.words import SEPARATORS, Words, byte_hashes, lowered, slices, text_bytes

NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t ton tons tonne tonnes oz ounce ounces lb lbs pound pounds "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months "
    "year years percent degree degrees dollar dollars euro euros cent cents usd eur gbp w kw kwh v a hz khz mhz ghz b kb mb gb tb"
).split()


def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and which are digits."""
    word, digit = np.zeros(256, bool), np.zeros(256, bool)
    digit[48:58] = True
    word[48:58] = word[65:91] = word[97:123] = word[128:] = True
    return word, digit


_WORD, _DIGIT = _kinds()
#: What may stand between the words of one name: white space, apostrophe and hyphen.
_APART = ~_WORD
_APART[list(SEPARATORS + b"'-")] = False
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:\n")] = True
_UNIT_TEXT = "".join(UNITS).encode()
_UNIT_ENDS = np.cumsum([len(u) for u in UNITS])
_UNIT_HASHES = byte_hashes(np.frombuffer(_UNIT_TEXT, np.uint8), _UNIT_ENDS - [len(u) for u in UNITS], _UNIT_ENDS)


@dataclass(frozen=True)
class LeakRule:
    """``window`` template words are matched at once, with half as many or more that are no placeholders; ``share`` of an item's windows must occur."""

    window: int = 8
    share: float = 0.3


def templates(texts: pa.Array) -> tuple[Words, np.ndarray, Words, np.ndarray]:
    """The texts as template words, with each one's own value; the words as they stand, and which of them each template word starts with."""
    data, at = text_bytes(texts)
    flat = np.concatenate([[10], data, [10]]).astype(np.uint8)
    inside = _WORD[flat]
    point = (flat[1:-1] == 46) | (flat[1:-1] == 44)
    inside[1:-1] |= point & _DIGIT[flat[:-2]] & _DIGIT[flat[2:]]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    values = byte_hashes(lowered(data), starts, ends)
    first = data[starts]
    number = _DIGIT[first]
    wide = np.append(data, [0])[starts + 1] if len(starts) else first
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (wide >= 0x80) & (wide <= 0x9E)
    stops = np.concatenate([[0], np.cumsum(_STOP[data] | cut[:-1])])
    opens = np.ones(len(starts), bool)
    # A word opens a sentence if a stop or the start of its text lies between it and the word before.
    opens[1:] = stops[np.minimum(starts[1:] + 1, len(data))] > stops[ends[:-1]]
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & ~opens[1:] & np.isin(values[1:], _UNIT_HASHES)
    kinds = np.where(number, NUMBER, np.where(unit, UNIT, np.where(capital & ~opens, NAME, values)))
    plain = Words(data, starts, ends, np.searchsorted(starts, at), values)
    # A name goes on from a capital word before it, also from one that opens the sentence.
    apart = np.concatenate([[0], np.cumsum(_APART[data])])
    more = np.zeros(len(starts), bool)
    more[1:] = (kinds[1:] == NAME) & capital[:-1] & ~unit[:-1] & (apart[starts[1:]] == apart[ends[:-1]])
    heads = np.flatnonzero(~more)
    size = np.diff(np.append(heads, len(starts)))
    words = np.where(size > 1, NAME, kinds[heads])
    values = np.where(size > 1, plain.window_hashes(heads, size), values[heads])
    return Words(data, starts[heads], ends[heads + size - 1], np.searchsorted(heads, plain.bounds), words), values, plain, heads


def _windows(table: DataFrame, key: str, rule: LeakRule, sizes: list[int] | None = None, among: np.ndarray | None = None) -> DataFrame:
    """Windows of template words: ``key``, ``size``, ``at``, ``word``, ``hash``, and the ``values`` behind the window's placeholders.

    ``word`` is the window's place among the words as they stand. Without ``sizes`` the texts are items:
    one that only its long names make shorter than a window is a window of its own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, values, plain, heads = templates(part.column("text"))
                blank = words.hashes <= UNIT
                blanks = np.concatenate([[0], np.cumsum(blank)])
                own = values[blank]
                for size in sizes or range(1, rule.window + 1):
                    first, owner = words.windows(size)
                    hashes = words.window_hashes(first, size)
                    keep = 2 * (size - blanks[first + size] + blanks[first]) >= rule.window
                    if sizes is None and size < rule.window:
                        keep &= ((words.counts == size) & (plain.counts >= rule.window))[owner]
                    if among is not None:
                        keep &= in_table(among, hashes)
                    first, owner, hashes = first[keep], owner[keep], hashes[keep]
                    ends = np.concatenate([[0], np.cumsum(blanks[first + size] - blanks[first])]).astype(np.int32)
                    at = np.arange(ends[-1]) + np.repeat(blanks[first] - ends[:-1], np.diff(ends))
                    slots = pa.ListArray.from_arrays(pa.array(ends), pa.array(own[at].view(np.int64)))
                    places = [np.full(len(first), size), first - words.bounds[owner], heads[first] - plain.bounds[owner], hashes.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(owner)), *map(pa.array, places), slots], [key, "size", "at", "word", "hash", "values"])

    rows = table.select(F.col(key).cast("long"), F.col("text").cast("string")).where(F.col(key).isNotNull())
    return rows.mapInArrow(cut, f"{key} long, size long, at long, word long, hash long, values array<long>")


def _whole_items(benchmark: DataFrame, templated: DataFrame) -> DataFrame:
    """Two windows that cover each item without template windows: the first and the last 2**k of its words, for the largest k.

    Both in place mean that all words of the item are there, so few window sizes serve items of every length.
    """

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                plain = templates(part.column("text"))[2]
                items = np.flatnonzero(plain.counts)
                for size in np.unique(1 << (np.frexp(plain.counts[items])[1] - 1)).tolist():
                    own = items[(plain.counts[items] >= size) & (plain.counts[items] < 2 * size)]
                    at = np.concatenate([np.zeros(len(own), np.int64), plain.counts[own] - size])
                    own = np.tile(own, 2)
                    hashes = plain.window_hashes(plain.bounds[own] + at, size)
                    yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(own)), pa.array(np.full(len(own), size)), pa.array(at), pa.array(hashes.view(np.int64))], ["item_id", "size", "at", "hash"])

    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    rows = rows.join(templated.select("item_id").distinct(), "item_id", "left_anti").select("item_id", "text")
    return rows.mapInArrow(cover, "item_id long, size long, at long, hash long").distinct()


def _whole_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents hold all words of ``items``, the windows of ``_whole_items``: the columns of ``find_leaks``."""
    sizes, among = [r["size"] for r in items.select("size").distinct().collect()], bit_table(items, "hash")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                plain = templates(part.column("text"))[2]
                for size in sizes:
                    first, owner = plain.windows(size)
                    hashes = plain.window_hashes(first, size)
                    keep = in_table(among, hashes)
                    first, owner, hashes = first[keep], owner[keep], hashes[keep]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner)), pa.array(np.full(len(first), size)), pa.array(first - plain.bounds[owner]), pa.array(hashes.view(np.int64))], ["doc_id", "size", "at", "hash"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    found = rows.mapInArrow(cut, "doc_id long, size long, at long, hash long")
    windows = items.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    placed = found.alias("d").join(items.alias("i"), ["size", "hash"]).groupBy("doc_id", "item_id", (F.col("d.at") - F.col("i.at")).alias("first_word")).agg(F.count_distinct("i.at").alias("found"))
    whole = placed.join(windows, "item_id").where("found = windows").groupBy("doc_id", "item_id").agg(F.min("first_word").alias("first_word"))
    return whole.select("doc_id", "item_id", "first_word", F.lit(1.0).alias("share"), F.lit(False).alias("reworded"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``first_word``, ``share``, ``reworded``.

    ``documents`` has a long ``doc_id`` and a ``text``, ``benchmark`` a long ``item_id`` and a ``text``;
    other columns are ignored. One row for each document and item, for the place where the largest
    ``share`` of the item's windows occurs (the first of equals). ``reworded`` tells whether values
    differ there. ``first_word`` counts the document's words as they stand. Null ids and texts match nothing; repeated
    rows count once. Items without a window of template words are found where all their words stand in a
    row, letters folded; so an item of one word is found wherever that word stands.
    """
    items = _windows(benchmark, "item_id", rule).distinct()
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    lengths = [r["size"] for r in items.select("size").distinct().collect()] or [rule.window]
    found = _windows(documents, "doc_id", rule, lengths, bit_table(items, "hash"))
    shared = found.alias("d").join(items.alias("i"), ["size", "hash"]).select(
        "doc_id", "item_id", F.col("i.at").alias("at"), (F.col("d.at") - F.col("i.at")).alias("shift"), (F.col("d.word") - F.col("i.word")).alias("first_word"),
        F.arrays_zip(F.col("i.values").alias("own"), F.col("d.values").alias("new")).alias("slots"),
    )
    # With the shift fixed, an item's window has one partner: no more rows than the item has windows.
    placed = shared.groupBy("doc_id", "item_id", "shift").agg(F.count_distinct("at").alias("found"), F.min(F.struct("at", "first_word")).alias("start"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    placed = placed.where(F.size("slots") == F.size(F.array_distinct("slots.own"))).join(sizes, "item_id")
    placed = placed.withColumn("share", F.col("found") / F.col("windows")).where(F.col("share") >= rule.share)
    reworded = F.exists("slots", lambda s: s.own != s.new)
    best = placed.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", (-F.col("shift")).alias("back"), reworded.alias("reworded"), "start.first_word")).alias("best"))
    leaks = best.select("doc_id", "item_id", F.greatest("best.first_word", F.lit(0)).alias("first_word"), "best.share", "best.reworded")
    whole = _whole_items(benchmark, items)
    return leaks if whole.isEmpty() else leaks.unionByName(_whole_leaks(documents, whole))
