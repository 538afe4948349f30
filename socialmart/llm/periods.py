"""Stretches of a text that repeat with a period, found by seed and extension along diagonals.

A stretch with period q agrees with itself q words later, over all but its last q words. For the periods
from 2**j to below 2**(j + 1) that agreement has a guaranteed length of k words, and k is no less than
the period. So the k words at any place of the agreement occur again exactly q words later, and not
before. An index of k-grams gives each one's next occurrence in its text: a seed on the diagonal of their
distance. A seed is extended both ways; what an extension on the same diagonal has covered gives no further one.
A k-gram that does not recur cannot be part of a longer one that does, so the index shrinks as k grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.words import Words, cut_out, mix, slices, split_words


@dataclass(frozen=True)
class PeriodRule:
    """A run has ``least_words`` words or more and is ``least_periods`` times as long as its period or longer."""

    least_words: int = 6
    least_periods: int = 4

    def __post_init__(self) -> None:
        if self.least_periods < 3 or self.least_words < 1:
            raise ValueError("runs need three periods and one word at least")

    def agreement(self, low: int) -> int:
        """The least words over which a run with a period of ``low`` or more agrees with itself a period later."""
        doublings = range(self.least_words.bit_length())
        return min(max((self.least_periods - 1) * (low << i), self.least_words - (2 * low << i) + 1) for i in doublings)


def _agreement(values: np.ndarray, a: int, b: int, most: int, step: int = 1) -> int:
    """For how many places values[a], values[a + step], ... equal those from ``b`` on, up to ``most``."""
    done, size = 0, 64
    while done < most:
        size = min(size, most - done)
        at = np.arange(done, done + size) * step
        differ = np.flatnonzero(values[a + at] != values[b + at])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, size * 2
    return most


def _seeds(words: Words, places: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose ``size`` words occur again later in their text, how much later, and all places of recurring ones."""
    keys = mix(words.window_hashes(places, size) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    recurs = np.zeros(len(places), bool)
    recurs[order[1:][same]] = recurs[order[:-1][same]] = True
    at, following = places[order[:-1][same]], places[order[1:][same]]
    return at, following - at, recurs


def find_runs(words: Words, rule: PeriodRule = PeriodRule()) -> np.ndarray:
    """All runs: text, first word, length and period, in order of text, first word and period."""
    found = []
    owner = words.owner()
    places = np.arange(len(owner))
    low = 1
    while len(places) and max(rule.least_words, rule.least_periods * low) <= words.counts.max():
        size = rule.agreement(low)
        places = places[places + size <= words.bounds[owner[places] + 1]]
        at, lag, recurs = _seeds(words, places, owner[places], size)
        on = (lag >= low) & (lag < 2 * low)
        at, lag = at[on], lag[on]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        # Seeds that follow each other on a diagonal lie in one agreement.
        first = np.ones(len(at), bool)
        first[1:] = (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1])
        covered: dict[int, int] = {}
        for a, q in zip(at[first].tolist(), lag[first].tolist()):
            if a < covered.get(q, 0):
                continue
            text = owner[a]
            begin, end = int(words.bounds[text]), int(words.bounds[text + 1])
            ahead = _agreement(words.hashes, a, a + q, end - a - q)
            back = _agreement(words.hashes, a - 1, a - 1 + q, a - begin, -1)
            covered[q] = a + ahead
            length = back + ahead + q
            if length >= max(rule.least_words, rule.least_periods * q):
                found.append((text, a - back, length, q))
        places = places[recurs]
        low *= 2
    runs = np.array(found, np.int64).reshape(-1, 4)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray, texts: int) -> pa.Array:
    """The texts' words without those that a run repeats, joined by single spaces."""
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, runs[:, 1] + runs[:, 3], 1)
    np.add.at(edge, runs[:, 1] + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    of = np.searchsorted(words.bounds, kept, "right") - 1
    starts, ends = words.starts[kept], words.ends[kept]
    # A word takes the separator before it along as a space, unless it is the first kept one of its text.
    later = np.append(False, of[1:] == of[:-1])[: len(kept)]
    data = words.data.copy()
    data[starts[later] - 1] = 32
    starts = starts - later
    at = np.concatenate([[0], np.cumsum(np.bincount(of, ends - starts, texts))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(at), pa.py_buffer(cut_out(data, starts, ends))])


def collapse_runs(documents: DataFrame, rule: PeriodRule = PeriodRule()) -> DataFrame:
    """Find every run of words that repeat with a period and keep its first period only.

    A run is a stretch of one text's words in which words a period apart are equal and which no neighbouring word
    extends; its period is the smallest such number. Returns ``doc_id``, ``n_words``, ``runs`` (first word, length
    and period of each, in that order) and ``text``, the remaining words joined by single spaces. A null or empty text has no words and
    no runs. Rows are judged each, whatever their ``doc_id``; other columns are ignored, an empty table gives an empty one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                runs = find_runs(words, rule)
                ends = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
                columns = [runs[:, 1] - words.bounds[runs[:, 0]], runs[:, 2], runs[:, 3]]
                spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                text = _collapsed(words, runs, part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(ends), spans), text], ["doc_id", "n_words", "runs", "text"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
