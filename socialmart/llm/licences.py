"""Licence texts inside documents, by Dice coefficient over word bigrams.

Texts are folded and cut into words without punctuation. A passage matches a template if twice the
number of bigrams they share is a large part of the bigrams both have, where a bigram counts as often
as it stands in both. That bounds a match's length
and the bigrams it must hold, which rules out nearly every place and template before any comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.words import slices, word_tokens


ROUNDING = 1e-9


class Templates:
    """How often each word bigram stands in each template."""

    def __init__(self, texts: Mapping[str, str], least: float) -> None:
        self.names, self.least = list(texts), least
        words = word_tokens(pa.array(list(texts.values()), pa.string()))
        first, owner = words.windows(2)
        pairs, times = np.unique(np.column_stack([owner.astype(np.uint64), words.window_hashes(first, 2)]), axis=0, return_counts=True)
        self.sizes = np.bincount(owner, minlength=len(self.names))
        self.bigrams = np.unique(pairs[:, 1])
        self.times = np.zeros((len(self.bigrams), len(self.names)), np.int32)
        self.times[np.searchsorted(self.bigrams, pairs[:, 1]), pairs[:, 0].astype(np.int64)] = times

    def find(self, hashes: np.ndarray, first: np.ndarray, owner: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """Matches among the bigrams of some texts: text, template, first word, number of words, Dice coefficient."""
        at = np.minimum(np.searchsorted(self.bigrams, hashes), max(len(self.bigrams) - 1, 0))
        hit = np.flatnonzero(self.bigrams[at] == hashes) if len(self.bigrams) else np.zeros(0, int)
        found = []
        for name in np.flatnonzero(self.sizes):
            size = self.sizes[name]
            own = hit[self.times[at[hit], name] > 0]
            # A match of n bigrams shares at least least * (n + size) / 2 and at most n, or size, of them.
            longest, need = int(size * (2 - self.least) / self.least + ROUNDING), int(np.ceil(size * self.least / (2 - self.least) - ROUNDING))
            ends = np.searchsorted(own, own + longest)
            ends = np.minimum(ends, np.searchsorted(owner[own], owner[own], "right"))
            likely = ends - np.arange(len(own)) >= need
            if not likely.any():
                continue
            times = self.times[at[own], name]
            for start in np.flatnonzero(likely & _may_start(own, at[own], times, owner[own], longest)):
                part = slice(start, ends[start])
                best = _best(own[part], at[own[part]], times[part], size)
                if best[0] >= self.least - ROUNDING:
                    found.append((int(owner[own[start]]), int(name), int(first[own[start]]), best[1] + 1, best[0]))
        return found


def _rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of their value, and how many equal values stand before each of them."""
    order = np.argsort(values, kind="stable")
    new = np.append(True, values[order][1:] != values[order][:-1])[: len(order)]
    starts = np.flatnonzero(new)
    return order, np.arange(len(order)) - starts[np.cumsum(new) - 1]


def _may_start(own: np.ndarray, bigram: np.ndarray, times: np.ndarray, text: np.ndarray, longest: int) -> np.ndarray:
    """Whether the best match can start at each shared bigram.

    It cannot if the bigram before it is shared too and would add to the match: that is so unless the
    template has it no more often than it stands in the match already.
    """
    order, _ = _rank(bigram)
    again = np.full(len(own), np.iinfo(np.int64).max)
    later = np.arange(len(own)) + times[order]
    inside = np.flatnonzero(later < len(own))
    same = inside[bigram[order[later[inside]]] == bigram[order[inside]]]
    again[order[same]] = own[order[later[same]]]
    follows = np.append(False, (own[1:] == own[:-1] + 1) & (text[1:] == text[:-1]))
    full = np.append(False, again[:-1] <= own[:-1] + longest)
    return ~follows | full


def _best(own: np.ndarray, bigram: np.ndarray, times: np.ndarray, size: int) -> tuple[float, int]:
    """The best coefficient of a passage from the first of the shared bigrams to one of them, and its number of bigrams."""
    order, before = _rank(bigram)
    counts = np.zeros(len(own), int)
    counts[order] = before < times[order]
    lengths = own - own[0] + 1
    scores = 2 * np.cumsum(counts) / (lengths + size)
    best = int(scores.argmax())
    return float(scores[best]), int(lengths[best])


def _apart(found: list[tuple[int, int, int, int, float]]) -> list[tuple[int, int, int, int, float]]:
    """The best of matches that overlap: by coefficient, then length, then place and template."""
    kept: dict[int, list[tuple[int, int, int, int, float]]] = {}
    for match in sorted(found, key=lambda m: (-m[4], -m[3], m[2], m[1])):
        others = kept.setdefault(match[0], [])
        if all(match[2] >= o[2] + o[3] or o[2] >= match[2] + match[3] for o in others):
            others.append(match)
    return sorted(m for own in kept.values() for m in own)


def licence_files(folder: str) -> dict[str, str]:
    """Templates from a folder with a text file for each licence, named for it."""
    return {p.name: p.read_text(errors="replace") for p in sorted(Path(folder).iterdir()) if p.is_file()}


def find_licences(documents: DataFrame, texts: Mapping[str, str], least: float = 0.85) -> DataFrame:
    """Licence passages: ``doc_id``, ``licence``, ``first_word``, ``n_words``, ``dice``.

    ``texts`` has the templates by name. Passages with a coefficient of ``least`` or more are reported,
    of overlapping ones the best. Null and empty texts, and templates of fewer than two words, match
    nothing. Rows that repeat a ``doc_id`` are searched each; other columns are ignored.
    """
    templates = Templates(texts, least)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_tokens(part.column("text"))
                first, owner = words.windows(2)
                found = _apart(templates.find(words.window_hashes(first, 2), first - words.bounds[owner], owner))
                text, name, start, size, dice = ([m[i] for m in found] for i in range(5))
                ids = part.column("doc_id").take(pa.array(text, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([templates.names[n] for n in name], pa.string()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(dice, pa.float64())], ["doc_id", "licence", "first_word", "n_words", "dice"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(search, "doc_id long, licence string, first_word long, n_words long, dice double")
