"""Language identification with hyperdimensional profiles of letter n-grams.

Each letter has a random vector of +1 and -1. An n-gram's vector binds (multiplies) its letters'
vectors, each rotated by the letter's place, so "the" and "het" differ. A text's vector is the sum
(bundle) of its n-grams' vectors, a language's prototype the sum of its texts' directions, and a
text gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.words import slices

UNDETERMINED = "und"
CLASSES = 128
ROWS = 256


@lru_cache
def _letter_classes() -> np.ndarray:
    """Class of every code point: 0 for what is no letter, 1 to 26 for a to z, and the rest for all other letters in turn."""
    code = np.arange(0x110000)
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    other = 27 + code % (CLASSES - 27)
    return np.where(letter, np.where((code >= 97) & (code <= 122), code - 96, other), 0).astype(np.uint8)


@lru_cache
def _letter_vectors(dimensions: int, size: int, seed: int) -> list[np.ndarray]:
    """For each place in an n-gram, the letters' random vectors rotated by that place."""
    base = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (CLASSES, dimensions))
    return [np.roll(base, size - 1 - k, axis=1) for k in range(size)]


@dataclass(frozen=True)
class Profile:
    """How texts become vectors. ``size`` letters make an n-gram; word ends count as a letter at its rim."""

    dimensions: int = 1024
    size: int = 3
    seed: int = 7

    def vectors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """One bundled vector for each text, and whether the text has a letter at all."""
        folded = [f"\n{(t or '').lower()}\n" for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in folded])
        codes = np.frombuffer("".join(folded).encode("utf-32-le", "replace"), np.uint32)
        kind = _letter_classes()[codes]
        lettered = np.bincount(owner[kind > 0], minlength=len(texts)) > 0
        keep = np.ones(len(kind), bool)
        keep[1:] = (kind[1:] > 0) | (kind[:-1] > 0)
        kind, owner = kind[keep].astype(np.int64), owner[keep]
        n = max(0, len(kind) - self.size + 1)
        grams, whole = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(self.size):
            letter = kind[k : k + n]
            grams = grams * CLASSES + letter
            if 0 < k < self.size - 1:
                whole &= letter > 0
        grams, owner = grams[whole], owner[self.size // 2 : self.size // 2 + n][whole]
        found, at = _distinct(grams, CLASSES**self.size)
        counts = np.bincount(owner * len(found) + at, minlength=len(texts) * len(found)).reshape(len(texts), -1)
        code = np.ones((len(found), self.dimensions), np.int8)
        for k, letters in enumerate(_letter_vectors(self.dimensions, self.size, self.seed)):
            code *= letters[found // CLASSES ** (self.size - 1 - k) % CLASSES]
        return counts.astype(np.float32) @ code.astype(np.float32), lettered


def _distinct(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and each value's place among them; by table if the bound allows."""
    if bound > 1 << 24:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(bound, bool)
    seen[values] = True
    found = np.flatnonzero(seen)
    place = np.empty(bound, np.int32)
    place[found] = np.arange(len(found))
    return found, place[values]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """A prototype direction for each learned language."""

    languages: list[str]
    prototypes: np.ndarray
    profile: Profile


def learn_languages(texts: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 20_000, profile: Profile = Profile()) -> LanguageModel:
    """Learn one prototype per value of ``lang``.

    At most about ``per_language`` texts of a language are used, drawn by a hash of the text; all are
    used where there are fewer. Rows without language or text are left out. What reaches this process
    is one vector for each language.
    """
    rows = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    share = rows.groupBy("lang").count().select("lang", (F.lit(float(per_language)) / F.col("count")).alias("share"))
    # One row for each language, like the model itself.
    rows = rows.join(F.broadcast(share), "lang").where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)) < F.col("share"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", rows=ROWS):
                vectors, lettered = profile.vectors(part.column("text").to_pylist())
                of = np.array(part.column("lang").to_pylist(), object)
                for name in set(of[lettered]):
                    sums[name] = sums.get(name, 0) + _unit(vectors[lettered & (of == name)]).sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])

    sums = (
        rows.select("text", "lang").mapInArrow(bundle, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value")).collect()
    )
    languages = sorted({r.lang for r in sums})
    prototypes = np.zeros((len(languages), profile.dimensions))
    for r in sums:
        prototypes[languages.index(r.lang), r.at] = r.value
    return LanguageModel(languages, _unit(prototypes).astype(np.float32), profile)


def identify_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict every text's language: ``key``, ``lang_pred`` and ``score``, the winning cosine (0 if negative).

    A text that is null or has no letter gets ``und`` and 0, and so does every text if nothing was
    learned. Ties go to the language first in order. Repeated rows each give a row.
    """
    kind = documents.schema[key].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", rows=ROWS):
                vectors, lettered = model.profile.vectors(part.column("text").to_pylist())
                if model.languages:
                    cosines = _unit(vectors) @ model.prototypes.T
                    best = cosines.argmax(1)
                    names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
                    scores = np.where(lettered, np.clip(cosines.max(1), 0, 1), 0)
                else:
                    names, scores = np.full(len(vectors), UNDETERMINED, object), np.zeros(len(vectors))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [key, "lang_pred", "score"])

    return documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")
