"""Toxic passages as maximum-scoring segments of token log-odds.

A token's score is its log-odds between toxic and other texts under a Dirichlet prior that follows the
corpus, where the evidence is significant, and slightly negative elsewhere. Words also count by their
first letters, so that inflected and compound forms of a word share its evidence. A passage is toxic if its
scores add up to more than chance gives: the largest sum that arises by chance in n tokens follows an
extreme-value distribution, whose parameters come from the token frequencies of texts that are not
toxic. One linear scan finds every such passage. What the passages of a text say together is turned
into a probability with the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.bits import id_table, rows_near
from socialmart.llm.store import written
from socialmart.llm.words import Words, byte_hashes, mix, slices, word_tokens

#: Tokens are told apart by this many hash values, so a model has the same size for any vocabulary.
TOKENS = 1 << 20
BEGINNINGS = (4, 5, 6)
SCALE = 1000
LEVELS = 64


@dataclass(frozen=True)
class ToxicRule:
    """``prior`` is the weight of the corpus in tokens; a token counts from ``significance`` standard deviations on;
    others score ``drift``. Passages are reported if chance gives as much in fewer than ``chance`` of texts."""

    prior: float = 1000.0
    significance: float = 5.0
    drift: float = -0.05
    chance: float = 0.01


@dataclass(frozen=True)
class ToxicModel:
    """``scores`` of all token classes in thousandths, the extreme-value parameters, and the probability at each level of evidence."""

    scores: np.ndarray
    decay: float
    rate: float
    levels: np.ndarray
    rule: ToxicRule


def _classes(words: Words) -> np.ndarray:
    """The token classes of each word: of the whole word, and of its beginnings (the word's own if it is shorter)."""
    parts = [words.hashes] + [byte_hashes(words.data, words.starts, np.minimum(words.starts + k, words.ends)) for k in BEGINNINGS]
    return (np.column_stack(parts) % np.uint64(TOKENS)).astype(np.int64)


def _token_scores(toxic: np.ndarray, other: np.ndarray, rule: ToxicRule) -> np.ndarray:
    """Log-odds of each token class, where its counts differ significantly from the common share."""
    both = toxic + other
    prior = rule.prior * both / max(both.sum(), 1) + 1e-9
    a, b = toxic + prior, other + prior
    odds = np.log(a / (toxic.sum() + rule.prior)) - np.log(b / (other.sum() + rule.prior))
    share = (toxic.sum() + 1) / (both.sum() + 2)
    gain = toxic * np.log(np.maximum(toxic, 1) / np.maximum(both * share, 1e-9)) + other * np.log(np.maximum(other, 1) / np.maximum(both * (1 - share), 1e-9))
    return np.where(np.sqrt(2 * np.maximum(gain, 0)) >= rule.significance, odds, 0.0)


def _word_scores(words: Words, tokens: np.ndarray, drift: float) -> np.ndarray:
    """Each word's score in thousandths: that of its class that says most, or the drift."""
    options = tokens[_classes(words)]
    best = np.abs(options).argmax(1) if len(options) else np.zeros(0, int)
    score = options[np.arange(len(options)), best]
    return np.where(score == 0, int(drift * SCALE), score)


def _decay(scores: np.ndarray, frequency: np.ndarray) -> float:
    """The positive root of E[exp(x * score)] = 1: how fast large sums get rare by chance."""
    if not frequency.sum() or scores.max() <= 0:
        return 1.0
    share, low, high = frequency / frequency.sum(), 0.0, 1.0
    while high < 64 and share @ np.exp(np.minimum(high * scores, 500)) < 1:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(np.minimum(middle * scores, 500)) < 1 else (low, middle)
    return max(high, 1e-3)


def segments(scores: np.ndarray, bounds: np.ndarray, least: float) -> np.ndarray:
    """All maximal segments that sum to ``least`` or more: text, first token, last token and sum of each.

    Such a segment cannot be made better by longer or shorter ends, and no two overlap. One pass over the tokens with
    positive scores finds them: each starts a segment of its own, which takes in the one before it, and all between, as
    long as that one started lower and ended lower. Segments link to the last one that started lower, so that
    the search for it skips the others.
    """
    total = np.cumsum(scores)
    places = np.flatnonzero(scores > 0)
    texts = np.searchsorted(bounds, places, "right") - 1
    found: list[tuple[int, int, int, int]] = []
    held: list[tuple[int, int, int, int]] = []
    lower: list[int] = []
    last = -1
    for text, place, high, own in zip(texts.tolist(), places.tolist(), total[places].tolist(), scores[places].tolist()):
        if text != last:
            found += [(last, a, b, top - low) for low, top, a, b in held if top - low >= least]
            held, lower, last = [], [], text
        low, first = high - own, place
        while True:
            at = len(held) - 1
            while at >= 0 and held[at][0] >= low:
                at = lower[at]
            if at < 0 or held[at][1] >= high:
                break
            low, first = held[at][0], held[at][2]
            del held[at:], lower[at:]
        held.append((low, high, first, place))
        lower.append(at)
    found += [(last, a, b, top - low) for low, top, a, b in held if top - low >= least]
    return np.array(found, np.int64).reshape(-1, 4)


def _evidence(words: Words, model: ToxicModel) -> tuple[np.ndarray, np.ndarray]:
    """Each text's evidence: minus the log chance of its passages, summed; and the passages."""
    scores = _word_scores(words, model.scores, model.rule.drift)
    # The sum that chance reaches in ``chance`` of texts this long; shorter texts need less.
    least = max(1, int(SCALE * np.log(max(model.rate, 1e-9) / model.rule.chance) / model.decay))
    found = segments(scores, words.bounds, least)
    size = words.counts[found[:, 0]]
    log_chance = np.log(np.maximum(model.rate * size, 1e-300)) - model.decay * found[:, 3] / SCALE
    strong = -log_chance >= -np.log(model.rule.chance)
    found, log_chance = found[strong], log_chance[strong]
    return np.bincount(found[:, 0], -log_chance, len(words.counts)), np.column_stack([found, (-SCALE * log_chance).astype(np.int64)])


def _level(evidence: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(4 * np.log1p(evidence)), LEVELS - 1).astype(np.int64)


def _one_of_copies(texts: DataFrame, known: DataFrame, prints: int = 10) -> DataFrame:
    """The labels in ``known`` without those of near copies of other texts, whose words would pass for independent evidence.

    A text goes only if more than half of its ``prints`` least shingle hashes are those of one labelled text with a smaller
    id, so if about half of all its shingles are. Copies are told by these hashes alone; no text is shuffled.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_tokens(part.column("text"))
                first, owner = words.windows(3)
                hashes, own = words.window_hashes(first, 3), np.flatnonzero(np.bincount(owner, minlength=part.num_rows))
                at = np.searchsorted(owner, own)
                least = [np.minimum.reduceat(mix(hashes + np.uint64(k)), at) for k in range(prints)] if len(own) else []
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * prints), pa.array(np.array(least, np.uint64).T.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(own)), lists], ["doc_id", "prints"])

    ids = known.select("doc_id").distinct()
    signed = rows_near(texts, "doc_id", id_table(ids)).mapInArrow(sign, "doc_id long, prints array<long>").join(ids, "doc_id", "left_semi")
    signed = written(signed, "labelled-prints").select("doc_id", F.explode("prints").alias("print"))
    first = signed.groupBy("print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    shared = signed.join(first, "print").where("doc_id > first").groupBy("doc_id", "first").count()
    copies = shared.where(F.col("count") > prints / 2).select("doc_id").distinct()
    return written(known.join(copies, "doc_id", "left_anti"), "distinct-labels")


def _with_weights(texts: DataFrame, labels: DataFrame, table: np.ndarray) -> DataFrame:
    """Texts with weights ``other`` and ``toxic``: summed over these rows, anything counts as often as the texts with that label have it.

    Every text whose id is in the ``table`` of labelled ids counts as one of the commoner label where it lies. Those for
    which that is wrong, of the rarer label or without any, come a second time with weights that set it
    right. Only these texts are shuffled.
    """
    is_toxic = (F.col("toxic") > 0).cast("long")
    usual = int((labels.agg(F.avg(is_toxic)).first()[0] or 0) > 0.5)
    counted = {"other": F.lit(1 - usual).cast("long"), "toxic": F.lit(usual).cast("long")}
    true = labels.groupBy("doc_id").agg(F.sum(1 - is_toxic).alias("other"), F.sum(is_toxic).alias("toxic"))
    ids = rows_near(texts.select("doc_id"), "doc_id", table).distinct()
    wrong = ids.join(true, "doc_id", "left").select("doc_id", *((F.coalesce(n, F.lit(0)) - c).alias(n) for n, c in counted.items()))
    wrong = written(wrong.where("other != 0 or toxic != 0"), "label-corrections")
    again = rows_near(texts, "doc_id", id_table(wrong.select("doc_id"))).join(wrong, "doc_id")
    return rows_near(texts, "doc_id", table).withColumns(counted).unionByName(again)


def _fitted(other: np.ndarray, toxic: np.ndarray, rule: ToxicRule) -> ToxicModel:
    """Token scores and extreme-value parameters from the numbers of texts that hold each token class."""
    scores = _token_scores(toxic, other, rule)
    # Expected exceedances for one token: the chance of a positive start bounds the rate.
    chance = other + rule.prior * (toxic + other) / max((toxic + other).sum(), 1)
    rate = float(chance[scores > 0].sum() + 1) / (chance.sum() + 1)
    drifting = np.where(scores == 0, rule.drift, scores)
    return ToxicModel((scores * SCALE).astype(np.int64), _decay(drifting, chance), rate, np.zeros(LEVELS), rule)


def learn_toxicity(documents: DataFrame, labels: DataFrame, rule: ToxicRule = ToxicRule()) -> ToxicModel:
    """Learn from the documents that have a non-null ``toxic`` label in ``labels``, near copies of each other left out.

    All of them teach the token scores. The probabilities come from a fifth, chosen by id, under scores that the others
    taught. A document with both labels counts as one of each. Only sums by token class and by level of evidence reach this process. Without labels
    every text gets one probability.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null and doc_id is not null")
    chosen = _one_of_copies(texts, known)
    table = id_table(chosen.select("doc_id"))
    texts = texts.withColumn("weighed", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).cast("int"))
    names = ["other", "toxic", "other_weighed", "toxic_weighed"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, TOKENS))
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_tokens(part.column("text"))
                text, token = np.divmod(np.unique(words.owner()[:, None] * TOKENS + _classes(words)), TOKENS)
                weighed = part.column("weighed").to_numpy()
                for k, name in enumerate(names):
                    weight = part.column(name.removesuffix("_weighed")).to_numpy() * (weighed == k // 2)
                    if weight.any():
                        total[k] += np.bincount(token, weight[text], TOKENS)
        at = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(t[at].astype(np.int64)) for t in total)], ["token", *names])

    counts = _with_weights(texts, chosen, table).mapInArrow(count, "token long, " + ", ".join(f"{n} long" for n in names))
    sums = counts.groupBy("token").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    total = np.zeros((4, TOKENS))
    total[:, sums["token"].to_numpy()] = [sums[n].to_numpy() for n in names]
    model = _fitted(total[0], total[1], rule)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                evidence, _ = _evidence(word_tokens(part.column("text")), model)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_level(evidence))], ["doc_id", "level"])

    seen = np.zeros((LEVELS, 2))
    levels = rows_near(texts.where("weighed = 1"), "doc_id", table).mapInArrow(weigh, "doc_id long, level long").join(chosen, "doc_id")
    for r in levels.groupBy("level").agg(F.count("*").alias("n"), F.sum(F.expr("int(toxic > 0)")).alias("toxic")).collect():
        seen[r.level] = r.n, r.toxic
    return replace(_fitted(total[0] + total[2], total[1] + total[3], rule), levels=_rising(seen))


def _rising(seen: np.ndarray) -> np.ndarray:
    """The share of toxic texts at each level, made to rise with it by pooling neighbours that fall."""
    base = (seen[:, 1].sum() + 1) / (seen[:, 0].sum() + 2)
    pools: list[list[float]] = []
    for n, toxic in seen:
        pools.append([n + 1e-3, toxic + 1e-3 * (pools[-1][1] / pools[-1][0] if pools else base), 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][0] > pools[-1][1] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return np.clip(np.concatenate([np.full(int(k), t / n) for n, t, k in pools]), 0, 1)


def score_toxicity(documents: DataFrame, model: ToxicModel) -> DataFrame:
    """``doc_id``, ``score`` (the probability of a toxic label) and ``passages`` of every document.

    A passage has its first and last word and its ``strength``, minus the log of its chance. A null or
    empty text has no passages and the score of such texts. Rows that repeat a ``doc_id`` are scored
    each; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_tokens(part.column("text"))
                evidence, found = _evidence(words, model)
                found = found[np.lexsort((found[:, 1], found[:, 0]))]
                ends = np.searchsorted(found[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
                base = words.bounds[found[:, 0]]
                passage = pa.StructArray.from_arrays([pa.array(found[:, 1] - base), pa.array(found[:, 2] - base), pa.array(found[:, 4] / SCALE)], ["first_word", "last_word", "strength"])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.levels[_level(evidence)]), pa.ListArray.from_arrays(pa.array(ends), passage)], ["doc_id", "score", "passages"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double, passages array<struct<first_word: long, last_word: long, strength: double>>")
