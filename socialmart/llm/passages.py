"""Removal of passages that occur earlier in the corpus, located with Aho-Corasick automata.

Every window of ``window`` words is represented by one phrase inside it, the one with the least hash,
so equal windows have equal phrases. Phrases chosen in two places or more may belong to repeated
passages. Documents are dealt into buckets of bounded size, and each bucket is sent the recurring
phrases that it shares with others: they are compiled into an automaton over words, and the bucket's
documents are streamed through it to locate every occurrence. The windows around occurrences are then
compared in full across the corpus; all but the first of equal windows are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmart.llm.words import Words, split_words

BUCKET_BYTES = 3 << 18
FIRST_CODE = 0x10000
#: Stands for a null id, which comes before all others.
NO_ID = -(1 << 63)


@dataclass(frozen=True)
class RepeatRule:
    """``window`` words that also start earlier are removed; ``phrase`` words of them are looked up."""

    window: int = 20
    phrase: int = 10

    @property
    def bits(self) -> int:
        """The bits of a word's code, so that a phrase fits into one integer."""
        return max(60 // self.phrase, 1)


def _chosen(words: Words, rule: RepeatRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window, first word of the phrase that stands for it, and every phrase's hash."""
    first, _ = words.windows(rule.window)
    phrases = words.window_hashes(np.arange(max(0, len(words.hashes) - rule.phrase + 1)), rule.phrase)
    least, at = phrases[first], first.copy()
    for k in range(1, rule.window - rule.phrase + 1):
        other = phrases[first + k]
        less = other < least
        least[less] = other[less]
        at[less] = first[less] + k
    return first, at, phrases


def _codes(words: Words, rule: RepeatRule) -> np.ndarray:
    """Each word's code. Different phrases of equal codes only add windows to compare."""
    return (words.hashes >> np.uint64(64 - rule.bits)).astype(np.int64)


def _spelled(codes: np.ndarray, starts: np.ndarray, rule: RepeatRule) -> np.ndarray:
    """The phrases at ``starts``, each as one integer of all its words' codes."""
    out = np.zeros(len(starts), np.int64)
    for k in range(rule.phrase):
        out = out << rule.bits | codes[starts + k]
    return out


def _located(codes: np.ndarray, phrases: np.ndarray, rule: RepeatRule) -> np.ndarray:
    """Where the spelled ``phrases`` occur among the words, found with an automaton over word codes."""
    found = np.zeros(len(codes), bool)
    if not len(phrases):
        return found
    letters = np.empty((len(phrases), rule.phrase), "<u4")
    for k in range(rule.phrase):
        letters[:, k] = FIRST_CODE + (phrases >> rule.bits * (rule.phrase - 1 - k) & (1 << rule.bits) - 1)
    text = letters.tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in range(0, len(text), rule.phrase):
        automaton.add_word(text[start : start + rule.phrase])
    automaton.make_automaton()
    stream = (FIRST_CODE + codes).astype("<u4").tobytes().decode("utf-32-le")
    ends = np.fromiter((end for end, _ in automaton.iter(stream)), np.int64)
    found[ends - rule.phrase + 1] = True
    return found


def _candidates(documents: pa.Table, recurring: np.ndarray, rule: RepeatRule) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bucket's words; first word and two hashes of each window around a recurring phrase; which are the bucket's first of their content.

    Documents must come in order of their id.
    """
    words = split_words(documents.column("text"))
    first, at, _ = _chosen(words, rule)
    first = first[_located(_codes(words, rule), recurring, rule)[at]]
    a, b = (words.window_hashes(first, rule.window, lane) for lane in (0, 1))
    order = np.argsort(a, kind="stable")
    new = np.ones(len(a), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    leads = np.zeros(len(a), bool)
    leads[order[new]] = True
    return words, first, a, b, leads


def _owner(words: Words, first: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, first, "right") - 1


def remove_repeats(documents: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove every word covered by a window whose words also start earlier.

    Earlier is a smaller ``doc_id``, or the same document and an earlier word. Returns ``doc_id``,
    ``n_words`` and ``n_removed`` of each document and its remaining ``text``, in its own spacing.
    A null text counts as empty, and a null id comes before all others. Rows that repeat a ``doc_id`` stand in one place, in any order. Other
    columns are ignored; an empty table gives an empty one.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(size // BUCKET_BYTES, texts.sparkSession.sparkContext.defaultParallelism)

    def bucket(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(buckets)).alias("bucket")

    texts = texts.select("doc_id", "text", bucket("doc_id"))

    def phrases(group: pa.Table) -> pa.Table:
        words = split_words(group.column("text"))
        _, at, hashes = _chosen(words, rule)
        places = np.unique(at)
        _, one, times = np.unique(hashes[places], return_index=True, return_counts=True)
        spelled = _spelled(_codes(words, rule), places[one], rule)
        return pa.table({"bucket": pa.array(np.full(len(one), group["bucket"][0].as_py())), "phrase": spelled, "times": pa.array(np.minimum(times, 2), pa.int32())})

    chosen = texts.groupBy("bucket").applyInArrow(phrases, "bucket long, phrase long, times int")
    # A phrase has one row for each bucket at most, however many documents hold it.
    often = F.sum("times").over(Window.partitionBy("phrase")) > 1
    recurring = chosen.withColumn("often", often).where("often").select("bucket", F.col("phrase").alias("signal"), F.lit(False).alias("first"))

    def windows(group: pa.Table, signals: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        words, first, a, b, leads = _candidates(group, signals["signal"].to_numpy(), rule)
        ids = group["doc_id"].to_numpy()[_owner(words, first[leads])] if group.num_rows else np.zeros(0, np.int64)
        return pa.table({"a": a[leads].view(np.int64), "b": b[leads].view(np.int64), "doc_id": ids})

    seen = texts.groupBy("bucket").cogroup(recurring.groupBy("bucket")).applyInArrow(windows, "a long, b long, doc_id long")
    firsts = seen.groupBy("a", "b").agg(F.min("doc_id").alias("doc_id")).select(bucket("doc_id"), F.col("a").alias("signal"), F.lit(True).alias("first"))

    def cut(group: pa.Table, signals: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        sent, is_first = signals["signal"].to_numpy(), signals["first"].to_numpy()
        words, first, a, _, leads = _candidates(group, sent[~is_first], rule)
        repeated = first[~(leads & np.isin(a, sent[is_first].view(np.uint64)))]
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, repeated, 1)
        np.add.at(edge, repeated + rule.window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        return _without(group, words, gone)

    schema = "doc_id long, n_words long, n_removed long, text string"
    return texts.groupBy("bucket").cogroup(recurring.unionByName(firsts).groupBy("bucket")).applyInArrow(cut, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _without(group: pa.Table, words: Words, gone: np.ndarray) -> pa.Table:
    """The texts without the words marked ``gone`` and the white space after each."""
    rows = group.num_rows
    removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
    texts = group.column("text").combine_chunks().fill_null("")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    owner = words.owner()
    stops = np.append(words.starts[1:], len(words.data))
    last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
    stops = np.where(last, ends[owner], stops[: len(owner)]) if len(owner) else stops[:0]
    edge = np.zeros(len(words.data) + 1, np.int32)
    edge[words.starts[gone]] += 1
    np.subtract.at(edge, stops[gone], 1)
    keep = np.cumsum(edge[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])].astype(np.int32)
    data = words.data[keep]
    text = pa.Array.from_buffers(pa.string(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.table({"doc_id": group["doc_id"], "n_words": words.counts, "n_removed": np.diff(removed), "text": text})
