"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from socialmart.llm.words import SEPARATORS, byte_hashes, ranges, text_bytes

SLOTS, MOST_IDS = 1 << 20, 1 << 22
#: Where byte-level BPE cuts a text before merging.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First bytes of white space beyond ASCII in UTF-8.
_WIDE_SPACE = bytes([0xC2, 0xE1, 0xE2, 0xE3])
_SPACE = np.zeros(256, bool)
_SPACE[list(SEPARATORS)] = True
_SOLID = np.ones(256, bool)
_SOLID[list(SEPARATORS + _WIDE_SPACE)] = False


def _bytes_of_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


def _vocabulary(path: str) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """The vocabulary of a tokenizers file whose ids follow the order of its merges, and its added tokens."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    if model["pre_tokenizer"]["type"] != "ByteLevel" or model["pre_tokenizer"]["add_prefix_space"] or model["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in model["added_tokens"]):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    letters, added = _bytes_of_letters(), {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
    return ranks, {token.encode(): i for token, i in added.items()}


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer file. Added tokens, such as the end of a text, keep their own id.

    Such a tokenizer cuts a text before the last white-space character ahead of a word, and after it
    unless it is a space, and merges bytes within the parts only. So the parts can be encoded one by
    one, and the ids of recent ones remembered, which gives the ids of the whole text. A part is
    remembered by its 64-bit hash, in a table of fixed size.
    """

    def __init__(self, path: str) -> None:
        ranks, self.added = _vocabulary(path)
        self.bpe = tiktoken.Encoding("words", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.any_added = re.compile(b"|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True))) if self.added else None
        (self.line_end,) = self.bpe.encode_ordinary("\n")
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(SLOTS, np.uint64)
        self.starts, self.lengths = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        self.ids, self.used = np.zeros(SLOTS, np.uint32), 0

    def _find_added(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where added tokens start and end, each within one text."""
        found, at, text = [], 0, data.tobytes() if self.any_added else b""
        while self.any_added and (match := self.any_added.search(text, at)):
            stop = int(bounds[np.searchsorted(bounds, match.start(), "right")])
            if match.end() > stop:  # it runs into the next text: look again in what this text has left
                match = self.any_added.search(text, match.start(), stop)
            if match:
                found.append(match.span())
            at = match.end() if match else stop
        return tuple(np.array(found, np.int64).reshape(-1, 2).T)

    def _encode_part(self, part: bytes) -> list[int]:
        return [self.added[part]] if part in self.added else self.bpe.encode_ordinary(part.decode("utf-8", "replace"))

    def _encode_parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some parts in a row, and the number of each. Words go in together, a line each."""
        blank = np.concatenate([[0], np.cumsum(~_SOLID[data])])
        word = (blank[ends] == blank[starts + 1]) & ((data[starts] == 32) & (ends - starts > 1) | _SOLID[data[starts]])
        if self.added:
            names = [np.frombuffer(t, np.uint8) for t in self.added]
            word &= ~np.isin(byte_hashes(data, starts, ends), [byte_hashes(t, np.array([0]), np.array([len(t)]))[0] for t in names])
        lengths = np.zeros(len(starts), np.int64)
        low, size = starts[word], (ends - starts)[word]
        stops = np.cumsum(size + 1)
        lines = np.full(stops[-1] if len(stops) else 0, 10, np.uint8)
        inside = np.ones(len(lines), bool)
        inside[stops - 1] = False
        lines[inside] = data[ranges(low, size)]
        coded = np.array(self.bpe.encode_ordinary(lines.tobytes().decode("utf-8", "replace")), np.uint32)
        cut = np.flatnonzero(coded == self.line_end)
        lengths[word] = np.diff(cut, prepend=-1) - 1
        others = [self._encode_part(data[i:j].tobytes()) for i, j in zip(starts[~word], ends[~word])]
        lengths[~word] = [len(o) for o in others]
        ids = np.zeros(lengths.sum(), np.uint32)
        of_word = np.repeat(word, lengths)
        ids[of_word], ids[~of_word] = coded[coded != self.line_end], [i for o in others for i in o]
        return ids, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts and the last ends. Null counts as empty."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        before = np.flatnonzero(_SPACE[data[:-1]] & _SOLID[data[1:]])
        added, after = self._find_added(data, bounds)
        # White space ahead of an added token belongs to the text before it.
        before = before[~np.isin(before + 1, added)]
        cuts = np.zeros(len(data) + 1, bool)
        cuts[before] = True
        cuts[before[data[before] != 32] + 1] = True
        cuts[ranges(added, after - added)] = False
        cuts[added] = cuts[after] = cuts[bounds] = True
        at = np.flatnonzero(cuts)
        hashes = byte_hashes(data, at[:-1], at[1:]) | np.uint64(1)
        slots = (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
        new = np.flatnonzero(self.known[slots] != hashes)
        if self.used > MOST_IDS:
            self._forget()
            new = np.arange(len(hashes))
        _, one = np.unique(hashes[new], return_index=True)
        one = new[one]
        ids, lengths = self._encode_parts(data, at[one], at[one + 1])
        # Parts that meet in a slot: the last one stays, the others are taken from this call's ids.
        base = self.used
        if base + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:base], np.zeros(max(len(ids), SLOTS), np.uint32)])
        self.ids[base : base + len(ids)] = ids
        self.used += len(ids)
        begins = base + np.cumsum(lengths) - lengths
        starts, sizes = self.starts[slots], self.lengths[slots]
        which = np.searchsorted(hashes[one], hashes[new])
        starts[new], sizes[new] = begins[which], lengths[which]
        self.known[slots[one]], self.starts[slots[one]], self.lengths[slots[one]] = hashes[one], begins, lengths
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(starts, sizes)], ends[np.searchsorted(at, bounds)]


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)
