"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

A byte-level BPE tokenizer first splits a text by its pattern and then merges inside each part. Where
the pattern always splits, the text can be cut beforehand without changing an id. Natural text
repeats such pieces all the time, so a worker keeps the ids of the pieces it has met.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np

from cohortlens.llm.hashindex import HashIndex
from cohortlens.llm.textscan import Texts, hash_ranges

#: Pieces that a worker remembers; beyond it the memory starts afresh, which costs time only.
MOST_PIECES = 2_000_000

UNSURE, LETTER, DIGIT, MARK, APOSTROPHE, SPACE, BREAK = range(7)
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[33:127] = MARK
_CLASS[48:58] = DIGIT
_CLASS[65:91] = _CLASS[97:123] = LETTER
_CLASS[39], _CLASS[32], _CLASS[9:14] = APOSTROPHE, SPACE, BREAK


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's description, to be sent along with tasks.

    Without a path it is `byte_bpe_50k.json` in the folder that the variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def vocabulary_size(description: str) -> int:
    """The number of ids, read from the description without loading the tokenizer."""
    layout = json.loads(description)
    ids = [*dict(layout["model"]["vocab"]).values()] if isinstance(layout["model"]["vocab"], dict) else range(len(layout["model"]["vocab"]))
    return 1 + max(*ids, *(x["id"] for x in layout.get("added_tokens") or []), 0)


def piece_starts(texts: Texts) -> np.ndarray:
    """Byte positions at which the tokenizer's pattern splits for sure.

    Splits fall before white space that follows a visible character, before a space that precedes a
    visible character, after a single line break, and where letters, digits and marks meet. After an
    apostrophe there is none, since `'s` and the like stay whole. Characters outside ASCII count as
    letters if they are Latin-1 letters, else nothing is assumed about them.
    """
    data, size = texts.data, len(texts.data)
    kind = _CLASS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3) if size else np.zeros(0, np.int64)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = LETTER
    first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    last = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
    before, after = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    before[first] = after[last] = UNSURE
    twice = np.zeros(size, np.uint8)
    twice[1:] = before[:-1]
    twice[first] = UNSURE
    visible = np.array([False, True, True, True, True, False, False])
    follows, shown = visible[before], visible[kind]
    cut = (kind >= SPACE) & follows
    cut |= (kind == SPACE) & visible[after]
    cut |= (before == BREAK) & shown & visible[twice]
    cut |= follows & shown & (before != kind) & (before != APOSTROPHE) & ~((before == MARK) & (kind == APOSTROPHE))
    cut[first] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes batches of texts; strings of special tokens in a text are ordinary text."""

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.encode_special_tokens = True
        layout = json.loads(description)
        steps = layout.get("pre_tokenizer") or {}
        self._by_piece = layout.get("normalizer") is None and steps.get("type") == "ByteLevel" and steps.get("use_regex", True) and not steps.get("add_prefix_space")
        self.id_type = np.dtype("<u2" if vocabulary_size(description) <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self._known = HashIndex(bits=16)
        self._first, self._counts = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32)
        self._ids, self._used = np.zeros(1 << 18, self.id_type), 0

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        flat = np.array(list(chain.from_iterable(found)), dtype=self.id_type)
        return flat, counts

    def _learn(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        ids, counts = self._encode([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        had = len(self._known)
        self._known.add(hashes)
        while len(self._first) < len(self._known):
            self._first, self._counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self._first, self._counts))
        while len(self._ids) < self._used + len(ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._counts[had : len(self._known)] = counts
        self._first[had : len(self._known)] = self._used + np.cumsum(counts) - counts
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and where each text's ids begin and end."""
        if self._by_piece and len(texts.data):
            starts = piece_starts(texts)
            ends = np.append(starts[1:], len(texts.data))
            hashes = hash_ranges(texts.data, starts, ends)
            if len(self._known) > MOST_PIECES:
                self._forget()
            rows = self._known.find(hashes)
            missing = np.flatnonzero(rows < 0)
            if len(missing):
                new, at = np.unique(hashes[missing], return_index=True)
                at = missing[at]
                self._learn(texts.data.tobytes(), starts[at], ends[at], new)
                rows[missing] = self._known.find(hashes[missing])
            counts, begins = self._counts[rows].astype(np.int64), self._first[rows]
            source = self._ids
            of_text = np.searchsorted(starts, texts.offsets)
        else:
            raw = texts.data.tobytes()
            source, counts = self._encode([raw[a:b].decode() for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)])
            counts = counts.astype(np.int64)
            begins, of_text = np.cumsum(counts) - counts, np.arange(len(texts) + 1)
        total = np.concatenate([[0], np.cumsum(counts)])
        plain = source[np.repeat(begins - total[:-1], counts) + np.arange(total[-1])]
        bounds = total[of_text] + np.arange(len(texts) + 1)
        out = np.full(bounds[-1], end_id, dtype=self.id_type)
        inner = np.ones(len(out), dtype=bool)
        inner[bounds[1:] - 1] = False
        out[inner] = plain
        return out, bounds


@lru_cache(maxsize=2)
def encoder(description: str) -> TextEncoder:
    """This worker's encoder, kept between tasks."""
    return TextEncoder(description)
