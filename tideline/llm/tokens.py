"""Token ids of whole texts with a tokenizer file, fast enough for a corpus.

A text's ids are those of its space-delimited units put together, because
neither byte-level nor word-level BPE merges across the start of a unit. Each
Python worker therefore keeps the ids of units it has met and runs the
tokenizer only on new ones. A new unit of plain letters is one word for the
tokenizer's model, so it skips the steps before the model.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tideline.llm.buffers import ranges

#: Bytes that a worker's memory of units may take; beyond that it keeps the most used ones, up to half of that.
MEMORY_BYTES = 48 << 20
#: What a unit takes beside its characters.
UNIT_BYTES = 200
#: Characters taken apart at a time. One longer text is handled whole.
BLOCK_CHARACTERS = 1 << 20

# White space goes with what follows it if it is one space, as the tokenizers themselves split it.
# Latin letters up to white space or a common mark are units of their own, so marks don't multiply them.
_UNITS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\s.,;:!?|$%&#*]|$)| ?\S+|\s+(?!\S)|\s+")
_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Characters that Python counts as white space and the tokenizers don't.
_UNLIKE = "[\x1c-\x1f]"


def _byte_characters() -> dict[int, str]:
    """How byte-level BPE writes the UTF-8 bytes of a character, for " " and Latin letters.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    names = {b: chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)}
    return {c: "".join(names[b] for b in chr(c).encode()) for c in (32, *range(65, 256))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Numbers(dict):
    """Numbers from 0 for keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class Encoder:
    """Encodes texts with one tokenizer; special tokens are recognised in a text but never added."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([_UNLIKE, *special]))  # texts with any of these are encoded whole
        # How the tokenizer hands plain words to its model: as they are, or in lower case without the space.
        table, sample = _byte_characters(), [" Word", "Été", " straße", "ÀÞa"]
        ways = [lambda u: u.translate(table), lambda u: u.strip().lower().translate(table)]
        same = lambda way: all([t.id for t in self.tokenizer.model.tokenize(way(u))] == self.tokenizer.encode(u, add_special_tokens=False).ids for u in sample)
        self.way = next(filter(same, ways), None)
        # Units by their number, and for each number its ids' place, how often it was used, and the bytes it takes.
        self.known = Numbers()
        self.ids = np.empty(0, np.uint32)
        self.sizes = self.uses = self.bytes = np.empty(0, np.int64)

    def trim(self) -> None:
        """Forget the least used units if all together take too much memory."""
        if self.bytes.sum() > MEMORY_BYTES:
            most_used = np.argsort(-self.uses, kind="stable")
            kept = np.sort(most_used[np.cumsum(self.bytes[most_used]) <= MEMORY_BYTES // 2])
            begins = np.cumsum(self.sizes) - self.sizes
            names = list(self.known)
            self.known = Numbers((names[k], i) for i, k in enumerate(kept.tolist()))
            self.ids = self.ids[ranges(begins[kept], self.sizes[kept])]
            self.sizes, self.uses, self.bytes = self.sizes[kept], self.uses[kept] // 2, self.bytes[kept]

    def learn(self, units: list[str]) -> None:
        """Add the ids of the units that were numbered last."""
        tokenize = self.tokenizer.model.tokenize
        coded = [[t.id for t in tokenize(self.way(u))] if self.way and _LETTERS.fullmatch(u) else None for u in units]
        others = [i for i, ids in enumerate(coded) if ids is None]
        for i, found in zip(others, self.tokenizer.encode_batch_fast([units[i] for i in others], add_special_tokens=False)):
            coded[i] = found.ids
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.uint32))
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, coded), np.int64, len(coded))])
        self.uses = np.append(self.uses, np.zeros(len(units), np.int64))
        self.bytes = np.append(self.bytes, np.fromiter(map(len, units), np.int64, len(units)) + UNIT_BYTES)

    def encode(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by id ``end``, and the number of ids per text."""
        block = np.cumsum([len(t or "") for t in texts], dtype=np.int64) // BLOCK_CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        parts = [self.encode_block(texts[a:b], end) for a, b in zip(cuts, cuts[1:])]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([sizes for _, sizes in parts])

    def encode_block(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        self.trim()
        units = [[x] if self.whole.search(x) else _UNITS.findall(x) for x in (t or "" for t in texts)]
        counts = np.fromiter(map(len, units), np.int64, len(units))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(units)), np.int64, int(counts.sum()))
        if len(self.known) > len(self.sizes):
            self.learn(list(islice(self.known, len(self.sizes), None)))
        self.uses += np.bincount(at, minlength=len(self.uses))
        sizes = self.sizes[at]
        begins = np.cumsum(self.sizes) - self.sizes
        text_of = np.repeat(np.arange(len(texts)), counts)
        lengths = np.bincount(text_of, sizes, len(texts)).astype(np.int64) + 1
        ids = np.full(int(lengths.sum()), end, np.uint32)
        last = np.zeros(len(ids), bool)
        last[np.cumsum(lengths) - 1] = True
        ids[~last] = self.ids[ranges(begins[at], sizes)]
        return ids, lengths


@lru_cache(2)
def encoder(tokenizer: str) -> Encoder:
    """This worker's encoder for a tokenizer, with what it remembers."""
    return Encoder(tokenizer)
