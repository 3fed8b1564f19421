"""Encode texts piece by piece with a byte-level BPE tokenizer.

Such a tokenizer cuts a text before it merges, and never merges across a cut. It always cuts where a word
ends and white space begins. So a text's ids are those of its words, each with the space before it, in order.
Words that are one vocabulary string, proven to encode alone as that one token, are looked up; only
the others are merged, each distinct one once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_WHITE = "\t-\r \x85\xa0  -     　"

#: A word with the space before it, or white space up to the last sign before a word.
WORDS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")

#: Distinct words remembered in each of two generations; one not seen for longer is merged again, with the same result.
REMEMBERED = 400_000


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Vocabulary strings that are one word and encode alone as one token: their ids."""
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = (tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size()))
    texts = [t for t in texts if t not in added and "�" not in t and WORDS.fullmatch(t) and WORDS.findall(t) == [t]]
    return {t: e.ids[0] for t, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)) if len(e.ids) == 1}


class WordEncoder:
    """Token ids of whole texts, the same as the library's without added special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.alone = {t: np.array(i, self.dtype).tobytes() for t, i in whole_tokens(self.tokenizer).items()}
        self.known, self.older = dict(self.alone), {}
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed as ``dtype``."""
        if any(t in text for t in self.added):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        words = WORDS.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._merge(words)
            return b"".join(map(self.known.__getitem__, words))

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _merge(self, words: list[str]) -> None:
        if len(self.known) > len(self.alone) + REMEMBERED:
            self.known, self.older = dict(self.alone), self.known
        missing = set(words).difference(self.known)
        again = [w for w in missing if w in self.older]
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        missing.difference_update(again)
        blank = [w for w in missing if w.isspace() or "\n" in w]
        for word, found in zip(blank, self.tokenizer.encode_batch_fast(blank, add_special_tokens=False)):
            self.known[word] = self._packed(found.ids)
        missing = list(missing.difference(blank))
        if missing:  # one call for all: a line feed between words is a token of its own
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(missing)], add_special_tokens=False)[0].ids, self.dtype)
            cuts, wide, packed = np.flatnonzero(ids == self.line_feed), self.dtype.itemsize, ids.tobytes()
            starts, ends = [0, *((cuts + 1) * wide).tolist()], [*(cuts * wide).tolist(), len(packed)]
            self.known.update(zip(missing, map(packed.__getitem__, map(slice, starts, ends)), strict=True))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder per process and tokenizer definition."""
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
