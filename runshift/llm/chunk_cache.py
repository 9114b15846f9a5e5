"""Token ids of recurring pieces of text, remembered by the Python worker."""

from __future__ import annotations

from collections.abc import Callable
from string import punctuation

import numpy as np

ENTRIES = 1_000_000
LONGEST = 48
_LATIN_END = "İ"  # from here on, lower case can be more than letters


class EncodedChunks(dict):
    """Chunk of text -> its token ids as little-endian unsigned 32-bit bytes.

    A missing chunk is encoded when it is looked up. A plain Latin word goes straight to the
    tokenizer's model, spelt as ``spell`` says, and punctuation behind it is looked up by
    itself in ``tails``: split patterns always part letters from what is none. Everything
    else takes the tokenizer's whole way. ``lead`` is put before every chunk. The cache is
    emptied at ENTRIES chunks and keeps no long ones, so its memory is bounded.
    """

    def __init__(self, tokenizer, spell: Callable[[str], str], lead: str = "",
                 tails: EncodedChunks | None = None):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.spell, self.lead = spell, lead
        self.tails = self if tails is None else tails

    def __missing__(self, chunk: str) -> bytes:
        found = self._encoded(chunk)
        if len(chunk) <= LONGEST:
            if len(self) >= ENTRIES:
                self.clear()
            self[chunk] = found
        return found

    def _encoded(self, chunk: str) -> bytes:
        word = chunk.rstrip(punctuation)
        if word.isalpha() and max(word) < _LATIN_END:
            if len(word) < len(chunk):
                return self[word] + self.tails[chunk[len(word):]]
            ids = [t.id for t in self.model.tokenize(self.spell(self.lead + word))]
        else:
            ids = self.tokenizer.encode(self.lead + chunk, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def joined(self, chunks: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, chunks))
