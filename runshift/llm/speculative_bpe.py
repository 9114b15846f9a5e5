"""BPE encoding that guesses each word's tokens and proves the guess, and decoding.

Merging a word pair by pair is the slow part of BPE. Here the longest vocabulary entries are
taken from left to right instead, for all new words of a batch at once. Such a guess is the
true encoding exactly when merging would never join characters across any border between
two of its tokens, and that depends on the two tokens beside the border alone: on the parts
that touch it and how long each of them lives before a merge takes it up. One vectorised
check tests every adjacent pair of every guess. Only words that fail it are merged for real.

For tokenizers that drop white space and mark word ends. Strings of special tokens in a text
become those tokens, as the library does.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.byte_bpe import byte_characters

ENTRIES = 500_000
LONGEST = 48
_NEVER = np.iinfo(np.int64).max
_LATIN_END = "İ"  # from here on, lower case can be more than letters
_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space for str.split, but not for tokenizers
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class MergeTable:
    """The merges of a vocabulary: what each entry was joined from, and when."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocab.values(), default=-1) + 1
        self.size = size
        self.left = np.full(size, -1)
        self.right = np.full(size, -1)
        self.made = np.full(size, -1)  # rank of the merge that makes an entry
        pairs = []
        for rank, (a, b) in enumerate(merges):
            x, y, whole = vocab[a], vocab[b], vocab[a + b]
            if self.made[whole] >= 0:
                raise ValueError(f"{a + b!r} is made by two merges")
            self.left[whole], self.right[whole], self.made[whole] = x, y, rank
            pairs.append(x * size + y)
        made = np.flatnonzero(self.made >= 0)
        if (np.maximum(self.made[self.left[made]], self.made[self.right[made]])
                >= self.made[made]).any():
            raise ValueError("an entry is made before its parts")
        order = np.argsort(np.array(pairs, np.int64))
        self.keys = np.append(np.array(pairs, np.int64)[order], _NEVER)
        self.ranks = np.append(order, _NEVER)

    def _rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        wanted = x * self.size + y
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NEVER)

    def joined_across(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = _NEVER
                      ) -> np.ndarray:
        """Whether merging the text of ``a`` and ``b`` joins parts of both before rank
        ``before``.

        ``x`` runs over what touches the border from the left: the token, then its right
        part, and so on; ``y`` likewise on the right. Both live until the merge that takes
        them up. Equal pairs merge from left to right, so ``x`` is taken first in a tie.
        """
        crossed = np.zeros(len(a), bool)
        x, x_until, rows = a, np.full(len(a), before), np.arange(len(a))
        while len(rows):
            y, y_until, at = b[rows], np.broadcast_to(before, len(a))[rows], np.arange(len(rows))
            while len(at):
                rank = self._rank(x[at], y)
                crossed[rows[at]] |= (rank < x_until[at]) & (rank <= y_until) & (rank != _NEVER)
                inner = self.left[y] >= 0
                at, y_until, y = at[inner], self.made[y][inner], self.left[y][inner]
            inner = (self.right[x] >= 0) & ~crossed[rows]
            rows, x_until, x = rows[inner], self.made[x][inner], self.right[x][inner]
        return crossed

    def reachable(self) -> np.ndarray:
        """Whether merging an entry's own text gives that entry."""
        whole = np.flatnonzero(self.made >= 0)
        found = np.ones(self.size, bool)
        found[whole] = ~self.joined_across(self.left[whole], self.right[whole], self.made[whole])
        for token in whole[np.argsort(self.made[whole])]:
            found[token] &= found[self.left[token]] and found[self.right[token]]
        return found


class SpeculativeBpe:
    """One tokenizer's encoder, with a bounded memory of recurring chunks of text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        model = parsed["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.merges = MergeTable(vocab, [tuple(m.split(" ") if isinstance(m, str) else m)
                                         for m in model["merges"]])
        usable = self.merges.reachable()
        self.inner = {t: i for t, i in vocab.items() if usable[i] and not t.endswith(end)}
        self.last = {t[:-len(end)]: i for t, i in vocab.items() if usable[i] and t.endswith(end)}
        self.longest = max(map(len, self.last), default=1)
        self.reach: dict[str, int] = {}  # length of the longest entry that begins so
        for token in self.inner:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 0))
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        self.cut = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        self.names = [""] * (max([*vocab.values(), *special.values()], default=-1) + 1)
        for token, i in [*vocab.items(), *special.items()]:
            self.names[i] = token
        self.table = byte_characters()
        self.chunks = dict(self.special)
        self.merged = 0

    def propose(self, word: str) -> list[int]:
        """The longest entries from left to right; the last one ends the word."""
        found, at = [], 0
        while at < len(word):
            token = self.last.get(word[at:]) if len(word) - at <= self.longest else None
            if token is not None:
                found.append(token)
                break
            stop = min(len(word) - 1, at + self.reach.get(word[at:at + 2], 1))
            while stop > at and word[at:stop] not in self.inner:
                stop -= 1
            if stop == at:
                return []  # no entry fits: left to the merges
            found.append(self.inner[word[at:stop]])
            at = stop
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words that are spelt in byte characters."""
        found = [self.propose(word) for word in words]
        sizes = np.array([len(f) for f in found], np.int64)
        ids = np.fromiter((i for f in found for i in f), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[inside] * self.merges.size + ids[inside + 1],
                                 return_inverse=True)
        wrong = self.merges.joined_across(*np.divmod(pairs, self.merges.size))
        failed = np.union1d(owner[inside[wrong[which]]], np.flatnonzero(sizes == 0))
        for i in failed.tolist():
            found[i] = [t.id for t in self.tokenizer.model.tokenize(words[i])]
        self.merged += len(failed)
        return found

    def _words(self, chunk: str) -> list[str]:
        """A chunk's words in byte characters. A plain Latin word with or without punctuation
        behind it needs no pattern."""
        word = chunk.rstrip(punctuation)
        if word.isalpha() and max(word) < _LATIN_END:
            spelt = "".join(map(self.table.__getitem__, word.lower().encode()))
            return [spelt, chunk[len(word):]] if len(word) < len(chunk) else [spelt]
        clean = self.tokenizer.normalizer.normalize_str(chunk)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)]

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        parts = {chunk: self._words(chunk) for chunk in chunks}
        words = list({word for own in parts.values() for word in own})
        ids = {word: np.array(found, "<u4").tobytes()
               for word, found in zip(words, self.encode_words(words), strict=True)}
        return {chunk: b"".join(map(ids.__getitem__, own)) for chunk, own in parts.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit bytes."""
        split = [self._chunks(text) for text in texts]
        if len(self.chunks) > ENTRIES:
            self.chunks = dict(self.special)
        new = self._learn(set().union(*split) - self.chunks.keys())
        self.chunks.update(new)
        found = [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]
        for chunk in [c for c in new if len(c) > LONGEST]:
            del self.chunks[chunk]
        return found

    def _chunks(self, text: str) -> list[str]:
        if self.cut.search(text):
            return [chunk for part in self.cut.split(text)
                    for chunk in ([part] if part in self.special else _split(part))]
        return _split(text)

    def decode(self, ids: bytes) -> str:
        """The entries by name, parted by spaces, as a tokenizer without a decoder has it."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _split(text: str) -> list[str]:
    return _SPACE.split(text) if _SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def encoder(definition: str) -> SpeculativeBpe:
    return SpeculativeBpe(definition)


def token_digests(docs: DataFrame, definition: str, id_column: str = "doc_id",
                  text_column: str = "text", texts_at_once: int = 256) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the text they decode to) for every row.

    ``definition`` is the JSON of a ``tokenizers`` BPE tokenizer. NULL and empty texts have no
    tokens; repeated rows are returned as often as they occur; an empty table gives no rows.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, texts_at_once):
                some = batch.slice(at, texts_at_once)
                ids = bpe.encode([t or "" for t in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                     pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids],
                              pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
