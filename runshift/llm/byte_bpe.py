"""Byte-level BPE over a whole text column, and back.

A vocabulary of byte strings with ranks becomes a tokenizer of the ``tokenizers`` library:
each byte stands for one printable character, and every pair of entries that joins to a
third one is a merge. Texts are cut before single spaces, where no match of the split
pattern can run on, so ids of recurring words are looked up and the rest is encoded.

Ids are columns of ``array<int>``. Decoding joins the tokens' bytes before anything reads
them as text, so characters that were split between tokens come back whole.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.chunk_cache import EncodedChunks

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_RUN_BEFORE_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")


def read_ranks(path: str) -> dict[bytes, int]:
    """The entries of a rank file: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The ``tokenizers`` definition that encodes as the ranks say."""
    table = byte_characters()
    name = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [[name[token[:i]], name[token[i:]]]
              for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
              if token[:i] in ranks and token[i:] in ranks]
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [],
        "normalizer": None, "post_processor": None, "decoder": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated",
             "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False,
             "use_regex": False}]},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "fuse_unk": False,
                  "continuing_subword_prefix": None, "end_of_word_suffix": None,
                  "byte_fallback": False, "ignore_merges": True,
                  "vocab": {name[token]: rank for token, rank in ranks.items()},
                  "merges": merges}})


@lru_cache(maxsize=2)
def _caches(definition: str) -> tuple[EncodedChunks, EncodedChunks]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    table = byte_characters()

    def spell(word: str) -> str:
        return "".join(map(table.__getitem__, word.encode()))

    first = EncodedChunks(tokenizer, spell)
    return first, EncodedChunks(tokenizer, spell, " ", first)


def encode_text(text: str, definition: str) -> bytes:
    """The ids of one text, as little-endian unsigned 32-bit bytes."""
    first, spaced = _caches(definition)
    if _RUN_BEFORE_SPACE.search(text):
        start, *rest = _CUT.split(text)
        rest = [chunk[1:] for chunk in rest]
    else:
        start, *rest = text.split(" ")
    return first[start] + spaced.joined(rest)


class ByteBpe:
    """Column functions for one vocabulary. The ranks travel with the query."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.definition = tokenizer_json(ranks)

    def encode(self) -> Callable:
        """string -> array<int>: the ids; none for a NULL or empty text.

        The function is declared nondeterministic, though it isn't: Spark would otherwise
        repeat it for every later use of its column.
        """
        definition = self.definition

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            return _id_lists([encode_text(t.as_py() or "", definition) for t in texts])

        return ids.asNondeterministic()

    def decode(self) -> Callable:
        """array<int> -> binary: the bytes of the encoded text; empty for NULL."""
        tokens = self.tokens

        @F.arrow_udf("binary")
        def data(ids: pa.Array) -> pa.Array:
            return pa.array([b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist()))
                             if x.is_valid else b"" for x in ids], pa.binary())

        return data

    def starts(self) -> Callable:
        """array<int> -> array<int>: where each token starts, in characters. A token that
        starts inside a character has that character's place."""
        sizes = np.array([len(t) for t in self.tokens], np.int64)
        tokens = self.tokens

        @F.arrow_udf("array<int>")
        def places(ids: pa.Array) -> pa.Array:
            found = []
            for x in ids:
                own = x.values.to_numpy() if x.is_valid else np.empty(0, np.int32)
                text = np.frombuffer(b"".join(tokens[i] for i in own), np.uint8)
                begun = np.cumsum((text & 0xC0) != 0x80)  # characters begun up to each byte
                at = np.cumsum(sizes[own]) - sizes[own]
                found.append((begun[at] - 1 if len(at) else at).astype("<u4").tobytes())
            return _id_lists(found)

        return places


def token_digests(docs: DataFrame, bpe: ByteBpe, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by commas) and
    ``decoded_sha256`` (of the bytes they decode to): enough to compare two tokenisations,
    or to see that one loses nothing, without keeping any ids.

    NULL and empty texts have no tokens. Ids never leave the task, one text at a time.
    """
    definition, tokens = bpe.definition, bpe.tokens

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = [str(i) for i in range(len(tokens))]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = np.frombuffer(encode_text(text.as_py() or "", definition), "<u4").tolist()
                listed = ",".join(map(decimal.__getitem__, ids))
                decoded = b"".join(map(tokens.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(decoded).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()),
                 *(pa.array(c, pa.string()) for c in columns[1:])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text_column).mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _id_lists(found: list[bytes]) -> pa.Array:
    offsets = np.zeros(len(found) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in found], out=offsets[1:])
    values = np.frombuffer(b"".join(found), "<i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
