"""Which tokens of two tokenizers cover the same text, over a whole corpus.

Tokens are aligned by the byte offsets at which they end. The shorter list of ends drives a
galloping search through the longer one: its ranks there say which tokens of the other side
each token overlaps, and offsets that both lists hold cut the text into groups.

Both tokenizers part a text before a space that follows another character, and letters from a
mark behind them. So texts are aligned in such pieces, and the alignment of a recurring piece
is looked up.

Texts are encoded and aligned once, and the linked pairs of ids of each document are saved, in
four bytes each where both vocabularies allow it. Two short passes over these pairs count how often
each is linked in the corpus, and sum those counts per document. The counts of the most frequent
pairs travel to every task (HOT_PAIRS at most); a document with rarer ones takes them from a join
instead.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.byte_bpe import byte_characters
from runshift.llm.staging import saved

HOT_PAIRS = 1 << 20
PIECES = 400_000
_COUNTED = 4_000_000  # pairs of ids that a task counts before it passes them on
_TEXTS = 512
_MARKS = ".,;:!?"
_RUN_BEFORE_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")

Span = tuple[int, int, bool]


def overlaps(short: list[int], long: list[int]) -> list[Span]:
    """Per token of ``short``: the first and last token of ``long`` that it overlaps, and
    whether both end at the same offset.

    Both arguments are ascending end offsets of tokens over the same text. Each search goes on
    from the last find in doubling steps, then halves the last step.
    """
    found, first, at = [], 0, 0
    for end in short:
        step = 1
        while at + step < len(long) and long[at + step] < end:
            step *= 2
        at = bisect_left(long, end, at + step // 2, min(at + step, len(long)))
        both = long[at] == end
        found.append((first, at, both))
        first = at + both
    return found


def align(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int], bits: int
          ) -> tuple[list[str], list[int]]:
    """Groups of ids as text (``a1,a2|b1``), and every overlapping pair of ids as one number:
    the second tokenizer's id in the lowest ``bits``, the other's above them."""
    if len(a) == 1 or len(b) == 1:
        return ([f"{','.join(map(str, a))}|{','.join(map(str, b))}"],
                [i << bits | j for i in a for j in b])
    flip = len(a) > len(b)
    short, long, spans = ((b, a, overlaps(b_ends, a_ends)) if flip
                          else (a, b, overlaps(a_ends, b_ends)))
    groups, links, at, begun = [], [], 0, 0
    for i, (first, last, both) in enumerate(spans):
        own = short[i]
        for other in long[first:last + 1]:
            links.append(other << bits | own if flip else own << bits | other)
        if both:
            # Most groups have one token on either side, which needs no joining.
            one = str(own) if at == i else ",".join(map(str, short[at:i + 1]))
            two = str(long[last]) if begun == last else ",".join(map(str, long[begun:last + 1]))
            groups.append(f"{two}|{one}" if flip else f"{one}|{two}")
            at, begun = i + 1, last + 1
    return groups, links


class PieceTable:
    """Alignments of pieces of text, by number, with a bound on how many are kept."""

    def __init__(self, byte_level: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(byte_level)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        table = byte_characters()
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        self.a_sizes = [0] * (max(vocab.values(), default=-1) + 1)
        for token, i in vocab.items():
            self.a_sizes[i] = len(token)  # a character stands for a byte

        self.a, self.model, self.characters = tokenizer, tokenizer.model, table
        self.b = SentencePieceProcessor(model_proto=piece_model)
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i)
                        else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.bits = len(names).bit_length()
        self.pair = np.min_scalar_type(len(self.a_sizes) << self.bits)
        self.space = self.b.piece_to_id("▁")
        self.whole = any(re.search("[^▁]▁", name) for name in names)
        joined = any(a.isalpha() and b in _MARKS for name in names for a, b in zip(name, name[1:]))
        self.marks = "" if joined else _MARKS
        self.clear()

    def clear(self) -> None:
        # Links are packed: as Python numbers they would take most of a task's memory.
        self.parts: dict[str, tuple[tuple[int, ...], str, bytes]] = {}
        self.rows: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = array("q")  # tokens on both sides, groups, whether the bytes differ
        self.links = array(self.pair.char)
        self.ends = array("q", [0])

    @property
    def full(self) -> bool:
        return len(self.rows) > PIECES or len(self.links) > 8 * PIECES

    def cut(self, text: str) -> list[str]:
        """The pieces of a space and ``text``, each without the space it starts with."""
        if self.whole:
            return [text]
        if text.startswith(" ") or _RUN_BEFORE_SPACE.search(text):
            return [piece[1:] for piece in _CUT.split(" " + text)]
        return text.split(" ")

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """The pieces of each text, by number; none for an empty text."""
        cut = [self.cut(text) if text else [] for text in texts]
        new = {piece: self._word(piece) for piece in set().union(*cut) - self.rows.keys()}
        words = list({word for word in new.values() if " " + word not in self.parts})
        for word, b in zip(words, self.b.encode(words, num_threads=1), strict=True):
            self._align(" " + word, word, b or [self.space])
        tails = list({t for piece, word in new.items()
                      if (t := piece[len(word):]) and t not in self.parts})
        # Encoded behind a letter, which stays a token of its own, they get no space.
        for tail, b in zip(tails, self.b.encode(["a" + t for t in tails], num_threads=1),
                           strict=True):
            self._align(tail, tail, b[1:])
        for piece, word in new.items():
            counts, groups, links = self.parts[" " + word]
            if len(word) < len(piece):
                more = self.parts[piece[len(word):]]
                counts = tuple(x + y for x, y in zip(counts, more[0]))
                groups, links = f"{groups};{more[1]}", links + more[2]
            self.rows[piece] = len(self.rows)
            self.groups.append(groups)
            self.counts.extend(counts)
            self.links.frombytes(links)
            self.ends.append(len(self.links))
        return [np.fromiter(map(self.rows.__getitem__, own), np.int64, len(own)) for own in cut]

    def _word(self, piece: str) -> str:
        """The piece without the marks behind its letters."""
        word = piece.rstrip(self.marks) if self.marks else piece
        return word if word[-1:].isalpha() else piece

    def _align(self, text: str, word: str, b: list[int]) -> None:
        """Align ``text``, which is ``word`` with or without a space before it."""
        data = text.encode()
        if word.isalpha():  # one match of the split pattern, so the merges are all there is
            a = [t.id for t in self.model.tokenize("".join(
                map(self.characters.__getitem__, data)))]
        else:
            a = self.a.encode(text, add_special_tokens=False).ids
        parts = list(map(self.b_bytes.__getitem__, b))
        if b"".join(parts) != data:
            self.parts[text] = (len(a), len(b), 0, True), "", b""
            return
        groups, links = align(a, b, list(accumulate(map(self.a_sizes.__getitem__, a))),
                              list(accumulate(map(len, parts))), self.bits)
        self.parts[text] = ((len(a), len(b), len(groups), False), ";".join(groups),
                            array(self.pair.char, links).tobytes())


@lru_cache(maxsize=1)
def _table(byte_level: str, piece_model: bytes) -> PieceTable:
    return PieceTable(byte_level, piece_model)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(at, _TEXTS)


def _chosen(links: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The links of these pieces, one piece after the other."""
    sizes = ends[pieces + 1] - ends[pieces]
    before = np.cumsum(sizes) - sizes
    return links[np.repeat(ends[pieces] - before, sizes) + np.arange(sizes.sum())]


_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                      ("links", pa.binary())])


def _aligned(docs: DataFrame, byte_level: str, piece_model: bytes, id_column: str,
             text_column: str) -> DataFrame:
    """Per document: its tokens and groups, and its links as packed numbers."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(byte_level, piece_model)
        for block in _blocks(batches):
            if table.full:
                table.clear()
            found = table.numbers([text or "" for text in block.column(1).to_pylist()])
            counted, ends = np.array(table.counts).reshape(-1, 4), np.array(table.ends)
            links = np.array(table.links)
            rows = []
            for own in found:
                *sizes, differs = counted[own].sum(axis=0).tolist()
                if differs or not len(own):
                    rows.append((0, 0, 0, "", b""))
                    continue
                text = ";".join(map(table.groups.__getitem__, own.tolist()))
                rows.append((*sizes, hashlib.sha256(text.encode()).hexdigest(),
                             _chosen(links, ends, own).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), *(pa.array(column, field.type) for column, field in
                                    zip(zip(*rows), list(_ALIGNED)[1:]))], schema=_ALIGNED)

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text_column).mapInArrow(
        aligned, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                 "links binary")


def _unpacked(block: pa.RecordBatch, pair: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The links of some documents in one array, and where those of each end (from 0)."""
    packed = block.column("links").to_pylist()
    return (np.frombuffer(b"".join(packed), pair),
            np.cumsum([0, *map(len, packed)]) // pair.itemsize)


def link_counts(aligned: DataFrame, pair: np.dtype, bits: int) -> DataFrame:
    """``link``, ``count`` (how often these ids are linked in all texts) and ``best`` (whether no
    other first id is linked to the second one more often)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, pair), np.zeros(0, np.int64)
        for block in _blocks(batches):
            more, times = np.unique(_unpacked(block, pair)[0], return_counts=True)
            links, at = np.unique(np.concatenate([links, more]), return_inverse=True)
            total = np.zeros(len(links), np.int64)
            total[at[:len(counts)]] = counts
            total[at[len(counts):]] += times
            counts = total
            if len(links) > _COUNTED:
                yield _pairs(links, counts)
                links, counts = links[:0], counts[:0]
        yield _pairs(links, counts)

    counts = saved(aligned.select("links").mapInArrow(counted, "link bigint, count bigint")
                   .groupBy("link").agg(F.sum("count").alias("count")))
    second = F.col("link").bitwiseAND(F.lit((1 << bits) - 1))
    # One row for each id of the second vocabulary: small whatever the corpus.
    most = F.broadcast(counts.groupBy(second.alias("b")).agg(F.max("count").alias("most")))
    return counts.join(most, second == F.col("b")).select(
        "link", "count", (F.col("count") == F.col("most")).alias("best"))


def _pairs(links: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(counts)],
                                      names=["link", "count"])


def _hot(counts: DataFrame, rows: int) -> pa.Table:
    """The most frequent pairs, at most ``rows`` of them: all whose count is at least a
    threshold that a small histogram of counts gives."""
    level = F.floor(F.log2("count") * 8).cast("int").alias("level")
    histogram = sorted(counts.groupBy(level).count().collect(), reverse=True)
    least, total = None, 0
    for found, number in histogram:
        total += number
        if total > rows:
            break
        least = found
    if least is None:
        return counts.limit(0).toArrow()
    return counts.where(F.floor(F.log2("count") * 8) >= least).toArrow()


_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_tokenizers(docs: DataFrame, byte_level: str, piece_model: bytes,
                     id_column: str = "doc_id", text_column: str = "text",
                     hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """One row per document: its tokens under both tokenizers, the groups and links between
    them, and how common those links are in the whole corpus.

    ``byte_level`` is the JSON of a byte-level ``tokenizers`` tokenizer, applied to a space and
    the text; ``piece_model`` is a ``sentencepiece`` model that adds this space itself.
    ``n_best`` counts links whose pair of ids is the most frequent one of its second id,
    ``count_sum`` adds up the pairs' counts, and ``groups_sha256`` is the digest of the groups
    (``a1,a2|b1;a3|b2,b3``). A text that is NULL, empty or not spelt by both tokenizers byte
    for byte has no tokens: zeros, and '' for the digest. Repeated rows are returned and
    counted as often as they occur.
    """
    table = _table(byte_level, piece_model)
    pair, bits = table.pair, table.bits
    aligned = saved(_aligned(docs, byte_level, piece_model, id_column, text_column))
    counts = saved(link_counts(aligned, pair, bits))
    hot = _hot(counts, hot_pairs).sort_by("link")
    # A last row, which no link equals, stands for all links whose count is not known.
    keys = hot["link"].to_numpy().astype(pair)
    padded = np.append(keys, keys.dtype.type(0))
    values = np.stack([np.append(hot["count"].to_numpy(), 0), np.append(hot["best"].to_numpy(), 0),
                       np.append(np.zeros(len(keys), np.int64), 1)])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            links, ends = _unpacked(block, pair)
            at = np.searchsorted(keys, links)
            at[padded[at] != links] = len(keys)
            count, best, rare = (np.diff(np.append(0, np.cumsum(row[at]))[ends]) for row in values)
            unknown = [links[i:j][at[i:j] == len(keys)].astype(np.int64) if some else None
                       for i, j, some in zip(ends, ends[1:], rare)]
            yield pa.RecordBatch.from_arrays(
                [*map(block.column, ["doc_id", "n_a", "n_b", "n_groups"]),
                 *map(pa.array, [np.diff(ends), best, count]), block.column("groups_sha256"),
                 pa.array(unknown, pa.list_(pa.int64()))],
                names=["doc_id", *_COLUMNS, "groups_sha256", "rare"])

    found = saved(aligned.mapInArrow(
        summed, f"doc_id bigint, {', '.join(f'{c} bigint' for c in _COLUMNS)}, "
                "groups_sha256 string, rare array<bigint>"))
    return found.where("rare IS NULL").drop("rare").unionByName(
        _with_rare(found.where("rare IS NOT NULL"), counts))


def _with_rare(found: DataFrame, counts: DataFrame) -> DataFrame:
    """Add what the rare links of some documents come to. Equal groups have equal links, so
    each distinct digest is looked up once."""
    links = (found.groupBy("groups_sha256").agg(F.first("rare").alias("rare"))
             .select("groups_sha256", F.explode("rare").alias("link")))
    sums = links.join(counts, "link").groupBy("groups_sha256").agg(
        F.sum("count").alias("_count"), F.count_if("best").alias("_best"))
    return found.drop("rare").join(sums, "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.col("_best")).alias("n_best"),
        (F.col("count_sum") + F.col("_count")).alias("count_sum"), "groups_sha256")
