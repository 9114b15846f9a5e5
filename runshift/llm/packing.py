"""Packing token ids into training sequences of several lengths.

Documents are tokenised once and routed by length to context-size tiers. Each long window
takes one long document and fills its gap with the largest shorter ones that fit; a gap
that stays wide is closed by cutting a document. What the long windows leave is packed into
exactly full windows of its own tier, so hardly any sequence needs padding.

Each task packs its own documents block by block: nothing is shuffled and memory is bounded
by the block. Sequences are then dealt to step groups of near-equal numbers of tokens.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.byte_bpe import byte_characters
from runshift.llm.chunk_cache import EncodedChunks

WINDOWS = (2048, 1024, 512, 256)
BLOCK_TOKENS = 4 << 20
LEAST_CUT = 32
STEP_TOKENS = 64 * 2048
PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()),
                   ("window", pa.int64()), ("step_group", pa.int64())])
_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space for str.split, but not for tokenizers
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

Piece = tuple[int, int, int]  # length, document's place in the block, start


@lru_cache(maxsize=2)
def _cache(definition: str) -> EncodedChunks:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    table = byte_characters()
    return EncodedChunks(
        tokenizer, lambda word: "".join(map(table.__getitem__, word.lower().encode())))


def encode_words(text: str, definition: str) -> bytes:
    """Ids of a text under a tokenizer that drops white space and never joins across it."""
    words = _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
    return _cache(definition).joined(words)


class _Pool:
    """Pieces of documents, to be taken by length."""

    def __init__(self, pieces: list[Piece]):
        self.pieces = sorted(pieces)

    def __len__(self) -> int:
        return len(self.pieces)

    def add(self, piece: Piece) -> None:
        insort(self.pieces, piece)

    def largest(self, at_most: int) -> Piece | None:
        at = bisect_right(self.pieces, (at_most, float("inf"), 0))
        return self.pieces.pop(at - 1) if at else None


def pack(lengths: list[int], windows: tuple[int, ...] = WINDOWS,
         least_cut: int = LEAST_CUT) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of pieces for documents of these lengths, and the pieces left over, which
    together are shorter than the shortest window."""
    longest, *shorter = windows
    sequences = [[(longest, d, start)] for d, n in enumerate(lengths)
                 for start in range(0, n - longest + 1, longest)]
    rest = [(n % longest, d, n - n % longest) for d, n in enumerate(lengths) if n % longest]
    limit = shorter[0] if shorter else 0
    pool = _Pool([p for p in rest if p[0] <= limit])
    long_tier = _Pool([p for p in rest if p[0] > limit])
    while piece := long_tier.largest(longest):
        sequence, gap = [piece], longest - piece[0]
        while gap and (piece := pool.largest(gap)):
            sequence.append(piece)
            gap -= piece[0]
        if gap >= least_cut and (piece := pool.largest(longest) or long_tier.largest(longest)):
            length, d, start = piece
            sequence.append((gap, d, start))
            tail = (length - gap, d, start + gap)
            (pool if tail[0] <= limit else long_tier).add(tail)
            gap = 0
        if gap >= least_cut:  # no other document is left to close the gap
            for part in sequence:
                pool.add(part)
            break
        sequences.append(sequence)
    return _short_windows(sequences, pool, shorter)


def _short_windows(sequences: list[list[Piece]], pool: _Pool,
                   windows: list[int]) -> tuple[list[list[Piece]], list[Piece]]:
    waiting = pool.pieces
    for at, window in enumerate(windows):
        below = windows[at + 1] if at + 1 < len(windows) else 0
        own = [p for p in waiting if p[0] > below]
        waiting = [p for p in waiting if p[0] <= below]
        sequence, gap = [], window
        while own:
            length, d, start = own.pop()
            part = min(length, gap)
            sequence.append((part, d, start))
            gap -= part
            if length > part:
                own.append((length - part, d, start + part))
            if not gap:
                sequences.append(sequence)
                sequence, gap = [], window
        waiting += sequence
    return sequences, waiting


def step_groups(loads: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each sequence, so that all steps hold nearly equal numbers of tokens."""
    steps = [(0, s) for s in range(max(1, round(sum(loads) / step_tokens)))]
    found = [0] * len(loads)
    for i in sorted(range(len(loads)), key=lambda i: -loads[i]):
        load, step = heapq.heappop(steps)
        found[i] = step
        heapq.heappush(steps, (load + loads[i], step))
    return found


class _Task:
    """One task's documents, packed in blocks; leftovers go on to the next block."""

    def __init__(self, windows: tuple[int, ...]):
        self.windows = windows
        self.base = TaskContext.get().partitionId() << 36
        self.sequences = self.steps = self.tokens = 0
        self.docs: list[tuple[int | None, bytes, int, int]] = []  # id, ids, start, all tokens

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, ids, 0, len(ids) // 4))
        self.tokens += len(ids) // 4

    def packed(self, last: bool) -> pa.RecordBatch:
        sequences, over = pack([len(ids) // 4 for _, ids, _, _ in self.docs], self.windows)
        if last and over:
            sequences.append(over)
        steps = step_groups([sum(p[0] for p in s) for s in sequences])
        rows = []
        for sequence, step in zip(sequences, steps, strict=True):
            offset, filled = 0, sum(p[0] for p in sequence)
            window = filled if filled in self.windows else self.windows[0]
            for length, d, start in sequence:
                doc_id, ids, before, total = self.docs[d]
                crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                rows.append((doc_id, before + start, length, crc, total,
                             self.base + self.sequences, offset, window,
                             self.base + self.steps + step))
                offset += length
            self.sequences += 1
        self.steps += max(steps, default=-1) + 1
        self.docs = [] if last else [
            (self.docs[d][0], self.docs[d][1][4 * start:4 * (start + length)],
             self.docs[d][2] + start, self.docs[d][3]) for length, d, start in over]
        self.tokens = sum(len(ids) // 4 for _, ids, _, _ in self.docs)
        columns = list(zip(*rows)) or [[]] * len(PIECE)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, PIECE)], schema=PIECE)


def pack_documents(docs: DataFrame, definition: str, end_id: int,
                   windows: tuple[int, ...] = WINDOWS, id_column: str = "doc_id",
                   text_column: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence, as PIECE lists.

    ``definition`` is the JSON of a ``tokenizers`` tokenizer that drops white space;
    ``end_id`` is put after every document, so a NULL or empty text is that id alone. Every
    id lies in exactly one piece. ``window`` is what the sequence is padded to: its own
    length if that is a window's, else the longest window. Repeated rows are packed as
    often as they occur; an empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _Task(windows)
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                task.add(doc_id.as_py(), encode_words(text.as_py() or "", definition) + end)
                if task.tokens >= block_tokens:
                    yield task.packed(last=False)
        yield task.packed(last=True)

    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                        F.col(text_column).alias("text"))
    return texts.mapInArrow(tasks, ", ".join(f"{name} bigint" for name in PIECE.names))
