"""Exact duplicate texts, found with compressed radix tries.

Every text is inserted whole, as UTF-8 bytes, into a Patricia trie whose terminal nodes
hold the id that stays and the number of rows that ended there. Tries are built twice:

1. each input partition folds its own copies, so a text shared by a third of all rows
   leaves a partition once;
2. the remaining texts are partitioned and sorted by byte length and content hash. Equal
   texts arrive next to each other, so a trie that has grown past its memory budget is
   emptied between two hashes and no subtree is ever needed again. Spark's sorter does
   the spilling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.staging import saved

TRIE_BYTES = 64 << 20
#: The share of all rows from which on a text counts as common.
COMMON_SHARE = 1e-4
_BATCH_BYTES = 8 << 20


class TextTrie:
    """A Patricia trie of byte strings with one id and one row count per string."""

    __slots__ = ("root", "held", "largest")

    def __init__(self, largest: bool):
        self.largest = largest
        self.clear()

    def clear(self) -> None:
        self.root = [b"", {}, None, 0]  # label, children by first byte, id, rows
        self.held = 0

    def insert(self, text: bytes, doc_id: int | None, rows: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = [text[at:], {}, None, 0]
                node[1][text[at]] = child
                self.held += len(child[0]) + 300
            elif not text.startswith(child[0], at):
                same = _common_prefix(child[0], text, at)
                fork = [child[0][:same], {child[0][same]: child}, None, 0]
                child[0] = child[0][same:]
                node[1][text[at]] = fork
                child = fork
                self.held += 300
            node, at = child, at + len(child[0])
        if doc_id is not None and (node[2] is None or (doc_id > node[2]) == self.largest):
            node[2] = doc_id
        node[3] += rows

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(b"", self.root)]
        while stack:
            prefix, (label, children, doc_id, rows) = stack.pop()
            text = prefix + label
            if rows:
                yield text, doc_id, rows
            stack.extend((text, child) for child in children.values())


def _common_prefix(label: bytes, text: bytes, at: int) -> int:
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _fold(batches: Iterator[pa.RecordBatch], largest: bool,
          trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """Texts of one input partition, each distinct one once per filled trie."""
    trie = TextTrie(largest)
    for batch in batches:
        for text, doc_id in zip(batch.column(0), batch.column(1), strict=True):
            trie.insert(text.as_py(), doc_id.as_py(), 1)
            if trie.held > trie_bytes:
                yield from _texts(trie)
    yield from _texts(trie)


def _texts(trie: TextTrie) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for item in trie.items():
        rows.append(item)
        size += len(item[0])
        if size > _BATCH_BYTES:
            yield _batch(rows, ("text", pa.binary()), ("best", pa.int64()), ("n", pa.int64()))
            rows, size = [], 0
    if rows:
        yield _batch(rows, ("text", pa.binary()), ("best", pa.int64()), ("n", pa.int64()))
    trie.clear()


def _merge(batches: Iterator[pa.RecordBatch], largest: bool,
           trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """Groups of two or more rows, from texts that arrive ordered by length and hash."""
    trie, last = TextTrie(largest), None
    for batch in batches:
        for size, mark, text, best, n in zip(*batch.columns, strict=True):
            here = (size.as_py(), mark.as_py())
            if here != last and trie.held > trie_bytes:
                yield from _groups(trie)
            last = here
            trie.insert(text.as_py(), best.as_py(), n.as_py())
    yield from _groups(trie)


def _groups(trie: TextTrie) -> Iterator[pa.RecordBatch]:
    rows = [(hashlib.sha256(text).hexdigest(), best, n) for text, best, n in trie.items()
            if n > 1]
    if rows:
        yield _batch(rows, ("digest", pa.string()), ("best", pa.int64()), ("n", pa.int64()))
    trie.clear()


def _batch(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), fields)],
        names=[name for name, _ in fields])


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Texts that two or more rows share: ``digest`` (SHA-256, hex), ``best`` (the id that
    stays, smallest or largest) and ``n`` (rows). NULL texts count as empty ones."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
                        F.col(id_column).cast("bigint").alias("doc_id"))
    folded = texts.mapInArrow(lambda it: _fold(it, largest, trie_bytes),
                              "text binary, best bigint, n bigint")
    placed = (folded.select(F.octet_length("text").alias("size"),
                            F.xxhash64("text").alias("mark"), "text", "best", "n")
              .repartition("size", "mark").sortWithinPartitions("size", "mark"))
    return placed.mapInArrow(lambda it: _merge(it, largest, trie_bytes),
                             "digest string, best bigint, n bigint")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``.

    Texts are equal when all their bytes are; a NULL text equals an empty one. Of equal
    texts the smallest (or largest) id stays. Rows that repeat an id are each returned and
    counted. NULL ids never stay in a group that has another id; a group of NULL ids only
    has a NULL ``keep_id`` and stays. An empty table gives no rows; other columns of
    ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("digest"))
    groups = duplicate_groups(docs, id_column, text_column, keep)
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best"))
    return rows.join(groups, "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Rows that repeat both id and text are one document, of which one row stays. Copies of a
    text that more than a COMMON_SHARE of all rows hold are dropped where they are read, so no
    task gathers them and only one of them is shuffled. There can't be more than 1 / COMMON_SHARE
    such texts, so sending their digests to every task is safe.
    """
    digest = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    rows = docs.select(digest.alias("digest"), F.col(id_column).cast("bigint").alias("doc_id"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    groups = saved(duplicate_groups(docs, id_column, text_column, keep))
    common = groups.where(F.col("n") > docs.count() * COMMON_SHARE).select(
        "digest", F.struct("best").alias("common"))
    rows = rows.join(F.broadcast(common), "digest", "left").where(
        F.col("common").isNull() | F.col("doc_id").eqNullSafe(F.col("common.best"))).drop("common")
    stays = F.col("n").isNull() | F.col("doc_id").eqNullSafe(F.col("best"))
    return (rows.join(groups, "digest", "left").where(stays)
            .dropDuplicates(["digest", "doc_id"]).select("row.*"))
