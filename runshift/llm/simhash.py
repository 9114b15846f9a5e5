"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority vote of the XXH64 hashes of a document's
word shingles. Fingerprints within ``distance`` bits are linked. They are cut into two
segments: of two linked fingerprints, one segment differs in at most half the distance. So
every fingerprint is stored under both of its segments and looked up under all values in a
small Hamming ball around each; the whole distance is then checked inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.llm.components import connected_components
from runshift.llm.staging import checkpointed

SEED = 42
SEGMENT_BITS = 32
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit integer.

    Letters A-Z are lower-cased and words are what ASCII white space parts. A text of fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1]
    ends = ends[width - 1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        some = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in
                           zip(starts[some].tolist(), ends[some].tolist())])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big", signed=True)


def _mark(text_column: str) -> Column:
    """Tells apart different texts under one id."""
    return F.xxhash64(F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")))


def fingerprints(docs: DataFrame, words_per_shingle: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``print`` and ``mark`` (a hash of the text) of every row, all BIGINT; a NULL
    text counts as empty."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", words_per_shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()),
                                              batch.column(2)], names=["doc_id", "print", "mark"])

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("binary").alias("text"),
                       _mark(text_column).alias("mark")
                       ).mapInArrow(prints, "doc_id bigint, print bigint, mark bigint")


def near_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that differ in 1 to ``distance`` bits,
    each once or twice, for a column ``print`` without repeats."""
    radius = distance // 2
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1)
             for bits in combinations(range(SEGMENT_BITS), size)]
    low = F.col("print").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.shiftrightunsigned("print", SEGMENT_BITS)
    segments = F.array(F.struct(F.lit(0).alias("segment"), low.alias("value")),
                       F.struct(F.lit(1).alias("segment"), high.alias("value")))
    stored = prints.select("print", F.explode(segments).alias("s")).select(
        F.col("print").alias("b"), "s.segment", "s.value")
    mask = F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    lookups = stored.select(F.col("b").alias("a"), "segment", "value", mask).select(
        "a", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    near = (F.col("a") < F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    both = lookups.alias("l").join(
        stored.alias("r"), (F.col("l.segment") == F.col("r.segment"))
        & (F.col("l.value") == F.col("r.value")) & near)
    return both.select("a", "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int, distance: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``print`` and ``component_id``, the smallest id that
    can be reached over links (its own if there is none).

    NULL and empty texts share fingerprint zero and are linked like any others. Repeated
    rows are returned as often as they occur. A NULL id gets its group's smallest id.
    """
    return _grouped(docs, words_per_shingle, distance, id_column, text_column).drop("mark")


def _grouped(docs: DataFrame, words_per_shingle: int, distance: int, id_column: str,
             text_column: str) -> DataFrame:
    prints = checkpointed(fingerprints(docs, words_per_shingle, id_column, text_column))
    groups = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("least")))
    # Nodes are fingerprints: copies and texts of equal fingerprint are one node.
    nodes = connected_components(near_prints(groups.select("print"), distance))
    joined = groups.join(nodes, groups["print"] == nodes["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    members = joined.select("print", "component").join(least, "component")
    return prints.join(members, "print").select(
        "doc_id", "print", "component_id", "mark")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int, distance: int,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one of smallest id; columns unchanged.
    Rows with a NULL id stay, and so does another text under the id of one that goes."""
    found = _grouped(docs, words_per_shingle, distance, id_column, text_column)
    dropped = found.where("doc_id != component_id").select(
        F.col("doc_id").alias("_dropped"), F.col("mark").alias("_mark"))
    return docs.join(dropped, (F.col(id_column).cast("bigint") == F.col("_dropped"))
                     & (_mark(text_column) == F.col("_mark")), "left_anti")
