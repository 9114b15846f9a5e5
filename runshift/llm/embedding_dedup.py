"""Near-duplicate embeddings by product quantisation, complete for its cosine threshold.

Unit vectors are kept in inverted lists around coarse centroids, as codes of their residual
in small subspaces. A vector is compared with a list's codes by table lookups; whatever
could still be close enough is checked by its exact cosine in double precision.

Nothing within the threshold is missed. On the unit sphere the threshold is a distance r. A
code survives the lookups if its distance is at most r plus the code's own error, so no close
vector of a probed list is lost. Two close vectors of different cells lie on both sides of the
plane between the two centroids, so one of them is within r / 2 of it. A vector therefore
probes its own list and every list whose plane is within r / 2. A pair that only one of the
two finds counts for both. The index is fitted on a bounded sample; that only affects speed.
Vectors of each length have an index of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.components import connected_components
from runshift.llm.staging import checkpointed

SAMPLE_ROWS = 16_384
SUBSPACE = 4
CODEWORDS = 256
CHUNK = 8_192
_QUERIES_AT_ONCE = 512
_SLACK = 1e-6
ROUTED = ("size int, list int, members int, queries int, at_home boolean, node bigint, "
          "copies bigint, own int, probes binary, vector binary, codes binary, error double")


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of the rows; at most as many as there are rows."""
    picks = np.random.default_rng(0).permutation(len(rows))[:k]
    centres = rows[picks].copy()
    for _ in range(rounds):
        own = _nearest(rows, centres)
        count = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, rows)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def _squared(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1))


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_squared(rows[i:i + 4096], centres).argmin(1)
                           for i in range(0, len(rows), 4096)])


@dataclass
class Index:
    """Coarse centroids, subspace codebooks, and into how many chunks each list is cut."""

    centres: np.ndarray
    codebooks: list[np.ndarray]
    chunks: np.ndarray
    kind: np.dtype  # of the stored vectors

    @classmethod
    def fit(cls, stored: np.ndarray, vectors: int) -> Index:
        sample = _unit(stored.astype(float))
        lists = max(1, min(2 * math.isqrt(vectors), len(sample) // 16))
        centres = k_means(sample, lists)
        own = _nearest(sample, centres)
        rest = sample - centres[own]
        books = [k_means(rest[:, at:at + SUBSPACE], CODEWORDS)
                 for at in range(0, sample.shape[1], SUBSPACE)]
        expected = np.bincount(own, minlength=len(centres)) * vectors / len(sample)
        return cls(centres, books, np.ceil(np.maximum(expected, 1) / CHUNK).astype(int),
                   stored.dtype)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each lies from what its code stands for."""
        codes = np.empty((len(rest), len(self.codebooks)), np.uint8)
        error = np.zeros(len(rest))
        for s, book in enumerate(self.codebooks):
            part = rest[:, s * SUBSPACE:(s + 1) * SUBSPACE]
            codes[:, s] = _nearest(part, book)
            error += ((part - book[codes[:, s]]) ** 2).sum(1)
        return codes, np.sqrt(error)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distance of each residual to each code, summed from lookup tables."""
        total = np.zeros((len(rest), len(codes)), np.float32)
        for s, book in enumerate(self.codebooks):
            table = _squared(rest[:, s * SUBSPACE:(s + 1) * SUBSPACE], book).astype(np.float32)
            total += np.take(table, codes[:, s], axis=1)
        return total

    def probes(self, rows: np.ndarray, own: np.ndarray, radius: float) -> np.ndarray:
        """Which lists each row probes: its own, and those beyond a plane within radius / 2."""
        squared = _squared(rows, self.centres)
        ahead = squared - squared[np.arange(len(rows)), own][:, None]
        apart = np.sqrt(np.maximum(_squared(self.centres, self.centres), 0))[own]
        return ahead <= radius * apart + _SLACK


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of extremes overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors, which rows have it and their matrix."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _matrix(column.take(pa.array(rows)))


def _binary(rows: np.ndarray, i: np.ndarray, used: np.ndarray | None = None) -> pa.Array:
    """The bytes of rows ``i``; empty where they are not used."""
    data = pa.array([row.tobytes() for row in rows] + [b""], pa.binary())
    return data.take(pa.array(i if used is None else np.where(used, i, len(rows))))


def _route(batches: Iterator[pa.RecordBatch], indexes: dict[int, Index],
           radius: float) -> Iterator[pa.RecordBatch]:
    """Each vector once for every list it probes and every block of that list it meets.

    A list of c chunks is c x c blocks of members against queries: a member goes to all
    blocks of its row and a query to all of its column.
    """
    for whole in batches:
        for start in range(0, len(whole), 2048):
            batch = whole.slice(start, 2048)
            for places, stored in _by_length(batch.column(2)):
                index = indexes[stored.shape[1]]
                node, copies = (batch.column(i).to_numpy()[places] for i in (0, 1))
                rows = _unit(stored.astype(float))
                own = _nearest(rows, index.centres)
                codes, error = index.encode(rows - index.centres[own])
                probes = index.probes(rows, own, radius)
                packed = np.packbits(probes, axis=1)
                out = []
                for i, lists in enumerate(probes):
                    for where in np.flatnonzero(lists):
                        chunks = int(index.chunks[where])
                        mine = int(node[i]) % chunks
                        at_home = where == own[i]
                        blocks = {(m, mine, False) for m in range(chunks)}
                        if at_home:
                            blocks |= {(mine, q, True) for q in range(chunks)}
                        out += [(where, m, q, home, i) for m, q, home in blocks]
                where, members, queries, home, i = (np.array(c) for c in zip(*out))
                size = np.full(len(i), stored.shape[1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(size, pa.int32()), pa.array(where, pa.int32()),
                    pa.array(members, pa.int32()), pa.array(queries, pa.int32()),
                    pa.array(home.astype(bool)),
                    pa.array(node[i]), pa.array(copies[i]),
                    pa.array(own[i], pa.int32()), _binary(packed, i, home), _binary(stored, i),
                    _binary(codes, i, home), pa.array(error[i])],
                    names=[c.split()[0] for c in ROUTED.split(", ")])


def _compare(block: pa.Table, indexes: dict[int, Index], threshold: float,
             radius: float) -> pa.Table:
    """Links of a block's queries: how many each has, and enough of them to connect all."""
    index = indexes[block["size"][0].as_py()]
    home = block["at_home"].to_numpy()
    node, copies, error = (block[c].to_numpy() for c in ("node", "copies", "error"))
    stored = np.frombuffer(b"".join(block["vector"].to_pylist()), index.kind)
    rows = _unit(stored.reshape(len(node), -1).astype(float))
    m, q = np.flatnonzero(home), np.flatnonzero(~home)
    if not len(m) or not len(q):
        return _links([])
    codes, probes = (np.frombuffer(b"".join(block[c].to_pylist()), np.uint8).reshape(len(m), -1)
                     for c in ("codes", "probes"))
    own = block["own"].to_numpy()
    probes = np.unpackbits(probes, axis=1).astype(bool)
    centre = index.centres[block["list"][0].as_py()]
    reach = ((radius + error[m]) ** 2 + _SLACK).astype(np.float32)
    found: list[tuple[int, int, int]] = []  # node, links, a linked node
    root = np.arange(len(m))
    for start in range(0, len(q), _QUERIES_AT_ONCE):
        some = q[start:start + _QUERIES_AT_ONCE]
        near = index.distances(rows[some] - centre, codes) <= reach
        near &= node[some][:, None] != node[m]
        left, right = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        linked = near[np.ix_(left, right)]
        linked &= rows[some[left]] @ rows[m[right]].T >= threshold
        for i in np.flatnonzero(linked.any(1)):
            to = right[linked[i]]
            found.append((node[some[left[i]]], copies[m[to]].sum(), node[m[to[0]]]))
            groups = np.unique(root[to])
            if len(groups) > 1:
                found += [(node[m[g]], 0, node[m[groups[0]]]) for g in groups[1:]]
                root[np.isin(root, groups)] = groups[0]
        # Members that do not probe the query's list would never count the pair themselves.
        linked &= ~probes[np.ix_(right, own[some[left]])].T
        for j in np.flatnonzero(linked.any(0)):
            finders = some[left[linked[:, j]]]
            found.append((node[m[right[j]]], copies[finders].sum(), node[finders[0]]))
    return _links(found)


def _links(found: list[tuple[int, int, int]]) -> pa.Table:
    columns = list(zip(*found)) or [[], [], []]
    return pa.table({name: pa.array(np.array(c, np.int64))
                     for name, c in zip(("node", "links", "other"), columns)})


def near_duplicate_embeddings(vectors: DataFrame, threshold: float, id_column: str = "vec_id",
                              vector_column: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one length are linked if their cosine is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable over links, and that vector is kept. Vectors that are NULL, empty or zero, or that hold NULL or
    non-finite components, link with nothing. Copies of one vector are compared once. An
    empty table gives no rows.
    """
    vector = F.col("v")
    valid = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)
    keys = (F.xxhash64("v"), F.xxhash64(F.lit(1), "v"))
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"),
                          F.col(vector_column).alias("v")).select(
        "vec_id", "v", F.when(valid, keys[0]).alias("k1"), F.when(valid, keys[1]).alias("k2"))
    distinct = checkpointed(
        rows.where("k1 is not null").groupBy("k1", "k2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("v").alias("v")))
    totals = dict(distinct.groupBy(F.size("v")).count().collect())
    if not totals:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("v").toArrow()
    sampled = {m.shape[1]: m for _, m in _by_length(sample["v"].combine_chunks())}
    kind = next(iter(sampled.values())).dtype
    # A length too rare for the sample gets a single list, around any vector.
    indexes = {size: Index.fit(sampled.get(size, np.ones((1, size), kind)), total)
               for size, total in totals.items()}
    sent = vectors.sparkSession.sparkContext.broadcast(indexes)
    radius = math.sqrt(max(0.0, 2 - 2 * threshold))
    found = checkpointed(
        distinct.select("node", "copies", "v")
        .mapInArrow(lambda it: _route(it, sent.value, radius), ROUTED)
        .groupBy("size", "list", "members", "queries")
        .applyInArrow(lambda block: _compare(block, sent.value, threshold, radius),
                      "node bigint, links bigint, other bigint"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "other"))
    nodes = (distinct.select("k1", "k2", "node", "copies").join(links, "node", "left")
             .join(components, "node", "left")
             .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.drop("v").join(nodes, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
