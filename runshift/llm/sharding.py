"""Shards of near-equal size that keep rows of equal text together.

Groups of equal texts are put in the order of a 64-bit hash of their text, and the ordered
list is cut into contiguous shards. The capacity is the smallest for which a greedy pass
fits everything into the wanted number of shards; binary search finds it. A group larger
than a fair share is a shard of its own.

The search needs running totals over the order, not the groups themselves. It starts from
the sums of a few thousand hash ranges and divides only the ranges that a cut may fall
into, until taking ranges whole no longer changes the answer. The capacity is therefore
exact, while what leaves Spark depends on the number of shards and not on the table.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runshift.llm.staging import checkpointed

ROW_BYTES = 16
RANGE_BITS = 14
SPLIT_BITS = 6
SLOT_BUCKETS = 256


class Ranges:
    """Ordered hash ranges: start, width in bits, bytes and number of groups."""

    def __init__(self, units: list[tuple[int, int, int, int]]):
        self.units = sorted(units)
        self.ends = []
        total = 0
        for unit in self.units:
            total += unit[2]
            self.ends.append(total)
        self.total = total

    def reach(self, start: int, capacity: int, hopeful: bool) -> int:
        """How far a shard from ``start`` gets: to the end of a range or, if hopeful, to
        any point inside a range of several groups."""
        goal = start + capacity
        if goal >= self.total:
            return self.total
        at = bisect_right(self.ends, goal)
        if hopeful and self.units[at][3] > 1:
            return goal
        return max(start, self.ends[at - 1] if at else 0)

    def fits(self, capacity: int, shards: int, hopeful: bool) -> bool:
        end = 0
        for _ in range(shards):
            end = self.reach(end, capacity, hopeful)
        return end >= self.total

    def smallest_capacity(self, shards: int, hopeful: bool) -> int:
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.fits(middle, shards, hopeful):
                high = middle
            else:
                low = middle + 1
        return low

    def open_ranges(self, shards: int, low: int, high: int) -> set[int]:
        """Ranges of several groups in which a shard may end at a capacity in [low, high]."""
        found, first, last = set(), 0, 0
        for _ in range(shards):
            start, stop = (bisect_right(self.ends, x) for x in (first + low, last + high))
            found.update(i for i in range(start, min(stop + 1, len(self.units)))
                         if self.units[i][3] > 1)
            first, last = self.reach(first, low, False), self.reach(last, high, True)
        return found

    def cuts(self, shards: int, capacity: int) -> list[int]:
        """The last hash of each shard but the last. No shard exceeds the capacity; within
        that, each takes an even part of what is left."""
        latest_start, start = [self.total], self.total
        for _ in range(shards - 1):  # from the right: where the last k shards can begin
            at = bisect_right(self.ends, max(-1, start - capacity - 1))
            start = min(start, self.ends[at]) if start > capacity else 0
            latest_start.append(start)
        result, end = [], 0
        for left in range(shards, 1, -1):
            fair = end + (self.total - end) // left
            at = bisect_right(self.ends, fair)
            near = [self.ends[i] for i in (at - 1, at) if 0 <= i < len(self.ends)]
            best = min(near, key=lambda x: abs(x - fair), default=end)
            end = min(max(best, latest_start[left - 1], end), self.reach(end, capacity, False))
            at = bisect_right(self.ends, end) - 1
            result.append(self.units[at][0] + (1 << self.units[at][1]) - 1 if at >= 0
                          else -(1 << 63))
        return result


def _sums(groups: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
    rows = groups.groupBy(F.shiftright("mark", bits).alias("part")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("many")).collect()
    return [(r["part"] << bits, bits, r["bytes"], r["many"]) for r in rows]


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """The last ``mark`` of each shard but the last, for ``groups`` of (mark, bytes)."""
    ranges = Ranges(_sums(groups, 64 - RANGE_BITS))
    while ranges.total:
        low, high = (ranges.smallest_capacity(shards, hopeful) for hopeful in (True, False))
        if low == high:
            return ranges.cuts(shards, high)
        opened = ranges.open_ranges(shards, low, high)
        units = [u for i, u in enumerate(ranges.units) if i not in opened]
        for bits in {ranges.units[i][1] for i in opened}:
            parts = [ranges.units[i][0] >> bits for i in opened if ranges.units[i][1] == bits]
            inside = groups.where(F.shiftright("mark", bits).isin(parts))
            units += _sums(inside, max(0, bits - SPLIT_BITS))
        ranges = Ranges(units)
    return []


def large_groups(groups: DataFrame, shards: int) -> list[int]:
    """Marks of the groups that exceed a fair share of what the other groups leave."""
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    alone = []
    for row in groups.orderBy(F.desc("bytes"), "mark").limit(shards - 1).collect():
        if row["bytes"] * (shards - len(alone)) <= total:
            break
        alone.append(row["mark"])
        total -= row["bytes"]
    return alone


def _shard_of(mark: Column, bounds: list[int], alone: list[int], shards: int) -> Column:
    shard = F.lit(0)
    for bound in bounds:
        shard = shard + (mark > F.lit(bound)).cast("int")
    for at, value in enumerate(alone):
        shard = F.when(mark == F.lit(value), F.lit(shards - 1 - at)).otherwise(shard)
    return shard


def shard_by_bytes(docs: DataFrame, shards: int, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (its place in the shard, without gaps from 0).

    A document's size is its text's UTF-8 bytes plus 16. A NULL text counts as an empty
    one. Rows of equal text share a shard, repeated rows too; each row has its own slot.
    With fewer groups than shards some shards stay empty, and an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("mark"))
    groups = checkpointed(rows.groupBy("mark").agg(F.sum("size").alias("bytes")))
    alone = large_groups(groups, shards)
    rest = groups.where(~F.col("mark").isin(alone)) if alone else groups
    bounds = shard_bounds(rest, shards - len(alone))
    placed = rows.select("doc_id", "size", "text_crc32",
                         _shard_of(F.col("mark"), bounds, alone, shards).alias("shard"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).alias("bucket"))
    # A shard may hold a third of all rows: they are numbered in buckets, one after another.
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket")
    starts = counts.select("shard", "bucket", (F.sum("n").over(before) - F.col("n")).alias("start"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "bucket"])  # at most shards x SLOT_BUCKETS rows
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).cast("bigint").alias("slot")))
