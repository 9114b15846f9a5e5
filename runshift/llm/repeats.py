"""Repeated passages: every byte that lies in a long string occurring more than once.

A text of n bytes has a suffix at each byte, and a string of ``length`` bytes repeats where
two suffixes share that many leading bytes. Sorting all suffixes of a corpus would move many
times its size, so most are settled beforehand, without losing any:

1. Anchors. Each string of ``length`` bytes has an anchor: among the shorter grams inside
   it, the one of smallest hash. Equal strings have equal anchors. Neighbouring strings
   mostly share theirs, so there is one anchor for about fifty bytes of text. A string
   whose anchor occurs once is unique.
2. Stretches. All strings of one anchor cover one stretch of text. Where the whole stretch
   occurs again, so do all its strings.
3. What is left lies around the ends of repeated passages. These suffixes are
   range-partitioned by their leading bytes at sampled splitters, each bucket is sorted by
   leading bytes and then by a fingerprint of the whole string, and neighbours are compared,
   across the bounds of buckets too. One passage shared by very many texts may therefore
   spread over many buckets.

Strings can be measured in words instead of bytes. A text is then a sequence of fingerprints
of its words, and all of the above holds for words as it does for bytes. White space between
words does not matter, and each Chinese or Japanese character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.llm.staging import checkpointed

PIECE = 1 << 20
GRAM_SHARE = 0.75
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_SPACE = re.compile(rb"\s")
SETTLED, PARTNER, OPEN = 0, 1, 2  # what is known of a stretch; a partner is settled itself


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and powers of a base and of its inverse."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 258, np.uint64)
    base = int(values[256]) | 1
    tables = [np.ones(4 * PIECE, np.uint64) for _ in range(2)]
    for table, factor in zip(tables, (base, pow(base, -1, 1 << 64)), strict=True):
        table[1:] = np.uint64(factor)
        np.cumprod(table, out=table)
    return values[:256], *tables


class Hashes:
    """Fingerprints of any substring of some bytes or words, from running sums."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        terms = values[data] if data.dtype == np.uint8 else data
        np.cumsum(terms * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))

    def every(self, size: int) -> np.ndarray:
        """Of the substring of this size at each place."""
        places = len(self.sums) - size
        found = (self.sums[size:] - self.sums[:-size]) * self.inverse[:places]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 texts laid end to end begin and end."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    parted = np.append(True, space[:-1])
    parted[ends[ends < len(data)]] = True
    single = (data >= 0xE3) & (data <= 0xE9)  # first of three bytes, U+3000 to U+9FFF
    parted |= single
    parted[3:] |= single[:-3]
    first = parted & ~space
    return np.flatnonzero(first), np.flatnonzero(~space & np.append((first | space)[1:], True)) + 1


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of texts laid end to end, and the ends of the texts."""
    data, ends = _joined(texts)
    start, end = word_bounds(data, ends)
    return Hashes(data).of(start, end), np.searchsorted(start, ends)


def _blocks(text: bytes) -> Iterator[bytes]:
    """A long text in parts of about a PIECE that cut no word; only one longer than a PIECE
    is cut itself."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE, at + 2 * PIECE)
        end = space.start() if space else at + 2 * PIECE
        yield text[at:end]
        at = end


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` keys."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:])


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last string, anchor, anchor's hash and stretch's hash, for every anchor of
    texts laid end to end. ``ends`` are the ends of the texts."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    gram = int(length * GRAM_SHARE)
    hashes = Hashes(data)
    grams = hashes.every(gram)
    keys = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_smallest(keys, length - gram + 1) & _LOW).astype(np.int64)
    text_end = np.repeat(ends, np.diff(ends, prepend=0))[:len(anchor)]
    whole = np.arange(length, length + len(anchor)) <= text_end
    change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (text_end[1:] != text_end[:-1])
                            | (whole[1:] != whole[:-1])) + 1
    first, last = np.append(0, change), np.append(change, len(anchor)) - 1
    first, last = first[whole[first]], last[whole[first]]
    at = anchor[first]
    around = hashes.of(first, last + length) ^ (at - first).astype(np.uint64)
    return first, last, at, grams[at], around


def _pieces(batches: Iterator[pa.RecordBatch], length: int,
            words: bool) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Texts laid end to end, about a PIECE at a time: rows and base offsets, bytes or words,
    ends. Longer texts are cut at fixed places, overlapping so that no string is lost."""
    joined = _words if words else _joined
    held: list[tuple] = []
    data: list[bytes] = []
    size = 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            text = row[1].as_py()
            if words and len(text) > PIECE:
                whole = np.concatenate([_words([block])[0] for block in _blocks(text)])
                for base in range(0, max(len(whole) - length + 1, 1), PIECE):
                    part = whole[base:base + PIECE + length - 1]
                    yield [(row, base)], part, np.array([len(part)])
                continue
            for base in range(0, max(len(text) - length + 1, 1), PIECE):
                part = text[base:base + PIECE + length - 1] if len(text) > PIECE else text
                held.append((row, base))
                data.append(part)
                size += len(part)
                if size >= PIECE:
                    yield held, *joined(data)
                    held, data, size = [], [], 0
    if held:
        yield held, *joined(data)


def _joined(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data])


def _anchors(batches: Iterator[pa.RecordBatch], length: int,
             words: bool) -> Iterator[pa.RecordBatch]:
    for held, data, ends in _pieces(batches, length, words):
        first, last, _, grams, around = stretches(data, ends, length)
        owner = np.searchsorted(ends, first, "right")
        base = np.array([b for _, b in held]) - np.append(0, ends[:-1])
        keys = np.array([row[0].as_py() for row, _ in held], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (keys[owner], first + base[owner], last + base[owner],
                                   grams.view(np.int64), around.view(np.int64))],
            names=["key", "first", "last", "gram", "around"])


def _open_suffixes(batches: Iterator[pa.RecordBatch], length: int,
                   words: bool) -> Iterator[pa.RecordBatch]:
    """The suffixes that only a comparison can settle, and their settled partners."""
    for held, data, ends in _pieces(batches, length, words):
        first, last, *_ = stretches(data, ends, length)
        begins = np.append(0, ends[:-1])
        owner = np.searchsorted(ends, first, "right")
        state = np.full(len(first), -1)
        for i, (row, base) in enumerate(held):
            own = slice(*np.searchsorted(owner, (i, i + 1)))
            known = row[2].values
            where = known.field("first").to_numpy() - base + begins[i]
            order = np.argsort(where)
            places = np.searchsorted(where[order], first[own])
            hit = places < len(where)
            hit[hit] = where[order][places[hit]] == first[own][hit]
            state[own][hit] = known.field("state").to_numpy()[order][places[hit]]
        use = np.flatnonzero(state > SETTLED)
        count = (last - first + 1)[use]
        place = np.repeat(first[use] - np.cumsum(count) + count, count) + np.arange(count.sum())
        owner = np.repeat(owner[use], count)
        if words:
            lead = (data[place] >> np.uint64(32)).astype(np.uint32)
        else:
            lead = np.zeros(len(place), np.uint32)
            for byte in range(4):
                lead = (lead << np.uint32(8)) | data[place + byte]
        keys = np.array([row[0].as_py() for row, _ in held], np.int64)
        base = np.array([b for _, b in held]) - begins
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (
                lead.view(np.int32), Hashes(data).of(place, place + length).view(np.int64),
                keys[owner], place + base[owner], np.repeat(state[use] == OPEN, count))],
            names=["lead", "mark", "key", "place", "open"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted bucket: suffixes equal to a neighbour, and the first and last as edges."""
    names = ["lead", "mark", "key", "place", "open"]
    held: pa.RecordBatch | None = None  # the last row, whose next neighbour is yet to come
    same_before = started = False

    def chosen(batch: pa.RecordBatch, equal: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        take = (equal & batch["open"].to_numpy(zero_copy_only=False)) | edge
        found = batch.append_column("equal", pa.array(equal)).append_column(
            "edge", pa.array(edge))
        return found.filter(pa.array(take))

    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch.select(names)]).combine_chunks(
            ).to_batches()[0]
        lead, mark = batch["lead"].to_numpy(), batch["mark"].to_numpy()
        same = (lead[1:] == lead[:-1]) & (mark[1:] == mark[:-1])
        equal = np.append(same_before, same) | np.append(same, False)
        edge = np.zeros(len(batch), bool)
        edge[0] = not started
        # The last row waits for its next neighbour, unless it was an edge of its own.
        if len(batch) > 1:
            yield chosen(batch.slice(0, len(batch) - 1), equal[:-1], edge[:-1])
            started = True
            same_before = bool(same[-1])
        held = batch.slice(len(batch) - 1)
    if held is not None:
        yield chosen(held, np.array([same_before]), np.array([True]))


def _word_starts(text: bytes) -> np.ndarray:
    starts, at = [], 0
    for block in _blocks(text):
        starts.append(word_bounds(*_joined([block]))[0] + at)
        at += len(block)
    return np.concatenate(starts)


def _cut(batches: Iterator[pa.RecordBatch], length: int, words: bool,
         whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that repeated strings cover. The white space after a word goes
    with it."""
    for batch in batches:
        keys, texts, removed, spans = [], [], [], []
        for key, text, known, places in zip(*batch.columns, strict=True):
            text, known = text.as_py(), known.values
            settled = known.field("state").to_numpy() != OPEN
            single = places.values.to_numpy() if places.is_valid else np.empty(0, np.int64)
            first = np.append(known.field("first").to_numpy()[settled], single)
            last = np.append(known.field("last").to_numpy()[settled], single)
            if not len(first):
                continue
            order = np.argsort(first)
            first, end = first[order], np.maximum.accumulate(last[order] + length)
            begins = np.append(True, first[1:] > end[:-1])
            start, stop = first[begins], end[np.append(begins[1:], True)]
            if words:
                word = np.append(_word_starts(text), len(text))
                start, stop = word[start], word[stop]
            bounds = [0, *np.stack([start, stop], 1).ravel().tolist(), len(text)]
            keys.append(key.as_py())
            rest = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            texts.append(rest.decode(errors="ignore").encode() if whole_characters else rest)
            removed.append(int((stop - start).sum()))
            spans.append(len(start))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(texts, pa.binary()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            names=["key", "rest", "n_removed", "n_spans"])


def _key(id_column: str, text: Column) -> Column:
    """The same for repeated rows, different for different texts under one id."""
    return F.xxhash64(F.col(id_column), text)


def shortened_texts(docs: DataFrame, length: int, id_column: str = "doc_id",
                    text_column: str = "text", whole_characters: bool = False,
                    words: bool = False) -> DataFrame:
    """``key``, ``rest`` (what remains, as bytes), ``n_removed`` and ``n_spans`` of every text
    that loses bytes. With ``whole_characters``, parts of cut characters are left out. With
    ``words``, ``length`` counts words."""
    if length < (4 if words else 16):
        raise ValueError("length must be at least 16 bytes or 4 words")
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(_key(id_column, text).alias("key"), text.cast("binary").alias("text"))
    anchors = texts.mapInArrow(
        lambda it: _anchors(it, length, words),
        "key bigint, first bigint, last bigint, gram bigint, around bigint")
    repeated = checkpointed(anchors.groupBy("gram").count().where("count > 1").select("gram"))
    rows = checkpointed(anchors.join(repeated, "gram"))
    # Of equal stretches among different ones, a single one takes part in the comparison.
    # Equal stretches are counted before anything is grouped by anchor alone, so that a very
    # common anchor is never gathered in one task.
    place = F.xxhash64("key", "first")
    equal = rows.groupBy("gram", "around").agg(F.count("*").alias("copies"),
                                               F.min(place).alias("least"))
    mixed = equal.groupBy("gram").count().where("count > 1").select("gram")
    classes = equal.join(mixed, "gram", "left_semi")
    state = (F.when(F.col("copies").isNull(), SETTLED).when(F.col("copies") == 1, OPEN)
             .when(F.col("least") == place, PARTNER).otherwise(SETTLED))
    known = rows.join(classes, ["gram", "around"], "left").select(
        "key", F.struct("first", "last", state.alias("state")).alias("stretch"))
    listed = known.groupBy("key").agg(F.collect_list("stretch").alias("stretches"))
    # Not saved: the texts are shuffled once, and the last join finds them in place.
    touched = texts.join(listed, "key").dropDuplicates(["key"]).select("key", "text", "stretches")
    order = ["lead", "mark", "key", "place"]
    buckets = (touched.mapInArrow(
        lambda it: _open_suffixes(it, length, words),
        "lead int, mark bigint, key bigint, place bigint, open boolean")
        .repartitionByRange(*order).sortWithinPartitions("lead", "mark"))
    compared = buckets.mapInArrow(_neighbours, "lead int, mark bigint, key bigint, "
                                  "place bigint, open boolean, equal boolean, edge boolean")
    edges = (compared.where("edge").groupBy("lead", "mark")
             .agg(F.collect_set(F.struct("key", "place", "open")).alias("s"))
             .where(F.size("s") > 1).select(F.explode("s").alias("s")).select("s.*"))
    found = (compared.where("equal").select("key", "place", "open").unionByName(edges)
             .where("open").groupBy("key").agg(F.collect_set("place").alias("places")))
    return (touched.join(found, "key", "left").select("key", "text", "stretches", "places")
            .mapInArrow(lambda it: _cut(it, length, words, whole_characters),
                        "key bigint, rest binary, n_removed bigint, n_spans bigint"))


def repeated_passages(docs: DataFrame, length: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256`` of the bytes that remain.

    A byte is removed if a string of ``length`` bytes over it also starts anywhere else, in
    any text. Strings are judged on the input, all copies lose them, and none crosses two
    texts. NULL counts as empty; repeated rows are copies of each other.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), _key(id_column, text).alias("key"),
                       F.octet_length(text).cast("bigint").alias("n_bytes"),
                       F.sha2(text, 256).alias("whole"))
    cut = shortened_texts(docs, length, id_column, text_column).select(
        "key", "n_removed", "n_spans", F.sha2("rest", 256).alias("digest"))
    return rows.join(cut, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.coalesce("digest", "whole").alias("kept_sha256"))


def drop_repeated_passages(docs: DataFrame, length: int, id_column: str = "doc_id",
                           text_column: str = "text", words: bool = False) -> DataFrame:
    """``docs`` with all repeated passages cut out of the text; other columns unchanged.
    A passage has at least ``length`` bytes or, with ``words``, that many words. A character
    that a cut splits is left out whole."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(_key(id_column, text).alias("key"), F.struct("*").alias("row"))
    cut = shortened_texts(docs, length, id_column, text_column, True, words).select(
        "key", "rest")
    own = F.coalesce(F.col("rest").cast("string"), F.col("row")[text_column])
    return rows.join(cut, "key", "left").select(
        *[own.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
