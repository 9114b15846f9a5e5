"""Phrases whose words occur together more often than chance has it, in any amount of text.

Texts are parsed into chunks by their content: a word whose hash says so begins a new chunk,
and each chunk runs on over the first words of the next one, far enough to hold every phrase
that begins in it. No chunk is the beginning of another, and equal passages give equal
chunks wherever they stand. So copies and repeated passages shrink to one entry of a
dictionary with a frequency, and phrases are counted inside the distinct chunks, weighted by
it. What two chunks share is counted in the second one only.

Long phrases are counted where the shorter ones in them are frequent enough. That is known
from a bitmap of hashed phrases of fixed size: a false hit costs time, never a count.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.staging import saved

LONGEST_PHRASE = 5
WORDS_PER_CHUNK = 32
FILTER_BITS = 26
_TEXT_BYTES = 4 << 20
_END = b"."  # stands for every mark that parts a text, and so is in no word
_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")
_DECIMAL = "decimal(38,0)"


class _Words:
    """Some text as word numbers, with an end mark behind each piece."""

    def __init__(self, text: bytes, lang: str):
        found = pa.array(text.split(), pa.binary()).dictionary_encode()
        self.names = found.dictionary
        self.ids = found.indices.to_numpy().astype(np.int64)
        names = self.names.to_pylist()
        self.ends = np.isin(self.ids, [i for i, name in enumerate(names) if name == _END])
        seed = zlib.crc32(lang.encode())
        low = np.fromiter((zlib.crc32(n, seed) for n in names), np.uint64, len(names))
        # The sign of a new chunk is taken from the word alone, whatever its language.
        self.opens = np.fromiter((zlib.crc32(n) % WORDS_PER_CHUNK == 0 for n in names), bool,
                                 len(names))[self.ids] & ~self.ends
        self.hashes = _mixed(low)[self.ids]
        at = np.arange(len(self.ids))
        self.stop = np.minimum.accumulate(np.where(self.ends, at, len(at))[::-1])[::-1]
        self.first = ~self.ends & np.append(True, self.ends[:-1])[:len(at)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)


def phrase_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the phrase of ``width`` words that begins at each word."""
    found = words[:max(0, len(words) - width + 1)]
    for i in range(1, width):
        found = _mixed(found * np.uint64(3) + words[i:len(found) + i])
    return found


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Rows of one language at a time (the first column), a few megabytes of text each."""
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            rows = batch.filter(pc.equal(batch.column(0), lang))
            sizes = np.cumsum(pc.binary_length(rows.column(1)).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // _TEXT_BYTES)) + 1).tolist(), len(rows)]
            for at, to in zip(cuts, cuts[1:]):
                if to > at:
                    yield lang, rows.slice(at, to - at)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _grouped(batches):
        text = (b"\n".join(rows.column(1).to_pylist()) + _END).lower().translate(_MARKS)
        text = text.replace(_END, b" . ")
        words = _Words(text, lang)
        joined = b" ".join(text.split())
        sizes = pc.binary_length(words.names).to_numpy(zero_copy_only=False)[words.ids]
        begins = np.cumsum(sizes + 1) - sizes - 1
        starts = np.flatnonzero(words.first | words.opens)
        following = np.append(starts[1:], len(words.ids))
        # A chunk holds every phrase that begins before the next chunk does.
        stops = np.minimum(words.stop[starts], following + LONGEST_PHRASE - 1)
        chunks = Counter(joined[a:b] for a, b in zip(begins[starts].tolist(),
                                                     (begins[stops] - 1).tolist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(chunks), pa.string()), pa.array(chunks.keys(), pa.binary()),
             pa.array(chunks.values(), pa.int64())], names=["lang", "chunk", "n"])


def chunk_dictionary(docs: DataFrame, text_column: str = "text",
                     lang_column: str = "lang") -> DataFrame:
    """``lang``, ``chunk`` (bytes; words joined by single spaces) and ``n``, how often it was
    parsed. A-Z are lower-cased; a NULL text is empty and a NULL language ``und``."""
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    return (texts.mapInArrow(_parsed, "lang string, chunk binary, n bigint")
            .groupBy("lang", "chunk").agg(F.sum("n").alias("n")))


def count_phrases(chunks: DataFrame, widths: tuple[int, ...], known: np.ndarray | None = None,
                  known_width: int = 1) -> DataFrame:
    """``lang``, ``phrase``, ``width`` and ``f`` for the phrases of these widths.

    With ``known``, a bitmap from :func:`frequent_bits`, phrases that hold a phrase of
    ``known_width`` words outside it are left out.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _grouped(batches):
            words = _Words(b" . ".join(rows.column(1).to_pylist()) + b" .", lang)
            weights = rows.column(2).to_numpy()[np.cumsum(words.ends) - words.ends]
            # Behind the second opening word, phrases belong to the next chunk.
            later = np.cumsum(words.opens & ~words.first)
            own = later == np.maximum.accumulate(np.where(words.first, later, 0))
            starts = np.flatnonzero(own & ~words.ends)
            usable = None
            if known is not None:
                usable = np.append(0, np.cumsum(~_has(known, phrase_hashes(words.hashes,
                                                                          known_width))))
            for width in widths:
                at = starts[words.stop[starts] - starts >= width]
                if usable is not None:
                    at = at[usable[at + width - known_width + 1] == usable[at]]
                if len(at):
                    yield _phrases(words, at, width, weights, lang)

    return chunks.select("lang", "chunk", "n").mapInArrow(
        counted, "lang string, phrase string, width int, f bigint").groupBy(
        "lang", "phrase", "width").agg(F.sum("f").alias("f"))


def _phrases(words: _Words, at: np.ndarray, width: int, weights: np.ndarray,
             lang: str) -> pa.RecordBatch:
    key = words.ids[at]
    for i in range(1, width):
        if i > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(words.names) + words.ids[at + i]
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    sums = np.add.reduceat(weights[at[order]], starts)
    some = at[order[starts]]
    names = [words.names.take(pa.array(words.ids[some + i])) for i in range(width)]
    phrase = pc.binary_join_element_wise(*names, b" ") if width > 1 else names[0]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(some), pa.string()), phrase.cast(pa.string()),
         pa.array(np.full(len(some), width, np.int32)), pa.array(sums)],
        names=["lang", "phrase", "width", "f"])


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_bits(phrases: DataFrame, width: int) -> np.ndarray:
    """A bitmap of 2**FILTER_BITS bits with those set that phrases of ``width`` words hash to."""
    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _grouped(batches):
            words = _Words(b" ".join(rows.column(1).to_pylist()), lang)
            at = phrase_hashes(words.hashes, width)[::width] >> np.uint64(64 - FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64))], names=["at"])

    bit = F.expr("shiftleft(1L, CAST(at & 63 AS INT))")
    rows = (phrases.select("lang", F.col("phrase").cast("binary")).mapInArrow(positions, "at bigint")
            .groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
            .toArrow())  # 2**(FILTER_BITS - 6) rows at most
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, least: int, text_column: str = "text",
                     lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to 5 words that occur ``least`` times or more in their language, and the
    number ``n`` of all words of each language."""
    chunks = saved(chunk_dictionary(docs, text_column, lang_column))
    words = saved(count_phrases(chunks, (1,)))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    enough = F.col("f") >= least
    found = words.where(enough)
    pairs = saved(count_phrases(chunks, (2,), frequent_bits(found, 1), 1).where(enough))
    longer = count_phrases(chunks, tuple(range(3, LONGEST_PHRASE + 1)), frequent_bits(pairs, 2), 2)
    return saved(found.unionByName(pairs).unionByName(longer.where(enough))), totals


def collocations(docs: DataFrame, least: int, top: int, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than they
    would by chance: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the number of occurrences of a phrase of two to five words, at least ``least``. It
    is cut where that explains it best: ``l`` and ``r`` count the parts before and behind the cut,
    ``n`` all words, and the score is the smallest ``floor(1000 * a * n / (l * r))``. A phrase
    that never occurs outside a longer one is left out. Words are parted by spaces and tabs and
    phrases never cross ``.,;:!?`` or line ends. NULL texts are empty and NULL languages count
    as ``und``; repeated rows count each time; an empty table gives no rows.
    """
    found, totals = frequent_phrases(docs, least, text_column, lang_column)
    words = F.split("phrase", " ")
    candidates = found.where("width > 1").select("lang", "phrase", "width", F.col("f").alias("a"),
                                                 words.alias("words"))
    return _ranked(_scored(_independent(candidates), found, totals), top)


def _independent(candidates: DataFrame) -> DataFrame:
    """Without phrases that a longer candidate holds each time they occur."""
    parts = F.expr("""flatten(transform(sequence(2, width - 1), w ->
        transform(sequence(1, width - w + 1), i -> array_join(slice(words, i, w), ' '))))""")
    inside = (candidates.where("width > 2").select("lang", "a", F.explode(parts).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    return (candidates.join(inside, ["lang", "phrase"], "left")
            .where("_longer IS NULL OR _longer < a").drop("_longer"))


def _scored(candidates: DataFrame, found: DataFrame, totals: DataFrame) -> DataFrame:
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.expr("""
        transform(sequence(1, width - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') AS head,
            array_join(slice(words, k + 1, width - k), ' ') AS tail))""")).alias("cut")).select(
        "lang", "phrase", "a", "cut.*")
    heads = found.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = found.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    exact = {c: f"CAST({c} AS {_DECIMAL})" for c in "anlr"}
    score = F.expr(f"CAST(1000 AS {_DECIMAL}) * {exact['a']} * {exact['n']}"
                   f" div ({exact['l']} * {exact['r']})")
    return (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
            .withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "n", "best.score", "best.l", "best.r"))


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    from pyspark.sql import Window

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n",
                    "score"))
