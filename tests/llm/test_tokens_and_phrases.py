"""Speculative encoding, tokenizer alignment and phrase collocations, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runshift.llm import collocations, speculative_bpe, token_alignment
from tests.llm.rows import docs, texts

FOLDER = os.environ["TOKENIZER_DIR"]


def read(name: str) -> str:
    with open(f"{FOLDER}/{name}", encoding="utf-8") as file:
        return file.read()


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def odd_texts() -> list[str]:
    """Made-up texts with runs of spaces, control characters and names of special tokens."""
    rnd = random.Random(7)
    signs = "aab  e\n\t!'s é́中\U0001f600-=1\x1c\xa0▁İΣ"
    return ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 40))) for _ in range(300)] + [
        "a<|endoftext|>b <|startoftext|>", "<s> <0x0A></s>", " lead", "trail ", "a" * 3001,
        " ".join("".join(rnd.choice("aeinrtshho") for _ in range(rnd.randint(1, 25)))
                 for _ in range(2000))]


def test_speculative_ids_equal_the_library(spark):
    definition = read("word_bpe_49k.json")
    own = texts() + odd_texts()
    rows = speculative_bpe.token_digests(docs(spark, own), definition).collect()
    assert len(rows) == len(own) + 1
    tokenizer = Tokenizer.from_str(definition)
    for r in rows:
        ids = tokenizer.encode(own[r.doc_id] or "", add_special_tokens=False).ids
        assert r[1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()),
                         sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_most_guesses_hold_and_the_others_are_merged():
    bpe = speculative_bpe.SpeculativeBpe(read("word_bpe_49k.json"))
    words = ["hello", "unbelievable", "aaaaaaa", "zzzqx", "thethethe"]
    merged = [[t.id for t in bpe.tokenizer.model.tokenize(w)] for w in words]
    wrong = sum(bpe.propose(w) != m for w, m in zip(words, merged, strict=True))
    assert bpe.encode_words(words) == merged
    assert wrong <= bpe.merged < len(words)


def test_merges_out_of_order_are_refused():
    vocab = {"a": 0, "b": 1, "ab": 2, "abb": 3}
    with pytest.raises(ValueError, match="before its parts"):
        speculative_bpe.MergeTable(vocab, [("ab", "b"), ("a", "b")])


def test_galloping_finds_every_overlap():
    rnd = random.Random(3)
    for _ in range(300):
        size = rnd.randint(1, 60)
        short, long = (sorted({*rnd.sample(range(1, size + 1), rnd.randint(0, size)), size})
                       for _ in range(2))
        for end, begun, (first, last, both) in zip(short, [0, *short],
                                                   token_alignment.overlaps(short, long)):
            want = [i for i, (a, b) in enumerate(zip([0, *long], long)) if a < end and b > begun]
            assert (first, last, both) == (want[0], want[-1], end in long)


def aligned_slowly(text: str, a: Tokenizer, b) -> tuple | None:
    """Token numbers, groups and links of one text, by comparing all byte ranges in turn."""
    back = {c: i for i, c in enumerate(token_alignment.byte_characters())}
    left = [(i, bytes(map(back.get, a.id_to_token(i)))) for i in
            a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
              else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if not text or any(b"".join(t for _, t in side) != b" " + text.encode()
                       for side in (left, right)):
        return None
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (left, right)]
    links, groups, begun = [], [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        own = [[i for (i, t), e in zip(side, es) if begun < e <= end]
               for side, es in zip((left, right), ends)]
        groups.append("|".join(",".join(map(str, ids)) for ids in own))
        spans = [[(i, e - len(t), e) for (i, t), e in zip(side, es) if begun < e <= end]
                 for side, es in zip((left, right), ends)]
        links += [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e]
        begun = end
    return len(left), len(right), groups, links


def test_alignment_reads_each_text_once(spark):
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    read_rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read_rows.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame([(1, "made-up words"), (2, "more, and more")],
                                  "doc_id long, text string").mapInArrow(
        counted, "doc_id long, text string")
    assert token_alignment.align_tokenizers(table, read("byte_bpe_50k.json"), model).count() == 2
    assert read_rows.value == 2


@pytest.mark.parametrize("hot_pairs", [1 << 20, 30])
def test_alignment_equals_comparing_all_ranges(spark, hot_pairs, monkeypatch):
    definition = read("byte_bpe_50k.json")
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    own = [t for t in texts() if not t or len(t) < 10_000] + odd_texts()
    table = docs(spark, own)
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    slow = [aligned_slowly(t or "", a, b) for t in own]
    copies = Counter(r.doc_id for r in table.select("doc_id").collect())
    counts = Counter()
    for i, found in enumerate(slow):
        for link in found[3] if found else []:
            counts[link] += copies[i]
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    got = token_alignment.align_tokenizers(table, definition, model, hot_pairs=hot_pairs).collect()
    assert len(got) == len(own) + 1
    for r in got:
        found = slow[r.doc_id]
        assert r[1:] == ((0,) * 6 + ("",) if found is None else (
            found[0], found[1], len(found[2]), len(found[3]),
            sum(counts[k] == most[k[1]] for k in found[3]), sum(counts[k] for k in found[3]),
            sha(";".join(found[2]))))


def phrases_slowly(rows: list[tuple[str | None, str | None]], least: int) -> list[tuple]:
    f, n, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6)
                                    for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        some = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in some.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if a >= counts[p[i:i + k]]}
        scored = []
        for p in some.keys() - inside:
            score, k = min((1000 * some[p] * n[lang] // (counts[p[:k]] * counts[p[k:]]), k)
                           for k in range(1, len(p)))
            scored.append((-score, -some[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, n[lang], -score) for
                  i, (score, a, p, left, right) in enumerate(sorted(scored), 1)]
    return found


def test_collocations_equal_counting_every_phrase(spark):
    rnd = random.Random(2)
    words = ["of", "the", "THE", "a", "é", "中", "x1", "New", "York", "City", "\x1c", "."]
    odd = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 80))) for _ in range(60)]
    odd += ["New York City, of the\tnew  york city!"] * 30 + ["same " * 300, None, "", "?!"]
    rows = [(t, (None, "en", "und", "fr")[i % 4]) for i, t in enumerate(odd)]
    table = spark.createDataFrame([(t, lang, "clash") for t, lang in rows],
                                  "text string, lang string, phrase string").repartition(3)
    got = [tuple(r) for r in collocations.collocations(table, 5, 10_000).collect()]
    want = phrases_slowly(rows, 5)
    assert len(want) > 100 and sorted(got) == sorted(want)
    best = [tuple(r) for r in collocations.collocations(table, 5, 3).collect()]
    assert sorted(best) == sorted(r for r in want if r[1] <= 3)


def test_scores_beyond_64_bits_are_exact(spark):
    n, a, left, right = 9 * 10**15, 3 * 10**11 + 1, 5 * 10**11 + 7, 4 * 10**11 + 3
    found = spark.createDataFrame([("en", "p", left), ("en", "q", right)],
                                  "lang string, phrase string, f long")
    one = spark.createDataFrame([("en", "p q", 2, a, ["p", "q"])],
                                "lang string, phrase string, width int, a long, words array<string>")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert collocations._scored(one, found, totals).first().score == 1000 * a * n // (left * right)


def test_chunks_are_counted_once_and_copies_share_them(spark):
    text = " ".join(f"w{i % 97}" for i in range(4000))
    table = spark.createDataFrame([(text, "en")] * 20, "text string, lang string")
    chunks = collocations.chunk_dictionary(table)
    held = chunks.agg(F.sum(F.length("chunk"))).first()[0]
    assert held < 2 * len(text)  # not twenty times
    counts = collocations.count_phrases(chunks, (1, 5)).groupBy("width").agg(F.sum("f")).collect()
    assert dict(map(tuple, counts)) == {1: 20 * 4000, 5: 20 * 3996}


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    assert speculative_bpe.token_digests(none, read("word_bpe_49k.json")).count() == 0
    assert token_alignment.align_tokenizers(none, read("byte_bpe_50k.json"), model).count() == 0
    assert collocations.collocations(none, 1, 10).count() == 0
