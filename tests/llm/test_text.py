"""Tokenising, packing, sharding, main text and the two classifiers."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runshift.llm import byte_bpe, labelled, main_text, packing, quality, sharding, toxicity
from tests.llm.rows import docs, texts

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_matches_the_ranks_and_decodes(spark, bpe):
    rnd = random.Random(5)
    odd = ["".join(rnd.choice("aab  e\n\t!'s é́中\U0001f600-=1\x1c\xa0")
                   for _ in range(rnd.randint(0, 40))) for _ in range(400)]
    table = docs(spark, texts() + odd + ["a" * 3001, "<|endoftext|>"])
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={t: i for i, t in enumerate(bpe.tokens)})
    rows = table.select("text", bpe.encode()("text").alias("ids")).select(
        "text", "ids", bpe.decode()("ids").alias("data"), bpe.starts()("ids").alias("starts"))
    for r in rows.collect():
        text = r.text or ""
        assert r.ids == reference.encode_ordinary(text)
        assert bytes(r.data) == text.encode()
        assert r.starts == reference.decode_with_offsets(r.ids)[1]
    digests = byte_bpe.token_digests(table, bpe).where("doc_id = 0").first()
    ids = reference.encode_ordinary(texts()[0])
    assert digests[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                           hashlib.sha256(texts()[0].encode()).hexdigest())


def test_packing_places_every_token_once(spark):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    own = texts() + ["<|endoftext|> İstanbul\x1cΣ"]
    table = docs(spark, own)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
           for i, t in enumerate(own)}
    pieces = packing.pack_documents(table.dropDuplicates(["doc_id"]), definition, 1,
                                    block_tokens=20_000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        own_ids = ids[p.doc_id]
        assert p.doc_tokens == len(own_ids)
        part = np.array(own_ids[p.start:p.start + p.length], "<u4").tobytes()
        assert p.ids_crc32 == zlib.crc32(part)
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert by_doc.keys() == ids.keys()
    for groups in (by_doc, by_sequence):
        for parts in groups.values():
            ends = np.cumsum([n for _, n in sorted(parts)])
            assert [s for s, _ in sorted(parts)] == [0, *ends[:-1]]
    assert max(sum(n for _, n in parts) for parts in by_sequence.values()) <= 2048


@pytest.mark.parametrize("lengths", [[1100] * 50, [5] * 999, [2048, 1, 2047], [], [700] * 3,
                                     list(range(1, 3000, 7))])
def test_windows_are_nearly_full(lengths):
    sequences, over = packing.pack(lengths)
    filled = [sum(p[0] for p in s) for s in sequences]
    assert sum(filled) + sum(p[0] for p in over) == sum(lengths)
    assert all(n in packing.WINDOWS or n > 2048 - packing.LEAST_CUT for n in filled)
    assert sum(p[0] for p in over) < 4 * 256


def best_capacity(sizes: list[int], shards: int) -> int:
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
        capacity += 1


def test_shard_bounds_are_minimax(spark):
    rnd = random.Random(8)
    marks = sorted(rnd.getrandbits(64) - 2 ** 63 for _ in range(3000))
    marks[1000:1400] = range(marks[1000], marks[1000] + 400)  # many groups in one hash range
    sizes = [rnd.randint(1, 50) for _ in marks]
    groups = spark.createDataFrame(list(zip(marks, sizes)), "mark long, bytes long")
    bounds = sharding.shard_bounds(groups, 7)
    filled = np.bincount(np.searchsorted(bounds, marks), sizes, 7)
    assert filled.max() == best_capacity(sizes, 7)
    assert filled.min() > 0.9 * filled.max()


def test_shards_keep_copies_together(spark):
    table = docs(spark)
    found = sharding.shard_by_bytes(table, 5).collect()
    assert len(found) == table.count()
    slots, shards = defaultdict(list), defaultdict(set)
    text = {r.doc_id: r.text or "" for r in table.collect()}
    for r in found:
        slots[r.shard].append(r.slot)
        shards[text[r.doc_id]].add(r.shard)
        data = text[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values()) and set(slots) <= set(range(5))
    assert sharding.shard_by_bytes(table.limit(0), 5).count() == 0


# Pages made up for the test; the first two mark their main text and teach the weights.
PAGES = [
    "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>One "
    "title</h1><p>Some   words &amp; more\nwords of a text.<p>Unclosed <b>bold</b>ly</article>"
    "<footer>Terms of use</footer></body></html>",
    "<body><div class='ad'>Buy this now</div><main><p>Long text with many plain words in it."
    "<script>var t='</p>';</script></main><div><a href=x>Link</a><a href=y>Link</a></div>",
    "<div id=menu>Start News Sport</div><div><p>The <a href=z>linked</a> story goes on and on for "
    "a while here.</p><form>Your name</form><p>It ends<br>now, after a few more plain words.</p></div>"
    "<div class='comments'><p>I am a reader and this is my comment on it.</p></div>",
    None, "", "<p", "plain text only", "<!-- <p>never closed",
]
MAIN = ["One title\nSome words & more words of a text.\nUnclosed boldly",
        "Long text with many plain words in it.",
        "The linked story goes on and on for a while here.\nIt ends now, after a few more plain words.",
        "", "", "<p", "plain text only", ""]


BODY = "<p>" + "Plain words of an article that goes on. " * 8 + "</p>"


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize("end,text", [
    ("<ul>" + "<li>one</li>" * 5 + "</ul>", "one\none\none\none\none"),
    ("<table><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></table>", "a\nb\nc"),
    ("<figure><img src=x></figure><p>Short end.</p>", "Short end.")])
def test_an_article_keeps_its_end(wrapper, end, text):
    page = (f"<html><body><nav><a href=/>Home</a></nav><{wrapper}><h1>T</h1>{BODY}{end}"
            f"</{wrapper}><footer>foot</footer></body></html>")
    found = main_text.main_text(page, main_text.weights({}))
    assert found.endswith("goes on.\n" + text) and "Home" not in found and "foot" not in found


@pytest.mark.parametrize("junk", ["<a ", "<script>", "<!-- ", "<a '", "<"])
def test_broken_pages_take_little_time(junk):
    begun = time.process_time()
    main_text.main_text(BODY + junk * (1_000_000 // len(junk)), main_text.weights({}))
    assert time.process_time() - begun < 5


def test_main_text(spark):
    pages = spark.createDataFrame([(i, "u", p, "t") for i, p in enumerate(PAGES)],
                                  "page_id long, url string, html string, text string")
    found = main_text.extract_main_text(pages).orderBy("page_id").collect()
    assert [r.text for r in found] == MAIN
    assert [r.n_chars for r in found] == [len(t) for t in MAIN]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ["has-sidebar", "comments-open", "elementor-widget"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_a_wrapper_named_like_an_aside_keeps_its_text(wrapper, inner):
    page = (f"<body><div class='{wrapper}'><{inner}><p>The whole story of this page is told in "
            f"these plain words.</p></{inner}><div class='sidebar'><p>Read this too</p></div></div>"
            "<div class='widget'><p>And buy that</p></div></body>")
    assert main_text.main_text(page, main_text.weights({})) == (
        "The whole story of this page is told in these plain words.")


@pytest.fixture(scope="module")
def judged(spark):
    """Documents made up for the test: shouted ones are of low quality, rude ones toxic."""
    rnd = random.Random(6)
    words = ["river", "stone", "walks", "quiet", "letter", "green", "under", "seven", "paper"]
    rows, labels = [], []
    for i in range(600):
        text = [rnd.choice(words) for _ in range(rnd.randint(5, 80))]
        rude, shouted = i % 4 == 0, i % 5 == 0
        if rude:
            text[rnd.randrange(len(text))] = rnd.choice(["fool", "fools", "foolish"])
            if i % 8:
                text.append("gay")  # named more often in rude texts than in others
        joined = " ".join(text)
        rows.append((i, joined.upper() + "!!!" if shouted else joined))
        labels.append((i, int(not shouted), int(rude)))
    return (spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string"),
            spark.createDataFrame([*labels, (None, 1, 1), (902, None, None)],
                                  "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("model, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_hold_up_on_rows_they_never_saw(spark, judged, model, label):
    table, labels = judged
    held_out = labelled.in_fold(F.col("doc_id"), 3, 1)
    trained = model.train(table, labels, held_out)
    score = getattr(model, f"score_{label if label == 'quality' else 'toxicity'}")
    rows = table.select("doc_id", held_out.alias("h"), score(table, trained).alias("score"))
    assert rows.where("score is null or score < 0 or score > 1").count() == 0
    right = rows.where("h").join(labels, "doc_id").agg(
        F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0]
    assert right > 0.95
    # Without labels there is a model too.
    assert 0 <= table.select(score(table, model.train(table, labels.limit(0), held_out))
                             ).first()[0] <= 1


def test_name_swaps_are_the_differences_between_whole_versions():
    found = {"women", "womenfolk", "muslim", "muslims", "walk", "old"}
    versions = [found - {term} | other
                for kind in toxicity.IDENTITY_TERMS.values() for term in kind if term in found
                for other in (set(), *({o} for o in kind if o not in found))]
    own = toxicity.marks(found)
    whole = [(own - toxicity.marks(v), toxicity.marks(v) - own) for v in versions]

    def in_order(swaps):
        return sorted((sorted(lost), sorted(gained)) for lost, gained in swaps)

    assert in_order(toxicity.name_swaps(found)) == in_order(whole)
    assert toxicity.name_swaps({"walk", "river"}) == toxicity.name_swaps(set()) == []


def test_toxicity_ignores_who_is_named(judged):
    table, labels = judged
    trained = toxicity.train(table, labels, F.lit(False))
    neutral = trained.score("the gay walks under green paper")
    assert neutral < 0.5 and abs(neutral - trained.score("the lesbian walks under green paper")) < 0.1
    assert trained.score("the fool walks under green paper") > 0.5
