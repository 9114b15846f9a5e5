"""Exact, fingerprint, passage and embedding deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from runshift.llm import embedding_dedup, exact_dedup, jobs, repeats, simhash
from runshift.llm.components import connected_components
from tests.llm.rows import DOCS, docs, texts


def smallest_reachable(nodes: list, linked) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            least = min([label[a], *(label[b] for b in nodes if linked(a, b))])
            changed |= least != label[a]
            label[a] = least
    return label


@pytest.mark.parametrize("keep, common", [("smallest", 1e-4), ("largest", 1e-4), ("largest", 1)])
def test_exact_duplicates(spark, keep, common, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COMMON_SHARE", common)
    table = docs(spark)
    groups = defaultdict(list)
    for r in table.collect():
        groups[r.text or ""].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        best = min(ids) if keep == "smallest" else max(ids)
        want.update((i, best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest())
                    for i in ids)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(table, keep=keep).collect())) == want
    kept = exact_dedup.drop_exact_duplicates(table, keep=keep)
    assert kept.columns == table.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)


def test_tries_with_little_memory_give_the_same_groups(spark):
    table = docs(spark)
    found = [Counter(map(tuple, exact_dedup.duplicate_groups(table, trie_bytes=n).collect()))
             for n in (1, 1 << 20)]
    assert found[0] == found[1]


def test_trie_holds_prefixes_of_each_other():
    trie = exact_dedup.TextTrie(largest=False)
    for i, text in enumerate([b"abcd", b"ab", b"", b"abce", b"ab", b"b"]):
        trie.insert(text, i, 1)
    assert sorted(trie.items()) == [(b"", 2, 1), (b"ab", 1, 2), (b"abcd", 0, 1), (b"abce", 3, 1),
                                    (b"b", 5, 1)]


def test_components(spark):
    rnd = random.Random(4)
    links = [(rnd.randint(0, 80), rnd.randint(0, 80)) for _ in range(60)]
    links += [(i, i + 1) for i in range(100, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    both = {(a, b) for a, b in links if None not in (a, b) and a != b}
    nodes = sorted({n for link in both for n in link})
    label = smallest_reachable(nodes, lambda a, b: (a, b) in both or (b, a) in both)
    assert found == {node: least for node, least in label.items() if node != least}


def plain_fingerprint(text: str, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 3])
def test_near_duplicates(spark, distance):
    own = texts() + ["The END of it", "the end OF it", "one", "two words"]
    table = docs(spark, own)
    prints = {i: plain_fingerprint(t or "", 3) for i, t in enumerate(own)}
    label = smallest_reachable(
        list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    found = simhash.near_duplicates(table, 3, distance).collect()
    assert len(found) == table.count()
    assert {r.doc_id: (r.print % 2 ** 64, r.component_id) for r in found} == {
        i: (prints[i], label[i]) for i in prints}
    kept = simhash.drop_near_duplicates(table, 3, distance)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(label.values())


def test_a_near_copy_goes_without_another_text_of_its_id(spark):
    own = [(1, "one two three four"), (2, "ONE two three four"), (2, "quite another text here")]
    table = spark.createDataFrame(own, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(table, 3, 3).collect()
    assert {tuple(r) for r in kept} == {own[0], own[2]}


def test_near_prints_finds_every_pair(spark):
    rnd = random.Random(2)
    base = [rnd.getrandbits(64) for _ in range(60)]
    flipped = [b ^ sum(1 << p for p in rnd.sample(range(64), n)) for b in base for n in (1, 3, 4)]
    signed = sorted({x - 2 ** 64 if x >> 63 else x for x in base + flipped})
    found = simhash.near_prints(spark.createDataFrame([(x,) for x in signed], "print long"), 3)
    want = {(a, b) for a in signed for b in signed
            if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == want


def without_repeats(own: list[bytes], length: int) -> list[tuple[int, int, str]]:
    count = Counter(t[i:i + length] for t in own for i in range(len(t) - length + 1))
    found = []
    for t in own:
        gone = np.zeros(len(t) + 1, int)
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = 1
        rest = bytes(b for b, g in zip(t, gone) if not g)
        found.append((int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()),
                      hashlib.sha256(rest).hexdigest()))
    return found


@pytest.mark.parametrize("length", [16, 40])
def test_repeated_passages(spark, length):
    rnd = random.Random(length)
    base = [t for t in texts(length) if t and len(t) < 3000]
    cut = [rnd.choice(base)[rnd.randint(0, 40):][:rnd.randint(5, 90)] + rnd.choice(base)[:60]
           for _ in range(60)]
    own = [*base, *cut, None, "", "ab" * 70, "x" * length, "x" * (length + 1)]
    table = spark.createDataFrame([(i, t, *[None] * 4) for i, t in enumerate(own)],
                                  DOCS).repartition(5)
    found = repeats.repeated_passages(table, length).orderBy("doc_id").collect()
    want = without_repeats([(t or "").encode() for t in own], length)
    assert [(r.n_removed, r.n_spans, r.kept_sha256) for r in found] == want
    kept = repeats.drop_repeated_passages(table, length)
    assert kept.columns == table.columns and kept.count() == len(own)
    assert all("�" not in (r.text or "") for r in kept.collect())


WORDS = re.compile(r"[\u3000-\u9fff]|[^\x20\x09-\x0D\u3000-\u9fff]+")


def without_repeated_words(own: list[str], length: int) -> list[list[str]]:
    split = [WORDS.findall(t) for t in own]
    count = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    found = []
    for w in split:
        gone = {j for i in range(len(w) - length + 1) if count[tuple(w[i:i + length])] > 1
                for j in range(i, i + length)}
        found.append([x for i, x in enumerate(w) if i not in gone])
    return found


def test_repeated_passages_in_words(spark):
    rnd = random.Random(3)
    base = [t for t in texts(3) if t and len(t) < 3000]
    cut = [" ".join(rnd.choice(base).split()[rnd.randint(0, 9):][:rnd.randint(3, 30)])
           + rnd.choice([" ", "\n "]) + rnd.choice(base)[:90] for _ in range(60)]
    own = [*base, *cut, "", " ", "a b " * 40, "中文字" * 9, " a\tb  c d e f g", "a b c d e f g\n"]
    long = [str(i) for i in range(200_000)]
    own += [" ".join(long), " ".join(["x", *long[150_000:150_009], "y"])]
    table = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")
    kept = repeats.drop_repeated_passages(table, 7, words=True).orderBy("doc_id").collect()
    assert [WORDS.findall(r.text) for r in kept] == without_repeated_words(own, 7)


def test_passages_of_51_short_words_are_cut(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    own = [f"one {passage} two", f"three {passage} four", f"five {passage[:-4]} six"]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(own)],
                                  "doc_id long, text string, n_chars long")
    kept = jobs.cut_repeated_passages(spark, table, "").orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in kept] == [
        ("one two", 7), ("three four", 10), (own[2], len(own[2]))]


def test_a_text_longer_than_a_piece_loses_its_repeats(spark, monkeypatch):
    rnd = random.Random(9)
    long = "".join(rnd.choice("abcdefgh") for _ in range(repeats.PIECE + 5000))
    cross = long[repeats.PIECE - 300:repeats.PIECE + 300]
    table = spark.createDataFrame([(1, long), (2, "before " + cross)], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in repeats.repeated_passages(table, 100).collect()}
    assert found == {1: 600, 2: 600}


def test_near_duplicate_embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    near = np.concatenate([base[:20] + rng.normal(size=(20, 16)) * s for s in (.02, .05, .1, .12)])
    vectors = [v.tolist() for v in np.concatenate([base, near, near[:5], base[:3] * 7])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16,
           [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)],
                                  "vec_id long, embedding array<double>, node int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = smallest_reachable(list(range(len(vectors))), lambda a, b: linked[a, b])
    found = embedding_dedup.near_duplicate_embeddings(table, 0.95).orderBy("vec_id").collect()
    assert len(found) == len(vectors) + len(odd)
    assert [(r.n_links, r.component_id) for r in found[len(vectors):]] == [
        (0, r.vec_id) for r in found[len(vectors):]]
    links = sum(r.n_links for r in found)
    assert 0.9 * linked.sum() <= links <= linked.sum()
    assert np.mean([r.component_id == label[r.vec_id] for r in found[:len(vectors)]]) >= 0.9
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_links_across_cells_of_a_flat_group_are_complete(spark):
    """Vectors that vary in few of their directions differ much across a cell's border."""
    rng = np.random.default_rng(5)
    flat = np.zeros((1500, 64))
    flat[:, 0] = 1
    flat[:, 1:5] = rng.normal(size=(1500, 4)) * 0.4
    vectors = flat @ np.linalg.qr(rng.normal(size=(64, 64)))[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    found = embedding_dedup.near_duplicate_embeddings(table, 0.95).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == (linked.sum(1) - 1).tolist()


@pytest.mark.parametrize("sample", [embedding_dedup.SAMPLE_ROWS, 1])
def test_vectors_of_each_length_are_compared(spark, monkeypatch, sample):
    monkeypatch.setattr(embedding_dedup, "SAMPLE_ROWS", sample)
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0],
               [1.0, 0.0], [1.0, 0.02], [1.0, 0.0], [0.0, 1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = embedding_dedup.near_duplicate_embeddings(table, 0.95).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [
        (1, 0), (1, 0), (0, 2), (0, 3), (2, 4), (2, 4), (2, 4), (0, 7)]


def test_empty_tables(spark):
    empty = docs(spark).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (exact_dedup.exact_duplicates(empty), exact_dedup.drop_exact_duplicates(empty),
                   simhash.near_duplicates(empty, 3, 3), repeats.repeated_passages(empty, 400),
                   repeats.drop_repeated_passages(empty, 400),
                   embedding_dedup.near_duplicate_embeddings(vectors, 0.95)):
        assert result.count() == 0
