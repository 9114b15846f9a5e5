"""What the packaged jobs add to the operators: their columns, folds, laws and choices."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import pytest
import xxhash

from runshift.llm import jobs
from tests.llm.rows import docs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("tables"))
    table = docs(spark).dropDuplicates(["doc_id"])
    table.write.parquet(f"{where}/documents.parquet")
    # Labels made up for the test: long texts are good, and every third one is toxic.
    table.selectExpr("doc_id", "int(length(text) > 100) AS quality", "int(doc_id % 3 = 0) AS toxic") \
        .write.parquet(f"{where}/labels.parquet")
    return where


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def fingerprint(text: str) -> str:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_the_newest_of_equal_texts_stays(spark, folder, documents):
    newest = {text: i for i, text in sorted(documents.items())}
    rows = jobs.find_exact_copies(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in rows} == {
        i: (newest[text], newest[text] == i) for i, text in documents.items()}


def test_fingerprints_are_sixteen_digits_of_three_word_shingles(spark, folder, documents):
    rows = jobs.group_near_copies(spark, folder).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {
        i: fingerprint(text) for i, text in documents.items()}


def test_shards_keep_equal_texts_together_and_slots_have_no_gaps(spark, folder, documents):
    slots, places = defaultdict(list), defaultdict(set)
    for r in jobs.assign_shards(spark, folder).collect():
        data = documents[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (
            len(data) + 16, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        places[data].add(r.shard)
    assert sum(map(len, slots.values())) == len(documents) and set(slots) <= set(range(jobs.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in places.values())


@pytest.mark.parametrize("job, folds, fold", [(jobs.score_documents_quality, 3, 1),
                                              (jobs.score_documents_toxicity, 5, 0)])
def test_scores_name_their_fold_and_prediction(spark, folder, documents, job, folds, fold):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
