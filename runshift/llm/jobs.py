"""Packaged jobs over a folder of Parquet tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.llm import (byte_bpe, collocations, embedding_dedup, exact_dedup, labelled, main_text,
                          packing, quality, repeats, sharding, simhash, speculative_bpe,
                          token_alignment, toxicity)

SHARDS = 40
END_OF_DOCUMENT = 1
SHINGLE_WORDS = 3
DIFFERING_BITS = 3
PASSAGE_BYTES = 400
PASSAGE_WORDS = 51
LEAST_PHRASE_COUNT = 100
PHRASES_PER_LANGUAGE = 2000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text; the newest (largest id) of each stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty training shards of near-equal bytes, with equal texts in one shard."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level token ids and the bytes they decode to, as digests."""
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken")))
    return byte_bpe.token_digests(_table(spark, folder, "documents"), bpe)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 2048 tokens: which piece of which document goes where."""
    return pack_table(_table(spark, folder, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as definition:
        return packing.pack_documents(docs, definition.read(), END_OF_DOCUMENT)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: three-word shingles, at most three differing bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"),
                                    SHINGLE_WORDS, DIFFERING_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")


def group_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more; the smallest id of each is kept."""
    return embedding_dedup.near_duplicate_embeddings(_table(spark, folder, "embeddings"), 0.95)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def score_documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = labelled.in_fold(F.col("doc_id"), 3, 1)
    model = quality.train(docs, labels, held_out)
    return _scores(docs, held_out, quality.score_quality(docs, model))


def score_documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = labelled.in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.train(docs, _table(spark, folder, "labels"), held_out)
    return _scores(docs, held_out, toxicity.score_toxicity(docs, model))


def _scores(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur more than once."""
    return repeats.repeated_passages(_table(spark, folder, "documents"), PASSAGE_BYTES)


def encode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lower-case word tokens and the text they decode to, as digests."""
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as definition:
        return speculative_bpe.token_digests(_table(spark, folder, "documents"), definition.read())


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    with open(_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as definition, \
            open(_tokenizer("piece_bpe_32k.model"), "rb") as model:
        return token_alignment.align_tokenizers(_table(spark, folder, "documents"),
                                                definition.read(), model.read())


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language that occur a hundred times or more."""
    return collocations.collocations(_table(spark, folder, "documents"), LEAST_PHRASE_COUNT,
                                     PHRASES_PER_LANGUAGE)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the toxicity classifier rejects."""
    held_out = labelled.in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.train(docs, _table(spark, folder, "labels"), held_out)
    return docs.where(toxicity.score_toxicity(docs, model) < 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document for each text, the newest."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, DIFFERING_BITS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the passages of over 50 words that occur more than once; ``n_chars``
    follows."""
    cut = repeats.drop_repeated_passages(docs, PASSAGE_WORDS, words=True)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_kept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences of ``docs``."""
    return pack_table(docs)
