"""Bounded samples of labelled documents, and the rows held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.llm.staging import checkpointed


def in_fold(id_column: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's decimal text falls into one of ``folds`` folds."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                    rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    ``held_out`` is a condition on ``doc_id``; rows that meet it are never taken. The sample
    follows a hash of the id, so it is the same at every run. Repeated labels count once.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out)
    picked = (usable.groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample's size is its parameter, so sending it to every task is safe.
    return checkpointed(texts.join(F.broadcast(picked), "doc_id"))
