"""Preparing a document table for training: filter, deduplicate, cut, pack.

Each stage is a function of (spark, docs, folder) over all that the stage before it kept.
``run`` writes every stage's result as Parquet under the session's checkpoint folder and
reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runshift.llm import jobs
from runshift.llm.staging import checkpoint_folder

STAGES = [
    ("toxicity", jobs.keep_civil),
    ("exact dedup", jobs.keep_distinct),
    ("near dedup", jobs.keep_one_of_near_copies),
    ("repeated passages", jobs.cut_repeated_passages),
    ("packing", jobs.pack_kept),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document that is kept goes in the training sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{at}")
        docs = spark.read.parquet(f"{out}/{at}")
    return docs
