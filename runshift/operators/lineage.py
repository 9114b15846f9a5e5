"""Nested runs: the top-level ancestor and depth of every run, before parent links are dropped.

Parent chains are resolved by pointer jumping: every unresolved run repeatedly replaces
its pointer by its pointer's pointer, so a chain of length ``d`` takes ``log2(d)`` rounds
of one equi-join each, however long the chains are. A round that resolves no run proves
the remaining ones lie on, or lead into, a cycle; they get NULL root and depth.
Each round's state is checkpointed to the session's checkpoint directory, which keeps the
plan small and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.operators.tags import PARENT_TAG


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def run_lineage(runs: DataFrame, tags: DataFrame,
                checkpoint: Callable[[DataFrame], DataFrame] = _checkpoint) -> DataFrame:
    """One row per run: ``run_id``, ``root_run_id`` and ``depth`` (0 for a top-level run)."""
    ids = runs.select("run_id").distinct()
    links = (tags.where((F.col("key") == PARENT_TAG) & (F.col("value") != F.col("run_id")))
             .select("run_id", F.col("value").alias("parent"))
             .join(ids.select(F.col("run_id").alias("parent")), "parent", "left_semi")
             .groupBy("run_id").agg(F.min("parent").alias("parent")))
    nodes = ids.join(links, "run_id", "left")
    tops = nodes.where(F.col("parent").isNull()).select(
        F.col("run_id").alias("ptr"), F.lit(True).alias("_top"))
    state = (nodes.select("run_id", F.coalesce("parent", "run_id").alias("ptr"),
                          F.when(F.col("parent").isNull(), 0).otherwise(1).cast("bigint")
                          .alias("dist"))
             .join(tops, "ptr", "left")
             .select("run_id", "ptr", "dist", F.coalesce("_top", F.lit(False)).alias("done")))
    state = checkpoint(state)
    pending = state.where(~F.col("done")).count()
    while pending:
        other = state.select(F.col("run_id").alias("_id"), F.col("ptr").alias("_ptr"),
                             F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        jumped = (state.where(~F.col("done")).join(other, F.col("ptr") == F.col("_id"), "inner")
                  .select("run_id", F.col("_ptr").alias("ptr"),
                          (F.col("dist") + F.col("_dist")).alias("dist"),
                          F.col("_done").alias("done")))
        state = checkpoint(state.where(F.col("done")).unionByName(jumped))
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        "run_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_run_id"),
        F.when(F.col("done"), F.col("dist")).alias("depth"))
