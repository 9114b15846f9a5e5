"""Tags: the deny-list and the parent links it removes.

Deny-listed keys are compared as exact text: ``sys.parentrunid`` is not ``sys.parentRunId``
and survives the copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The tag that links a nested run to its parent run.
PARENT_TAG = "sys.parentRunId"


def _denied(drop_tags: Sequence[str]):
    keys = list(drop_tags)
    return F.col("key").isin(keys) if keys else F.lit(False)


def scrub_tags(tags: DataFrame, drop_tags: Sequence[str]) -> DataFrame:
    """Tag rows whose key is not on the deny-list, unchanged (NULL values kept)."""
    return tags.where(~_denied(drop_tags))


def scrub_tag_map(tags_map, drop_tags: Sequence[str]):
    """The same removal on a map column of tags."""
    keys = list(drop_tags)
    return F.map_filter(tags_map, lambda k, v: ~k.isin(keys)) if keys else tags_map


def dropped_tags(tags: DataFrame, drop_tags: Sequence[str]) -> DataFrame:
    """Audit of removals: which deny-listed key was dropped from which run."""
    return tags.where(_denied(drop_tags)).select("run_id", "key")


def parent_links_dropped(runs: DataFrame, tags: DataFrame) -> DataFrame:
    """Every parent link, with whether the parent run exists and shares the experiment."""
    links = tags.where(F.col("key") == PARENT_TAG).select(
        F.col("run_id").alias("child_run_id"), F.col("value").alias("parent_run_id"))
    parents = runs.select(F.col("run_id").alias("_pid"), F.col("experiment_id").alias("_pexp"))
    children = runs.select(F.col("run_id").alias("_cid"), F.col("experiment_id").alias("_cexp"))
    out = (links.join(parents, F.col("parent_run_id") == F.col("_pid"), "left")
           .join(children, F.col("child_run_id") == F.col("_cid"), "left"))
    return out.select(
        "child_run_id", "parent_run_id",
        F.col("_pid").isNotNull().alias("parent_exists"),
        F.coalesce(F.col("_pexp") == F.col("_cexp"), F.lit(False)).alias("same_experiment"))
