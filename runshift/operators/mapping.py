"""Matching experiments to the target and giving runs their new ids.

Experiments are matched **by exact name**: ids are local to a store, so a target
experiment with the same id but another name is a different experiment. A source
experiment cannot be migrated when its name is NULL or empty, or when the only target
experiment with that name is deleted (a name cannot be created twice). Otherwise it reuses
the active target experiment of that name or gets a new, reproducible id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.functions.ids import experiment_id_for, run_id_for

NO_NAME = "no_name"
DELETED_ON_TARGET = "deleted_on_target"


def _target_names(target_experiments: DataFrame) -> DataFrame:
    """One row per target name: its active experiment (if any) and whether one is deleted.

    Names are unique in a valid store; aggregating first guarantees that a bad store can
    never multiply source rows in the join below.
    """
    active = F.col("lifecycle_stage") == "active"
    return (target_experiments.where(F.col("name").isNotNull())
            .groupBy(F.col("name").alias("_target_name"))
            .agg(F.max((F.col("lifecycle_stage") == "deleted").cast("int")).alias("_has_deleted"),
                 F.min(F.when(active, F.struct(F.col("experiment_id").alias("id"),
                                               F.col("artifact_location").alias("location"))))
                 .alias("_active")))


def classify_experiments(selected: DataFrame, target_experiments: DataFrame,
                         migration_id: str, artifact_root: str) -> DataFrame:
    """Every selected experiment with its failure reason or its target id and location.

    Columns: experiment_name, source_experiment_id, source_lifecycle_stage,
    target_experiment_id, target_artifact_location, created, failure_reason.
    """
    names = _target_names(target_experiments)
    joined = selected.join(names, F.col("name") == F.col("_target_name"), "left")
    reason = (F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit(NO_NAME))
               .when(F.col("_has_deleted") == 1, F.lit(DELETED_ON_TARGET)))
    new_id = experiment_id_for(migration_id, F.col("experiment_id"))
    target_id = F.coalesce(F.col("_active.id"), new_id)
    location = F.coalesce(F.col("_active.location"),
                          F.concat(F.lit(artifact_root + "/"), new_id))
    failed = reason.isNotNull()
    return joined.select(
        F.col("name").alias("experiment_name"),
        F.col("experiment_id").alias("source_experiment_id"),
        F.col("lifecycle_stage").alias("source_lifecycle_stage"),
        F.when(~failed, target_id).alias("target_experiment_id"),
        F.when(~failed, location).alias("target_artifact_location"),
        F.when(~failed, F.col("_active").isNull()).alias("created"),
        reason.alias("failure_reason"),
    )


def experiment_failures(classified: DataFrame) -> DataFrame:
    """Selected experiments that cannot be migrated, with the reason."""
    return classified.where(F.col("failure_reason").isNotNull()).select(
        "source_experiment_id", "experiment_name", F.col("failure_reason").alias("reason"))


def experiment_map(classified: DataFrame) -> DataFrame:
    """The experiments that migrate, each with its target id and artifact location."""
    return classified.where(F.col("failure_reason").isNull()).select(
        "experiment_name", "source_experiment_id", "target_experiment_id", "created",
        "target_artifact_location")


def resolve_experiments(selected: DataFrame, target_experiments: DataFrame, migration_id: str,
                        artifact_root: str) -> DataFrame:
    """Get-or-create by name: the experiment map of a migration."""
    return experiment_map(classify_experiments(selected, target_experiments, migration_id,
                                               artifact_root))


def create_experiments(exp_map: DataFrame) -> DataFrame:
    """Target rows of the experiments to create: only the name is carried over, as active."""
    return exp_map.where(F.col("created")).select(
        F.col("target_experiment_id").alias("experiment_id"),
        F.col("experiment_name").alias("name"),
        F.col("target_artifact_location").alias("artifact_location"),
        F.lit("active").alias("lifecycle_stage"))


def append_to_target(existing: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after an append: old rows untouched plus new rows whose key is absent."""
    keys = list(keys)
    fresh = new.join(existing.select(*keys).distinct(), keys, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def map_runs(runs: DataFrame, exp_map: DataFrame, migration_id: str) -> DataFrame:
    """Every run of a migrating experiment with its target experiment and new run id.

    The experiment map has one row per experiment, so this inner join is one-to-one on
    runs; it is the small side and Spark broadcasts it when its size allows, which also
    keeps an experiment that holds most of the runs from landing in one task.
    """
    m = exp_map.select("source_experiment_id", "target_experiment_id", "target_artifact_location")
    return runs.join(m, runs["experiment_id"] == m["source_experiment_id"], "inner").select(
        F.col("run_id").alias("source_run_id"),
        run_id_for(migration_id, F.col("run_id")).alias("target_run_id"),
        "source_experiment_id", "target_experiment_id", "target_artifact_location",
        "status", "start_time", "end_time", F.col("lifecycle_stage").alias("source_lifecycle_stage"))


def run_map_columns(run_plan: DataFrame) -> DataFrame:
    return run_plan.select("source_run_id", "target_run_id", "source_experiment_id",
                           "target_experiment_id")


def rekey(child: DataFrame, run_map: DataFrame) -> DataFrame:
    """Child rows moved from the source run id to the new one; rows of unmapped runs drop out."""
    m = run_map.select(F.col("source_run_id").alias("run_id"), "target_run_id")
    rest = [c for c in child.columns if c != "run_id"]
    return child.join(m, "run_id", "inner").select(
        F.col("target_run_id").alias("run_id"), *rest)
