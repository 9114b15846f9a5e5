"""What a migration reports: per-experiment counts, failed runs and totals.

The summary starts **from the experiment map**, so an experiment without runs shows zeros
and a failed experiment (not in the map) has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def migration_summary(exp_map: DataFrame, outcomes: DataFrame,
                      with_failed_ids: bool = True) -> DataFrame:
    """Per migrated experiment: name, both ids, total, successful and failed runs.

    Counting is partial per task and merged per experiment, so an experiment holding most
    runs is not a hot spot. ``failed_run_ids`` holds only the failed runs' ids, sorted.
    """
    failed = F.col("failed_stage").isNotNull()
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if(~failed).alias("_ok"),
            F.count_if(failed).alias("_failed")]
    if with_failed_ids:
        aggs.append(F.collect_list(F.when(failed, F.col("source_run_id"))).alias("_ids"))
    counts = outcomes.groupBy(F.col("source_experiment_id").alias("_sid")).agg(*aggs)
    joined = exp_map.join(counts, exp_map["source_experiment_id"] == counts["_sid"], "left")
    cols = [
        "experiment_name", "source_experiment_id", "target_experiment_id",
        F.coalesce("_total", F.lit(0)).cast("bigint").alias("total_runs"),
        F.coalesce("_ok", F.lit(0)).cast("bigint").alias("successful_runs"),
        F.coalesce("_failed", F.lit(0)).cast("bigint").alias("failed_runs"),
    ]
    if with_failed_ids:
        empty = F.array().cast(T.ArrayType(T.StringType()))
        cols.append(F.array_sort(F.coalesce("_ids", empty)).alias("failed_run_ids"))
    return joined.select(*cols)


def failed_run_ids(summary: DataFrame) -> DataFrame:
    return summary.select("source_experiment_id", "failed_run_ids")


def failed_runs(exp_map: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per failed run, with its experiment's name and source id.

    Taken from the outcomes by a filter rather than by exploding the summary's arrays,
    so no experiment's failures ever have to fit in one row.
    """
    names = exp_map.select("source_experiment_id", "experiment_name")
    return (outcomes.where(F.col("failed_stage").isNotNull())
            .select("source_experiment_id", F.col("source_run_id").alias("failed_run_id"))
            .join(names, "source_experiment_id", "inner")
            .select("experiment_name", "source_experiment_id", "failed_run_id"))


def failed_runs_from_summary(summary: DataFrame) -> DataFrame:
    """The same rows from a summary that carries ``failed_run_ids``."""
    return summary.select("experiment_name", "source_experiment_id",
                          F.explode("failed_run_ids").alias("failed_run_id"))


def migration_totals(classified: DataFrame) -> DataFrame:
    """One row: experiments selected and experiments migrated (all but the failed ones)."""
    return classified.agg(
        F.count(F.lit(1)).cast("bigint").alias("experiments_selected"),
        F.count_if(F.col("failure_reason").isNull()).cast("bigint").alias("experiments_migrated"))


def summary_lines(summary: DataFrame) -> DataFrame:
    """The end-of-job line per experiment: ``<successful>/<total> successful``."""
    return summary.select(
        "experiment_name", "source_experiment_id", "target_experiment_id",
        F.format_string("%d/%d successful", F.col("successful_runs"), F.col("total_runs"))
        .alias("runs_text"))


def failures_by_stage(exp_map: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per migrated experiment and failing stage: how many runs failed there.

    A triage view of the failures: which check stops the most runs, per experiment.
    """
    names = exp_map.select("source_experiment_id", "experiment_name")
    return (outcomes.where(F.col("failed_stage").isNotNull())
            .groupBy("source_experiment_id", "failed_stage")
            .agg(F.count(F.lit(1)).cast("bigint").alias("failed_runs"))
            .join(names, "source_experiment_id", "inner")
            .select("experiment_name", "source_experiment_id", "failed_stage", "failed_runs"))


def run_status_mix(outcomes: DataFrame) -> DataFrame:
    """Per migrated experiment and source status (NULL included): runs, deleted runs, and
    how many of them the migration copies. Copied runs keep their status on the target."""
    return (outcomes.groupBy("source_experiment_id", "status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("runs"),
                 F.count_if(F.col("source_lifecycle_stage") == "deleted").cast("bigint")
                 .alias("deleted_runs"),
                 F.count_if(F.col("failed_stage").isNull()).cast("bigint").alias("copied_runs")))
