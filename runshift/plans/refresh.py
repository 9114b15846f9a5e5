"""Bringing an earlier migration up to date with a source that has changed since.

New runs are added and changed copies are replaced under the ids they already have.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.operators.metrics import latest_metrics
from runshift.operators.outcomes import successful
from runshift.operators.selection import select_experiments
from runshift.operators.transform import files_by_run
from runshift.options import MigrationOptions
from runshift.plans.changes import change_tables
from runshift.plans.migrate import MigrationPlan, plan_migration
from runshift.plans.verify import CHILDREN, different_rows, hashed_files
from runshift.sources.store import Store


def run_changes(source: Store, target: Store, plan: MigrationPlan) -> DataFrame:
    """Per run that ``plan`` copies: ``change`` is 'added' if the target lacks it, 'updated' if
    its copy differs from what would be written now, else 'unchanged'; ``metrics_changed``
    counts the metric keys with a new or different value.

    Times that only say when a run was migrated don't count as differences.
    """
    rows = plan.target_rows(source.with_table("artifacts", hashed_files(source.artifacts)))
    compared = ["experiment_id", "status", "lifecycle_stage", "artifact_uri"]
    if plan.options.keep_start_time:
        compared.append("start_time")
    new = rows["runs"].select("run_id", F.struct(*compared).alias("_new"))
    old = target.runs.select("run_id", F.struct(*compared).alias("_old"))
    copied = old.join(new, "run_id", "left_semi").select("run_id")
    different = None
    for logical in CHILDREN:
        if logical in rows:
            actual = target.table(logical)
            actual = hashed_files(actual) if logical == "artifacts" else actual
            found = different_rows(rows[logical], actual.join(copied, "run_id", "left_semi"),
                                   logical)
            found = found.select("run_id", (F.col("expected") & F.lit(logical == "metrics"))
                                 .cast("bigint").alias("_metric"))
            different = found if different is None else different.unionByName(found)
    different = different.groupBy("run_id").agg(F.sum("_metric").alias("_metrics"))
    ids = successful(plan.outcomes).select("source_run_id", F.col("target_run_id").alias("run_id"))
    same = F.col("_metrics").isNull() & F.col("_old").eqNullSafe(F.col("_new"))
    return (ids.join(new, "run_id").join(old, "run_id", "left").join(different, "run_id", "left")
            .select("source_run_id", F.col("run_id").alias("target_run_id"),
                    F.when(F.col("_old").isNull(), "added").when(same, "unchanged")
                    .otherwise("updated").alias("change"),
                    F.coalesce("_metrics", F.lit(0)).cast("bigint").alias("metrics_changed")))


def refresh_migration(source: Store, target: Store, options: MigrationOptions,
                      **selector) -> DataFrame:
    """Add the runs that migration ``options.migration_id`` has not copied yet, and renew the
    copies whose run has changed.

    Runs that the migration did not make stay as they are, and so does the copy of a run that
    could not be copied today. ``selector`` is one of :func:`select_experiments`. Returns what
    became of each run (:func:`run_changes`).
    """
    selected = select_experiments(source.experiments, **selector)
    plan = plan_migration(source, target.experiments, selected, options,
                          latest=latest_metrics(source.metrics).checkpoint())
    plan = replace(plan, classified=plan.classified.checkpoint(),
                   outcomes=plan.outcomes.checkpoint())
    changes = run_changes(source, target, plan).checkpoint()
    todo = changes.where("change != 'unchanged'")
    replaced = todo.select(F.col("target_run_id").alias("run_id"))
    if not options.only_runs:
        source = source.with_table("artifacts", files_by_run(
            source.artifacts, todo.select(F.col("source_run_id").alias("run_id")), "left_semi"))
    rows = replace(plan, outcomes=plan.outcomes.join(
        todo.select("source_run_id"), "source_run_id", "left_semi")).target_rows(source)
    rows["experiments"] = rows["experiments"].join(target.experiments, "experiment_id", "left_anti")
    change_tables(target, {t: replaced for t in rows if t != "experiments"}, rows)
    return changes
