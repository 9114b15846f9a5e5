"""Giving a migrated target what the migration lost, and taking out what is there twice.

A migration keeps one value per metric, ends every run when it is copied, makes all records
active and leaves out runs with bad records. These jobs mend each of that afterwards, for the
copies made under one migration id. Every one changes the target in a single step
(:func:`runshift.plans.changes.change_tables`); run again, it finds nothing to do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.ids import experiment_id_for, run_id_for
from runshift.operators.mapping import classify_experiments, rekey
from runshift.operators.metrics import latest_metrics
from runshift.operators.outcomes import successful
from runshift.options import MigrationOptions
from runshift.plans.changes import CHILDREN, change_tables
from runshift.plans.migrate import StoreKeyError, plan_migration
from runshift.schemas import METRICS, QUARANTINE
from runshift.sources.store import Store, read_rows

#: The table beside a target's own ones that lists records left out by a salvage.
QUARANTINE_TABLE = "quarantine"
#: Run ids that each join may send to every task, about 10 MB of them. Spark can't tell how many copies
#: are to be removed and takes them for few.
SENT_RUNS = 200_000


def distinct_points(metrics: DataFrame) -> DataFrame:
    """Equal points once. They are hardly ever equal, so they are dealt out before a task looks for
    equal ones: looking earlier would hold all points of a file in memory and save nothing."""
    return metrics.select(METRICS.names).hint(
        "rebalance", "run_id", "key", "step", "logged_at").distinct()


def restore_metric_history(source: Store, target: Store, options: MigrationOptions) -> Store:
    """Put all points of the source's metric log in place of the single values that migration
    ``options.migration_id`` wrote at ``options.migrated_at``.

    Equal points count once and points without a value stay out. Points that were logged to the
    copies since then stay.
    """
    copied = source.runs.select(F.col("run_id").alias("source_run_id"), run_id_for(
        options.migration_id, F.col("run_id")).alias("target_run_id")).join(
        target.runs.select(F.col("run_id").alias("target_run_id")), "target_run_id", "left_semi")
    history = distinct_points(rekey(source.metrics.where("value IS NOT NULL"), copied))
    there = target.metrics.join(copied.select(F.col("target_run_id").alias("run_id")), "run_id",
                                "left_semi").select(METRICS.names)
    single = (F.col("step") == 0) & (F.col("logged_at") == options.migrated_at)
    return change_tables(
        target, {"metrics": there.where(single).join(history.where(single), METRICS.names, "left_anti")},
        {"metrics": history.join(there, METRICS.names, "left_anti")})


def _corrected(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of a table that differ from ``wanted`` in its columns, with the values wanted."""
    columns = [c for c in wanted.columns if c != key]
    return (table.join(wanted.select(key, F.struct(*columns).alias("_wanted")), key)
            .where(~F.struct(*columns).eqNullSafe(F.col("_wanted")))
            .withColumns({c: F.col("_wanted")[c] for c in columns}).select(table.columns))


def restore_run_states(source: Store, target: Store, migration_id: str) -> Store:
    """Give the copies of one migration their source's end time and deletion mark, and the
    experiments it created theirs. Experiments that it only reused stay as they are."""
    runs = _corrected(target.runs, source.runs.select(
        run_id_for(migration_id, F.col("run_id")).alias("run_id"), "end_time", "lifecycle_stage"),
        "run_id")
    experiments = _corrected(target.experiments, source.experiments.select(
        experiment_id_for(migration_id, F.col("experiment_id")).alias("experiment_id"),
        "lifecycle_stage"), "experiment_id")
    return change_tables(target, {"runs": runs.select("run_id"),
                                  "experiments": experiments.select("experiment_id")},
                         {"runs": runs, "experiments": experiments})


def run_states(store: Store) -> DataFrame:
    """Per run: end time, deletion mark, and its experiment's (NULL if that is missing)."""
    stages = store.experiments.select("experiment_id",
                                      F.col("lifecycle_stage").alias("experiment_stage"))
    return store.runs.join(stages, "experiment_id", "left").select(
        "run_id", "end_time", "lifecycle_stage", "experiment_stage")


def keep_newest_copies(source: Store, target: Store, migration_ids: Sequence[str]) -> DataFrame:
    """Of the copies that these migrations (oldest first) made of each run, keep the newest and
    remove the others with all their records.

    One row per run with a copy: the copy that stays and those removed now.
    """
    copies = source.runs.select(F.col("run_id").alias("source_run_id"), F.posexplode(F.array(
        *[run_id_for(m, F.col("run_id")) for m in migration_ids])).alias("_age", "run_id"))
    report = (copies.join(target.runs.select("run_id"), "run_id", "left_semi")
              .groupBy("source_run_id").agg(F.max_by("run_id", "_age").alias("kept_run_id"),
                                            F.collect_set("run_id").alias("_all"))
              .select("source_run_id", "kept_run_id", F.array_sort(F.array_except(
                  "_all", F.array("kept_run_id"))).alias("removed_run_ids")).checkpoint())
    older = report.select(F.explode("removed_run_ids").alias("run_id"))
    if older.count() > SENT_RUNS:
        older = older.hint("merge")
    change_tables(target, dict.fromkeys(("runs", *CHILDREN), older))
    return report


def _renamed(source: Store, target: Store, options: MigrationOptions, new_name: Column) -> DataFrame:
    """The source's experiments, with new names for those that cannot be migrated."""
    blocked = classify_experiments(
        source.experiments, target.experiments, options.migration_id, options.artifact_root).where(
        "failure_reason IS NOT NULL").select(F.col("source_experiment_id").alias("experiment_id"),
                                             F.lit(True).alias("_blocked"))
    named = source.experiments.join(blocked, "experiment_id", "left").withColumn(
        "name", F.when(F.col("_blocked"), new_name).otherwise(F.col("name")))
    clash = named.groupBy("name").agg(F.count("*").alias("n"), F.max("_blocked").alias("new")).where(
        "new AND n > 1").first()
    if clash:
        raise StoreKeyError(f"{clash.n} experiments would be named {clash.name!r}, nothing written")
    return named.select(source.experiments.columns).checkpoint()


def salvage_failed_runs(source: Store, target: Store, options: MigrationOptions,
                        new_name: Column) -> DataFrame:
    """Copy the runs that a full migration under the same options could not.

    Experiments that it could not migrate get ``new_name``, an expression over the columns of
    experiments. Params and metric points without a value are left out, and listed in the target's
    table ``quarantine``. A run without a status, or whose experiment is missing, still fails. Runs
    that the source has gained since then are copied too.

    One row per run copied now, with what was left out and the metrics it got.
    """
    named = _renamed(source, target, options, new_name)
    new_id = run_id_for(options.migration_id, F.col("run_id"))
    runs = source.runs.join(target.runs.select(F.col("run_id").alias("_copy")),
                            new_id == F.col("_copy"), "left_anti").checkpoint()
    whole = (source.with_table("experiments", named).with_table("runs", runs)
             .with_table("params", source.params.where("value IS NOT NULL"))
             .with_table("metrics", source.metrics.where("value IS NOT NULL")))
    latest = latest_metrics(whole.metrics).join(runs.select("run_id"), "run_id", "left_semi")
    plan = plan_migration(whole, target.experiments, named, options, latest=latest.checkpoint(),
                          only_selected_children=True)
    plan = replace(plan, classified=plan.classified.checkpoint(), outcomes=plan.outcomes.checkpoint())
    copied = successful(plan.outcomes).select("source_run_id", "target_run_id", "source_experiment_id")

    none = F.lit(None).cast("bigint")
    bad = source.params.where("value IS NULL").select(
        "run_id", F.lit("param").alias("kind"), "key", none.alias("step"), none.alias("logged_at"))
    bad = bad.unionByName(source.metrics.where("value IS NULL").select(
        "run_id", F.lit("metric").alias("kind"), "key", "step", "logged_at"))
    left_out = bad.withColumnRenamed("run_id", "source_run_id").join(
        copied.select("source_run_id"), "source_run_id", "left_semi").select(
        F.lit(options.migration_id).alias("migration_id"), *QUARANTINE.names[1:]).checkpoint()
    change_tables(target, {}, {**plan.target_rows(whole), QUARANTINE_TABLE: left_out})

    counts = left_out.groupBy("source_run_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "param", F.col("key")))).alias("_params"),
        F.count_if(F.col("kind") == "metric").alias("_points"))
    metrics = plan.latest.groupBy(F.col("run_id").alias("source_run_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_metrics"))
    return (copied.join(plan.experiment_map, "source_experiment_id")
            .join(counts, "source_run_id", "left").join(metrics, "source_run_id", "left")
            .select("source_run_id", "target_run_id", "experiment_name",
                    F.coalesce("_params", F.array().cast("array<string>")).alias("params_left_out"),
                    F.coalesce("_points", F.lit(0)).cast("bigint").alias("points_left_out"),
                    F.coalesce("_metrics", F.create_map().cast("map<string,double>")).alias("metrics")))


def quarantine(target: Store) -> DataFrame:
    """The records that salvages have left out."""
    return read_rows(target, QUARANTINE_TABLE, QUARANTINE)
