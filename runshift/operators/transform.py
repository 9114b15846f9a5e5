"""The rows a migration adds to the target, computed from the run plan and its outcomes.

Only successful runs are copied, and a failed run writes nothing at all. Children move to
the new run ids with an inner join on ``run_id``; the metric log is reduced to one point
per key before that join, so the largest table shrinks before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runshift.functions.ids import run_id_for
from runshift.operators.mapping import rekey
from runshift.operators.metrics import latest_metrics
from runshift.operators.outcomes import successful
from runshift.operators.tags import scrub_tags
from runshift.options import MigrationOptions


#: Run ids that may be sent to every task: about 100 MB of them.
BROADCAST_RUNS = 1_000_000


def run_records(runs: DataFrame, tags: DataFrame, params: DataFrame,
                metrics: DataFrame) -> DataFrame:
    """One row per run with its tags, params and latest metrics as maps (empty, not NULL).

    The three child tables are reduced in one shuffle on ``run_id``: their rows are
    unioned as entries and collected per run, then joined once to ``runs``. Repeated
    copies of a child row count once.
    """
    latest = latest_metrics(metrics)
    entries = (
        tags.select("run_id", F.lit(0).alias("_kind"), "key",
                    F.col("value").alias("_s"), F.lit(None).cast("double").alias("_d"))
        .unionByName(params.select("run_id", F.lit(1).alias("_kind"), "key",
                                   F.col("value").alias("_s"),
                                   F.lit(None).cast("double").alias("_d")))
        .unionByName(latest.select("run_id", F.lit(2).alias("_kind"), "key",
                                   F.lit(None).cast("string").alias("_s"),
                                   F.col("value").alias("_d"))))

    def entry_set(kind: int, value: str):
        return F.collect_set(F.when(F.col("_kind") == kind,
                                    F.struct(F.col("key"), F.col(value).alias("value"))))

    maps = entries.groupBy("run_id").agg(
        F.map_from_entries(entry_set(0, "_s")).alias("_tags"),
        F.map_from_entries(entry_set(1, "_s")).alias("_params"),
        F.map_from_entries(entry_set(2, "_d")).alias("_metrics"))
    empty_s = F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    empty_d = F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    return runs.join(maps, "run_id", "left").select(
        *runs.columns,
        F.coalesce("_tags", empty_s).alias("tags"),
        F.coalesce("_params", empty_s).alias("params"),
        F.coalesce("_metrics", empty_d).alias("metrics"))


def create_runs(outcomes: DataFrame, options: MigrationOptions) -> DataFrame:
    """New target run rows, one per successful run, as active runs ended at ``migrated_at``."""
    start = F.col("start_time") if options.keep_start_time else F.lit(options.migrated_at)
    return successful(outcomes).select(
        F.col("target_run_id").alias("run_id"),
        F.col("target_experiment_id").alias("experiment_id"),
        "status",
        start.cast("bigint").alias("start_time"),
        F.lit(options.migrated_at).cast("bigint").alias("end_time"),
        F.lit("active").alias("lifecycle_stage"),
        F.concat(F.col("target_artifact_location"), F.lit("/"), F.col("target_run_id"))
        .alias("artifact_uri"))


def start_time_policy(outcomes: DataFrame, options: MigrationOptions) -> DataFrame:
    """Per migrated run: the source start time and the one the target run gets."""
    start = F.col("start_time") if options.keep_start_time else F.lit(options.migrated_at)
    return successful(outcomes).select(
        "target_run_id", F.col("start_time").alias("source_start_time"),
        start.cast("bigint").alias("start_time"))


def finalize_runs(outcomes: DataFrame, options: MigrationOptions) -> DataFrame:
    """Per migrated run: the source status unchanged, and end time ``migrated_at``."""
    return successful(outcomes).select(
        "target_run_id", "status", F.lit(options.migrated_at).cast("bigint").alias("end_time"))


def _copied_runs(outcomes: DataFrame) -> DataFrame:
    return successful(outcomes).select("source_run_id", "target_run_id")


def copy_tags(tags: DataFrame, outcomes: DataFrame, drop_tags: Sequence[str]) -> DataFrame:
    """Surviving tags of successful runs under their new ids."""
    return rekey(scrub_tags(tags, drop_tags), _copied_runs(outcomes))


def copy_params(params: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every param of successful runs, verbatim, under their new ids."""
    return rekey(params, _copied_runs(outcomes))


def copy_metrics(latest: DataFrame, outcomes: DataFrame, options: MigrationOptions) -> DataFrame:
    """One row per key of a successful run: its latest value, at step 0 and ``migrated_at``."""
    return rekey(latest.select("run_id", "key", "value"), _copied_runs(outcomes)).select(
        "run_id", "key", "value", F.lit(0).cast("bigint").alias("step"),
        F.lit(options.migrated_at).cast("bigint").alias("logged_at"))


def files_by_run(artifacts: DataFrame, run_ids: DataFrame, how: str) -> DataFrame:
    """The files of these runs (``how='left_semi'``) or of all others (``'left_anti'``); file
    bytes stay where they are.

    Key columns alone tell which runs with files are named and which aren't. Both kinds are
    saved and counted, and the smaller one is sent to every task: taking one experiment out of
    a large store names few runs, copying nearly everything leaves few out. If both are beyond
    BROADCAST_RUNS, the files themselves are joined, by run and path, so that one run's files
    still spread.
    """
    named = run_ids.select("run_id").distinct().withColumn("_named", F.lit(True))
    runs = (artifacts.select("run_id").distinct().join(named, "run_id", "left")
            .select("run_id", F.col("_named").isNotNull().alias("_named")).checkpoint())
    sizes = dict(map(tuple, runs.groupBy("_named").count().collect()))
    few = sizes.get(True, 0) <= sizes.get(False, 0)  # whether fewer runs are named than not
    if sizes.get(few, 0) <= BROADCAST_RUNS:
        ids = runs.where(F.col("_named") == few).select("run_id")
        return artifacts.join(F.broadcast(ids), "run_id",
                              "left_semi" if few == (how == "left_semi") else "left_anti")
    keys = artifacts.select("run_id", "path").join(runs.where("_named").select("run_id"), "run_id")
    return artifacts.join(keys, ["run_id", "path"], how).select(artifacts.columns)


def copy_artifacts(artifacts: DataFrame, outcomes: DataFrame, migration_id: str) -> DataFrame:
    """Files of successful runs whose whole tree is readable, under their new ids, which are
    recomputed from their hash instead of being joined in."""
    copied = successful(outcomes).where(~F.col("artifacts_failed")).select(
        F.col("source_run_id").alias("run_id"))
    return files_by_run(artifacts, copied, "left_semi").select(
        run_id_for(migration_id, F.col("run_id")).alias("run_id"), "path", "content")
