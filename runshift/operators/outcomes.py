"""Failure isolation: which runs fail, and at which stage.

A bad record must not stop the job, so failures are columns, not exceptions. A run fails
at the first bad stage, in the order the copy performs them:

1. ``params``: one of its param values is NULL;
2. ``metrics``: the latest value of one of its metric keys is NULL;
3. ``artifacts``: (only when unreadable artifacts fail runs) one of its files has no
   bytes or an unsafe path;
4. ``status``: its status is NULL.

The bad runs are few: they are found by filters that Parquet evaluates at the scan,
aggregated to one row per run id, and joined to the run plan, which adaptive execution
turns into a broadcast when the set is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.functions.paths import is_unreadable
from runshift.options import MigrationOptions

STAGES = ("params", "metrics", "artifacts", "status")


def unreadable_file_runs(artifacts: DataFrame) -> DataFrame:
    """One row per run id with at least one unreadable file (no bytes, or an unsafe path)."""
    return (artifacts.where(is_unreadable(F.col("path"), F.col("content")))
            .groupBy("run_id").agg(F.lit(True).alias("bad_files")))


def bad_runs(params: DataFrame, latest: DataFrame,
             failing_artifacts: DataFrame | None = None) -> DataFrame:
    """One row per run id with a record that fails it: flags bad_params, bad_metrics,
    bad_artifacts.

    ``latest`` is the latest value per (run_id, key). Pass ``failing_artifacts`` only when
    an unreadable file fails its run; otherwise no file is read here.
    """
    def flags(df: DataFrame, which: int) -> DataFrame:
        return df.select("run_id", *[F.lit(i == which).alias(n) for i, n in enumerate(
            ("bad_params", "bad_metrics", "bad_artifacts"))])

    parts = [flags(params.where(F.col("value").isNull()), 0),
             flags(latest.where(F.col("value").isNull()), 1)]
    if failing_artifacts is not None:
        parts.append(flags(failing_artifacts.where(
            is_unreadable(F.col("path"), F.col("content"))), 2))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("run_id").agg(*[F.bool_or(n).alias(n) for n in (
        "bad_params", "bad_metrics", "bad_artifacts")])


def run_outcomes(run_plan: DataFrame, bad: DataFrame, options: MigrationOptions,
                 bad_files: DataFrame | None = None) -> DataFrame:
    """The run plan with ``failed_stage`` (NULL on success) and ``artifacts_failed``.

    ``artifacts_failed`` means none of the run's files are copied: under ``'fail'`` it is
    exactly ``failed_stage = 'artifacts'``; under ``'skip'`` the run still succeeds and the
    flag comes from ``bad_files`` (:func:`unreadable_file_runs`). That flag is a separate
    left join on a per-run aggregate, so a report that never reads it plans no file scan.
    """
    b = bad.withColumnRenamed("run_id", "_bad_run_id")
    joined = run_plan.join(b, run_plan["source_run_id"] == b["_bad_run_id"], "left")
    bad_params = F.coalesce(F.col("bad_params"), F.lit(False))
    bad_metrics = F.coalesce(F.col("bad_metrics"), F.lit(False))
    stage = F.when(bad_params, F.lit("params")).when(bad_metrics, F.lit("metrics"))
    if options.artifacts_fail_runs:
        stage = stage.when(F.coalesce(F.col("bad_artifacts"), F.lit(False)), F.lit("artifacts"))
    stage = stage.when(F.col("status").isNull(), F.lit("status"))
    if options.only_runs:
        files_failed = F.lit(False)
    elif options.artifacts_fail_runs:
        files_failed = F.coalesce(stage == "artifacts", F.lit(False))
    elif bad_files is not None:
        f = bad_files.withColumnRenamed("run_id", "_file_run_id")
        joined = joined.join(f, joined["source_run_id"] == f["_file_run_id"], "left")
        files_failed = F.coalesce(F.col("bad_files"), F.lit(False))
    else:
        raise ValueError("bad_files is needed when unreadable artifacts do not fail runs")
    return joined.select("*", stage.alias("failed_stage"),
                         files_failed.alias("artifacts_failed")).drop(
        "_bad_run_id", "bad_params", "bad_metrics", "bad_artifacts", "_file_run_id",
        "bad_files")


def outcome_columns(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("source_run_id", "source_experiment_id", "failed_stage",
                           "artifacts_failed")


def successful(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("failed_stage").isNull())
