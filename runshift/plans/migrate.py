"""Whole migrations: plan, stage, append, report.

``plan_migration`` is the dry run: every relation a migration needs (experiment map, run
plan with outcomes, latest metrics), lazily, writing nothing. ``migrate`` runs the job:

1. open both stores (bad addresses fail here) and check their keys (repeated ids or names
   stop the job before any write);
2. select experiments (an unknown id or name stops the job before any write);
3. look up in the target's record whether this job was stopped half-way, and record the
   attempt;
4. save the experiment map, the run plan with its outcomes and the latest metrics to a
   staging folder of this very attempt and read them back, so that appends to the target
   cannot change them;
5. append experiments, then tags, params, metrics and artifacts, then runs last, so that
   a visible run is complete. The first attempt under a migration id appends as it is: no row
   of it can be there. Later ones add only rows whose key is not yet in the table (an anti
   join on the table's key, reading key columns only);
6. record the end of the attempt and report per experiment from the staged relations.

So the same job run again finishes what was stopped. After a complete attempt it plans anew
and adds what the source has gained since.

The number of Spark jobs is fixed: it does not grow with experiments, runs or keys.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.operators.audit import may_repeat_keys, store_key_check
from runshift.operators.mapping import (
    classify_experiments, create_experiments, experiment_failures, experiment_map, map_runs,
)
from runshift.operators.metrics import latest_metrics
from runshift.operators.outcomes import (
    bad_runs, outcome_columns, run_outcomes, unreadable_file_runs,
)
from runshift.operators.reports import failed_runs, migration_summary, migration_totals
from runshift.operators.selection import select_experiments
from runshift.operators.transform import (
    copy_artifacts, copy_metrics, copy_params, copy_tags, create_runs,
)
from runshift.options import MigrationOptions
from runshift.plans.attempts import begin_attempt, finish_attempt
from runshift.schemas import TABLE_KEYS
from runshift.sources.marked import exists, mark
from runshift.sources.store import FILE_SCHEMES, Store, append_table, read_store

#: Order of the appends: runs last, so that a run is visible only with all its children.
WRITE_ORDER = ("experiments", "tags", "params", "metrics", "artifacts", "runs")


class StagingConflict(ValueError):
    """The staging folder holds the plan of another job; nothing was written."""


class StoreKeyError(ValueError):
    """A store holds a repeated id, name or child key; nothing was written."""


@dataclass(frozen=True)
class MigrationPlan:
    """The lazily computed relations of one migration."""

    options: MigrationOptions
    classified: DataFrame  # every selected experiment, with its failure reason
    latest: DataFrame  # latest point per source (run_id, key)
    outcomes: DataFrame  # one row per run of a migrating experiment

    @property
    def experiment_map(self) -> DataFrame:
        return experiment_map(self.classified)

    @property
    def failures(self) -> DataFrame:
        return experiment_failures(self.classified)

    @property
    def run_map(self) -> DataFrame:
        return self.outcomes.select("source_run_id", "target_run_id", "source_experiment_id",
                                    "target_experiment_id")

    def run_outcomes(self) -> DataFrame:
        return outcome_columns(self.outcomes)

    def summary(self, with_failed_ids: bool = True) -> DataFrame:
        return migration_summary(self.experiment_map, self.outcomes, with_failed_ids)

    def totals(self) -> DataFrame:
        return migration_totals(self.classified)

    def failed_runs(self) -> DataFrame:
        return failed_runs(self.experiment_map, self.outcomes)

    def target_rows(self, source: Store) -> dict[str, DataFrame]:
        """The rows to add to each target table."""
        o = self.options
        rows = {
            "experiments": create_experiments(self.experiment_map),
            "tags": copy_tags(source.tags, self.outcomes, o.drop_tags),
            "params": copy_params(source.params, self.outcomes),
            "metrics": copy_metrics(self.latest, self.outcomes, o),
            "runs": create_runs(self.outcomes, o),
        }
        if not o.only_runs:
            rows["artifacts"] = copy_artifacts(source.artifacts, self.outcomes, o.migration_id)
        return rows


def plan_migration(source: Store, target_experiments: DataFrame, selected: DataFrame,
                   options: MigrationOptions, *, latest: DataFrame | None = None,
                   classified: DataFrame | None = None,
                   only_selected_children: bool = False) -> MigrationPlan:
    """Every relation of a migration of ``selected``, computed lazily; nothing is written.

    ``latest`` and ``classified`` may be passed in when they were already computed (for
    instance read back from staging), so the metric log is aggregated only once. With
    ``only_selected_children`` the params, latest metrics and files are restricted to the
    runs of the selected experiments by a semi join on run ids. The log is reduced where it is
    read, so that its points are neither shuffled nor sorted for that join; Spark filters them
    before that when the run ids are few enough to be broadcast.
    """
    if classified is None:
        classified = classify_experiments(selected, target_experiments, options.migration_id,
                                          options.artifact_root)
    run_plan = map_runs(source.runs, experiment_map(classified), options.migration_id)
    params, files = source.params, source.artifacts
    found = latest_metrics(source.metrics)
    if only_selected_children:
        ids = run_plan.select(F.col("source_run_id").alias("run_id"))
        params, found, files = (t.join(ids, "run_id", "left_semi")
                                for t in (params, found, files))
    if latest is None:
        latest = found
    files = None if options.only_runs else files
    bad = bad_runs(params, latest, files if options.artifacts_fail_runs else None)
    bad_files = None if files is None else unreadable_file_runs(files)
    return MigrationPlan(options, classified, latest,
                         run_outcomes(run_plan, bad, options, bad_files))


def migrate_experiments(source: Store, target_experiments: DataFrame, selected: DataFrame,
                        options: MigrationOptions) -> MigrationPlan:
    """Resolve the selected experiments, decide every run's outcome and summarise, all
    experiments at once and without writing; ``.summary()`` is the per-experiment report."""
    return plan_migration(source, target_experiments, selected, options)


def migrate_runs(source: Store, plan: MigrationPlan) -> dict[str, DataFrame]:
    """The new run, tag, param, metric and artifact rows of a plan, plus its outcomes
    (under ``'outcomes'``). A failed run contributes no row; with ``only_runs`` there is no
    artifact entry, so no file is read."""
    return {**plan.target_rows(source), "outcomes": plan.run_outcomes()}


def check_unique_keys(source: Store, target: Store, with_artifacts: bool = True) -> None:
    """Raise :class:`StoreKeyError` when either store repeats a key or an experiment name.

    One counting job covers the hashes of every key of both stores. The keys themselves are
    compared only if a hash is repeated. Without ``with_artifacts`` the artifact tables are not read.
    """
    stores = {"source": source, "target": target}
    if not may_repeat_keys(stores, with_artifacts):
        return
    problems = store_key_check(stores, with_artifacts)
    if problems.count():
        shown = "; ".join(f"{r.store}.{r.table_name}({r.key_columns})={r.key_value} x"
                          f"{r.occurrences}" for r in problems.limit(5).collect())
        raise StoreKeyError(f"repeated keys, nothing written: {shown}")


def describe_job(source: Store, options: MigrationOptions, **selector) -> str:
    """What one migration does, as text: its source, what it selects, and its options."""
    given = {k: sorted(set(v)) if k == "experiment_ids" else v
             for k, v in selector.items() if v or v == []}
    chosen = "all_experiments" if "all_experiments" in given else next(
        (k for k in ("experiment_ids", "experiment_id", "experiment_name") if k in given), None)
    where = (source.address.kind, source.address.location, source.address.table_prefix)
    return json.dumps({"source": where, "selector": [chosen, given.get(chosen)],
                       "options": asdict(options)}, sort_keys=True)


def default_staging(spark: SparkSession, target: Store, job: str) -> str:
    """``<spark.checkpoint.dir>/runshift-staging/<target hash>/<job hash>``: a retry finds its
    own staged plan, and no other job's."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir on the session or pass staging_uri")
    where = f"{target.address.kind}:{target.address.location}|{target.address.table_prefix}"
    digests = (hashlib.md5(text.encode("utf-8")).hexdigest() for text in (where, job))
    return "/".join([base.rstrip("/"), "runshift-staging", *digests])


def stage_plan(spark: SparkSession, source: Store, target_experiments: DataFrame,
               options: MigrationOptions, staging: str, *,
               only_selected_children: bool | None = None, **selector) -> MigrationPlan:
    """Save the relations of a plan to ``staging`` and return the plan read back from it.

    ``selector`` is one of :func:`select_experiments`. The latest metrics and the classified
    experiments are written first and the outcomes are computed from them, so the metric log
    is read once. When the complete plan of the same job is already there (a resumed
    migration), it is reused as it is; another job's plan is an error.
    """
    job = describe_job(source, options, **selector)
    manifest = f"{staging}/_manifest"
    if exists(spark, manifest):
        if spark.read.parquet(manifest).first()["label"] != job:
            raise StagingConflict(f"{staging} holds the plan of another job, nothing written")
    else:
        selected = select_experiments(source.experiments, **selector)
        some = (not selector.get("all_experiments") if only_selected_children is None
                else only_selected_children)
        first = plan_migration(source, target_experiments, selected, options,
                               only_selected_children=some)
        first.latest.write.mode("overwrite").parquet(f"{staging}/latest_metrics")
        first.classified.write.mode("overwrite").parquet(f"{staging}/classified")
        again = plan_migration(source, target_experiments, selected, options,
                               latest=spark.read.parquet(f"{staging}/latest_metrics"),
                               classified=spark.read.parquet(f"{staging}/classified"),
                               only_selected_children=some)
        again.outcomes.write.mode("overwrite").parquet(f"{staging}/outcomes")
        mark(spark, manifest, job)
    return MigrationPlan(options,
                         spark.read.parquet(f"{staging}/classified"),
                         spark.read.parquet(f"{staging}/latest_metrics"),
                         spark.read.parquet(f"{staging}/outcomes"))


@dataclass(frozen=True)
class MigrationReport:
    plan: MigrationPlan
    staging: str
    summary: DataFrame
    failures: DataFrame
    totals: DataFrame
    failed_runs: DataFrame
    target: Store
    failed_files: DataFrame | None = None  # of file trees: what could not be read, and why


class FileCopier(Protocol):
    """How files are copied that lie elsewhere than in the artifact table."""

    def fetch(self, source: Store, target: Store, selected: DataFrame, folder: str) -> DataFrame:
        """Copy the files of the selected experiments aside; return the artifact table that says
        which could be read (content not NULL)."""

    def keep(self, plan: MigrationPlan) -> None:
        """Put the files of the runs that are copied in their place."""

    def failed(self) -> DataFrame:
        """The files that could not be read."""


def append_missing(target: Store, logical: str, rows: DataFrame,
                   staging: str | None = None) -> None:
    """Append the rows whose key is not yet in the target table.

    A left anti join against the table's key columns does it. For heavy rows (artifact
    files) pass ``staging``: the existing keys that clash with new ones (none on a first
    run, few on a resumed one) are then found on key columns alone and saved, so the final
    anti join knows their exact size and broadcasts them, and the file bytes never shuffle.
    """
    keys = list(TABLE_KEYS[logical])
    existing = target.reread_table(logical).select(*keys)
    if staging:
        path = f"{staging}/clashing_keys/{logical}"
        existing.join(rows.select(*keys), keys, "left_semi").write.mode("overwrite").parquet(path)
        existing = target.spark.read.parquet(path)
    append_table(target, logical, rows.join(existing, keys, "left_anti"))


def migrate_stores(source: Store, target: Store, options: MigrationOptions, *,
                   staging_uri: str | None = None, files: FileCopier | None = None,
                   **selector) -> MigrationReport:
    """Migrate between two opened stores (see the module docstring for the steps).

    ``files`` takes the place of the artifact table, for stores whose artifacts lie elsewhere.

    ``selector`` is one of :func:`select_experiments`. Jobs that share a migration id but
    differ in what they select or how are each done in full; what one has copied, another
    doesn't copy again.
    """
    spark = source.spark
    files = None if options.only_runs else files
    check_unique_keys(source, target, not options.only_runs and files is None)
    selected = select_experiments(source.experiments, **selector)  # an unknown id ends here
    job = describe_job(source, options, **selector)
    attempt = begin_attempt(target, options.migration_id, job,
                            staging_uri or default_staging(spark, target, job))
    if files:
        source = source.with_table(
            "artifacts", files.fetch(source, target, selected, attempt.folder))
    plan = stage_plan(spark, source, target.experiments, options, attempt.folder, **selector)
    rows = plan.target_rows(source)
    for logical in WRITE_ORDER:
        if logical == "artifacts" and files:
            files.keep(plan)
        elif logical in rows and attempt.first and logical != "experiments":
            append_table(target, logical, rows[logical])
        elif logical in rows:
            append_missing(target, logical, rows[logical],
                           attempt.folder if logical == "artifacts" else None)
    finish_attempt(target, attempt)
    return MigrationReport(plan, attempt.folder, plan.summary(), plan.failures, plan.totals(),
                           plan.failed_runs(), target.reread(), files.failed() if files else None)


def migrate(spark: SparkSession, source_uri: str, target_uri: str, options: MigrationOptions,
            *, staging_uri: str | None = None, source_prefix: str = "", target_prefix: str = "",
            jdbc_properties: dict[str, str] | None = None,
            file_schemes: Sequence[str] = FILE_SCHEMES, **selector) -> MigrationReport:
    """Open both stores by address and migrate; see :func:`migrate_stores`."""
    source = read_store(spark, source_uri, source_prefix, jdbc_properties=jdbc_properties,
                        file_schemes=file_schemes)
    target = read_store(spark, target_uri, target_prefix, missing_as_empty=True,
                        jdbc_properties=jdbc_properties, file_schemes=file_schemes)
    return migrate_stores(source, target, options, staging_uri=staging_uri, **selector)


def preview(source: Store, target: Store, options: MigrationOptions, *,
            all_experiments: bool = True, experiment_id: str | None = None,
            experiment_name: str | None = None) -> DataFrame:
    """The summary a migration would report, computed without writing anything."""
    selected = select_experiments(source.experiments, all_experiments=all_experiments,
                                  experiment_id=experiment_id, experiment_name=experiment_name)
    return plan_migration(source, target.experiments, selected, options).summary()


__all__ = [
    "FileCopier", "MigrationPlan", "MigrationReport", "StagingConflict", "StoreKeyError", "WRITE_ORDER",
    "append_missing", "check_unique_keys", "default_staging", "describe_job", "migrate",
    "migrate_experiments", "migrate_runs",
    "migrate_stores", "plan_migration",
    "preview", "stage_plan",
]