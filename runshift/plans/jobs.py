"""Packaged jobs over one store folder.

Each job takes ``(spark, store_dir)``: a folder holding a source store (tables
``experiments``, ``runs``, ``run_tags``, ``run_params``, ``metric_log``,
``artifact_files``) and a target store under the ``target_`` prefix (tables missing from
the target read as empty). They write nothing and return a DataFrame, using the packaged
job configuration below unless options are passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runshift.operators import artifacts as art
from runshift.operators import audit, mapping, metrics, reports, selection, tags, transform
from runshift.operators.lineage import run_lineage as _run_lineage
from runshift.operators.outcomes import outcome_columns
from runshift.options import MigrationOptions
from runshift.plans import followup
from runshift.plans.migrate import MigrationPlan, plan_migration
from runshift.sources.store import CLUSTER_SCHEMES, Store, read_store, store_row_counts

#: Packaged job configuration: the first migration ("m1") of a store, stamped at one fixed
#: instant (epoch ms) so that re-running a job reproduces its ids and rows exactly, with
#: created experiments placed under ``file:/target``.
MIGRATION_ID = "m1"
MIGRATED_AT = 1_800_000_000_000
ARTIFACT_ROOT = "file:/target"
#: Table-name prefix of the target store inside a store folder.
TARGET_PREFIX = "target_"
#: Selector values of the single-experiment jobs: the default experiment.
DEFAULT_EXPERIMENT_ID = "0"
DEFAULT_EXPERIMENT_NAME = "Default"
#: Directory listed by the single-directory artifact listing.
LISTED_DIR = "model"


def notebook_options(**overrides) -> MigrationOptions:
    return MigrationOptions.notebook(MIGRATION_ID, MIGRATED_AT, ARTIFACT_ROOT, **overrides)


def script_options(**overrides) -> MigrationOptions:
    return MigrationOptions.script(MIGRATION_ID, MIGRATED_AT, ARTIFACT_ROOT, **overrides)


def open_store(spark: SparkSession, store_dir: str, prefix: str = "",
               missing_as_empty: bool = False) -> Store:
    """A store folder, on whichever file system the cluster has it."""
    return read_store(spark, store_dir, prefix, missing_as_empty=missing_as_empty,
                      file_schemes=CLUSTER_SCHEMES, on_first_use=True)


def open_target(spark: SparkSession, store_dir: str) -> Store:
    """The target store of a folder, which starts with experiments and runs alone. Other tables
    with its prefix belong to other jobs."""
    return read_store(spark, store_dir, TARGET_PREFIX, file_schemes=CLUSTER_SCHEMES,
                      tables=("experiments", "runs"), on_first_use=True)


def open_stores(spark: SparkSession, store_dir: str) -> tuple[Store, Store]:
    return open_store(spark, store_dir), open_target(spark, store_dir)


def full_plan(spark: SparkSession, store_dir: str,
              options: MigrationOptions | None = None) -> tuple[Store, Store, MigrationPlan]:
    """Plan a migration of every experiment (nothing is written)."""
    source, target = open_stores(spark, store_dir)
    plan = plan_migration(source, target.experiments, selection.select_all(source.experiments),
                          options or notebook_options())
    return source, target, plan


# Entry point: the dry run of a full migration.

def migration_preview(spark: SparkSession, store_dir: str) -> DataFrame:
    """Where each experiment would go, and how many of its runs would succeed or fail."""
    return full_plan(spark, store_dir)[2].summary()


# Stores and selection.

def read_store_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    return store_row_counts(*open_stores(spark, store_dir))


def target_lookalike_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Target runs that already name a run about to be migrated in one of their tags."""
    _, target, plan = full_plan(spark, store_dir)
    tags_there = spark.read.parquet(f"{store_dir}/{TARGET_PREFIX}run_tags.parquet")
    return followup.lookalike_runs(plan, target.runs, tags_there)


def store_key_check(spark: SparkSession, store_dir: str) -> DataFrame:
    source, target = open_stores(spark, store_dir)
    return audit.store_key_check({"source": source, "target": target})


def select_all(spark: SparkSession, store_dir: str) -> DataFrame:
    return selection.select_all(open_store(spark, store_dir).experiments)


def select_by_id(spark: SparkSession, store_dir: str) -> DataFrame:
    return selection.select_by_id(open_store(spark, store_dir).experiments,
                                  DEFAULT_EXPERIMENT_ID)


def select_by_name(spark: SparkSession, store_dir: str) -> DataFrame:
    return selection.select_by_name(open_store(spark, store_dir).experiments,
                                    DEFAULT_EXPERIMENT_NAME)


def scan_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    source = open_store(spark, store_dir)
    return selection.scan_runs(source.runs, selection.select_all(source.experiments))


def source_catalog_listing(spark: SparkSession, store_dir: str) -> DataFrame:
    return selection.experiment_catalog(open_store(spark, store_dir).experiments)


# Experiments and the run map.

def experiment_failures(spark: SparkSession, store_dir: str) -> DataFrame:
    return full_plan(spark, store_dir)[2].failures


def resolve_experiments(spark: SparkSession, store_dir: str) -> DataFrame:
    return full_plan(spark, store_dir)[2].experiment_map.drop("target_artifact_location")


def create_experiments(spark: SparkSession, store_dir: str) -> DataFrame:
    return mapping.create_experiments(full_plan(spark, store_dir)[2].experiment_map)


def append_to_target(spark: SparkSession, store_dir: str) -> DataFrame:
    _, target, plan = full_plan(spark, store_dir)
    return mapping.append_to_target(target.experiments,
                                    mapping.create_experiments(plan.experiment_map),
                                    ["experiment_id"])


def map_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    return full_plan(spark, store_dir)[2].run_map


def rekey_children(spark: SparkSession, store_dir: str) -> DataFrame:
    source, _, plan = full_plan(spark, store_dir)
    return mapping.rekey(source.tags, plan.run_map)


# Outcomes and the rows to write.

def run_outcomes(spark: SparkSession, store_dir: str) -> DataFrame:
    return outcome_columns(full_plan(spark, store_dir)[2].outcomes)


def run_outcomes_script(spark: SparkSession, store_dir: str) -> DataFrame:
    return outcome_columns(full_plan(spark, store_dir, script_options())[2].outcomes)


def create_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    return transform.create_runs(full_plan(spark, store_dir)[2].outcomes, notebook_options())


def start_time_policy(spark: SparkSession, store_dir: str) -> DataFrame:
    options = script_options()
    return transform.start_time_policy(full_plan(spark, store_dir, options)[2].outcomes, options)


def finalize_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    options = notebook_options()
    return transform.finalize_runs(full_plan(spark, store_dir, options)[2].outcomes, options)


def copy_tags(spark: SparkSession, store_dir: str) -> DataFrame:
    source, _, plan = full_plan(spark, store_dir)
    return transform.copy_tags(source.tags, plan.outcomes, plan.options.drop_tags)


def copy_params(spark: SparkSession, store_dir: str) -> DataFrame:
    source, _, plan = full_plan(spark, store_dir)
    return transform.copy_params(source.params, plan.outcomes)


def copy_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, plan = full_plan(spark, store_dir)
    return transform.copy_metrics(plan.latest, plan.outcomes, plan.options)


def copy_artifacts(spark: SparkSession, store_dir: str) -> DataFrame:
    source, _, plan = full_plan(spark, store_dir)
    return transform.copy_artifacts(source.artifacts, plan.outcomes, plan.options.migration_id)


def run_records(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return transform.run_records(s.runs, s.tags, s.params, s.metrics)


# Tags and metrics.

def scrub_tags(spark: SparkSession, store_dir: str) -> DataFrame:
    return tags.scrub_tags(open_store(spark, store_dir).tags, notebook_options().drop_tags)


def dropped_tags(spark: SparkSession, store_dir: str) -> DataFrame:
    return tags.dropped_tags(open_store(spark, store_dir).tags, notebook_options().drop_tags)


def parent_links_dropped(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return tags.parent_links_dropped(s.runs, s.tags)


def run_lineage(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return _run_lineage(s.runs, s.tags)


def latest_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    return metrics.latest_metrics(open_store(spark, store_dir).metrics)


def metric_history_dropped(spark: SparkSession, store_dir: str) -> DataFrame:
    return metrics.metric_history_dropped(open_store(spark, store_dir).metrics)


def metric_log_duplicates(spark: SparkSession, store_dir: str) -> DataFrame:
    return metrics.metric_log_duplicates(open_store(spark, store_dir).metrics)


def late_metric_points(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return metrics.late_metric_points(s.runs, s.metrics)


def approx_metric_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    return metrics.approx_metric_quantiles(open_store(spark, store_dir).metrics)


# Reports.

def migration_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    return full_plan(spark, store_dir)[2].summary(with_failed_ids=False)


def migration_summary_script(spark: SparkSession, store_dir: str) -> DataFrame:
    return full_plan(spark, store_dir, script_options())[2].summary(with_failed_ids=False)


def failed_run_ids(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.failed_run_ids(full_plan(spark, store_dir)[2].summary())


def migration_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    return full_plan(spark, store_dir)[2].totals()


def summary_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.summary_lines(full_plan(spark, store_dir)[2].summary(with_failed_ids=False))


def failed_runs_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return full_plan(spark, store_dir)[2].failed_runs()


def resurrected_records(spark: SparkSession, store_dir: str) -> DataFrame:
    _, _, plan = full_plan(spark, store_dir)
    return audit.resurrected_records(plan.classified, plan.outcomes)


# Artifacts.

def list_artifacts(spark: SparkSession, store_dir: str) -> DataFrame:
    return art.list_artifacts(open_store(spark, store_dir).artifacts)


def list_artifact_dir(spark: SparkSession, store_dir: str) -> DataFrame:
    return art.list_artifacts(open_store(spark, store_dir).artifacts, LISTED_DIR)


def runs_with_artifacts(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return art.runs_with_artifacts(s.runs, s.artifacts)


def artifact_paths(spark: SparkSession, store_dir: str) -> DataFrame:
    source, _, plan = full_plan(spark, store_dir)
    return art.artifact_paths(source.artifacts, plan.outcomes)


def artifact_outcomes(spark: SparkSession, store_dir: str) -> DataFrame:
    return art.artifact_outcomes(open_store(spark, store_dir).artifacts)


def unsafe_artifact_paths(spark: SparkSession, store_dir: str) -> DataFrame:
    return art.unsafe_artifact_paths(open_store(spark, store_dir).artifacts)


def approx_artifact_size_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    return art.approx_artifact_size_quantiles(open_store(spark, store_dir).artifacts)


# Store audits.

def orphan_child_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    return audit.orphan_child_rows(open_store(spark, store_dir))


def case_conflicting_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    return audit.case_conflicting_keys(open_store(spark, store_dir))


def experiment_name_near_misses(spark: SparkSession, store_dir: str) -> DataFrame:
    source, target = open_stores(spark, store_dir)
    return audit.experiment_name_near_misses(source.experiments, target.experiments)


def source_name_collisions(spark: SparkSession, store_dir: str) -> DataFrame:
    return audit.source_name_collisions(open_store(spark, store_dir).experiments)


def migration_size_by_experiment(spark: SparkSession, store_dir: str) -> DataFrame:
    return audit.migration_size_by_experiment(open_store(spark, store_dir))


def approx_distinct_keys_by_experiment(spark: SparkSession, store_dir: str) -> DataFrame:
    return audit.approx_distinct_keys_by_experiment(open_store(spark, store_dir))


# Triage reports of a planned migration.

def failures_by_stage(spark: SparkSession, store_dir: str) -> DataFrame:
    plan = full_plan(spark, store_dir)[2]
    return reports.failures_by_stage(plan.experiment_map, plan.outcomes)


def run_status_mix(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.run_status_mix(full_plan(spark, store_dir)[2].outcomes)
