"""Several migrations into one target, checks on damaged targets, and follow-up jobs."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from runshift.operators.metrics import late_metric_points
from runshift.operators.selection import ExperimentNotFound
from runshift.options import MigrationOptions
from runshift.plans.migrate import StagingConflict, migrate_stores, plan_migration
from runshift.plans.refresh import refresh_migration
from runshift.sources.store import parse_store_uri, read_store, run_id_ranges, split_login
from tests.stores import R1, R2, R3, R4, open_tiny, tiny_source, tiny_target, write_store

NOTEBOOK = MigrationOptions.notebook("m1", 1_800_000_000_000, "file:/target")
TABLES = ("experiments", "runs", "tags", "params", "metrics", "artifacts")
GOOD = "9" * 32


def new_id(run_id: str, migration: str = "m1") -> str:
    return hashlib.md5(f"{migration}:run:{run_id}".encode()).hexdigest()


@pytest.fixture()
def stores(spark, work):
    """The tiny stores, with a second run that can be copied, nested under the first."""
    tiny_source(spark, work)
    tiny_target(spark, work)
    write_store(spark, f"{work}/more", runs=[(GOOD, "2", "FINISHED", 5, 6, "active", "file:/x")],
                tags=[(GOOD, "sys.parentRunId", R1), (GOOD, "team", "y")],
                artifacts=[(GOOD, "ok.txt", b"ok"), (GOOD, "lost.txt", None)])
    for table in ("runs", "run_tags", "artifact_files"):
        spark.read.parquet(f"{work}/more/{table}.parquet").write.mode("append").parquet(
            f"{work}/{table}.parquet")
    return open_tiny(spark, work)


def contents(store) -> dict[str, list[str]]:
    return {t: sorted(map(str, store.reread_table(t).collect())) for t in TABLES}


def test_jobs_under_one_migration_id_are_each_done_in_full(stores, spark, work):
    source, target = stores
    one = migrate_stores(source, target, NOTEBOOK, experiment_id="2")
    assert {r.run_id for r in one.target.runs.collect()} == {"e" * 32, new_id(GOOD)}
    every = migrate_stores(source, target, NOTEBOOK, all_experiments=True)
    assert {r.source_experiment_id for r in every.summary.collect()} == {"1", "2"}
    assert {r.run_id for r in every.target.runs.collect()} == {"e" * 32, new_id(GOOD), new_id(R1)}


def test_runs_only_and_then_in_full_leaves_unreadable_trees_out(stores):
    source, target = stores
    migrate_stores(source, target, NOTEBOOK.with_changes(only_runs=True), all_experiments=True)
    report = migrate_stores(source, target, NOTEBOOK, all_experiments=True)
    assert {r.run_id for r in report.target.artifacts.collect()} == {new_id(R1)}


def test_runs_only_works_where_the_file_table_cannot_be_read(stores, spark):
    source, target = stores
    broken = source.artifacts.withColumn("content", F.raise_error(F.lit("read")).cast("binary")) \
        .withColumn("path", F.raise_error(F.lit("read")))
    report = migrate_stores(source.with_table("artifacts", broken), target,
                            NOTEBOOK.with_changes(only_runs=True), all_experiments=True)
    assert report.target.runs.count() == 3


def test_another_jobs_staging_folder_is_refused(stores, work):
    source, target = stores
    migrate_stores(source, target, NOTEBOOK, experiment_id="2", staging_uri=f"{work}/staging")
    before = contents(target)
    with pytest.raises(StagingConflict):
        migrate_stores(source, target, NOTEBOOK, all_experiments=True,
                       staging_uri=f"{work}/staging")
    assert contents(target) == before


def test_selected_experiments(stores):
    source, target = stores
    for ids, error in (([], ValueError), (["1", "404"], ExperimentNotFound)):
        with pytest.raises(error):
            migrate_stores(source, target, NOTEBOOK, experiment_ids=ids)
    report = migrate_stores(source, target, NOTEBOOK, experiment_ids=["2", "2"])
    assert [r.source_experiment_id for r in report.summary.collect()] == ["2"]


# Damage made up for the tests: each change to a migrated target, and the check that sees it.
DAMAGE = {
    "a lost tag": ("tags", lambda t: t.where("key != 'team'"), "tags_ok"),
    "a changed param": ("params", lambda t: t.withColumn("value", F.lit("2")), "params_ok"),
    "a changed metric": ("metrics", lambda t: t.withColumn("value", F.lit(7.0)), "metrics_ok"),
    "altered bytes": ("artifacts", lambda t: t.withColumn(
        "content", F.lit("x").cast("binary")), "artifacts_ok"),
}


def test_refresh_ends_like_a_full_migration(stores, spark, work):
    source, target = stores
    early = source.with_table("runs", source.runs.where(F.col("run_id") == R1)) \
        .with_table("metrics", source.metrics.where("step < 2")) \
        .with_table("tags", source.tags.withColumn("value", F.lit("old"))) \
        .with_table("artifacts", source.artifacts.withColumn("content", F.lit("x").cast("binary")))
    first = migrate_stores(early, target, NOTEBOOK, all_experiments=True).target
    later = NOTEBOOK.with_changes(migrated_at=NOTEBOOK.migrated_at + 1)
    now = refresh_migration(source, first, later, all_experiments=True)
    assert {(r.source_run_id, r.change, r.metrics_changed) for r in now.collect()} == {
        (R1, "updated", 1), (GOOD, "added", 0)}
    left = first.reread()

    tiny_target(spark, f"{work}/whole")
    whole = read_store(spark, f"{work}/whole", "target_", missing_as_empty=True)
    full = migrate_stores(source, whole, later, all_experiments=True).target
    for table in TABLES:
        assert sorted(map(str, left.table(table).collect())) == sorted(
            map(str, full.table(table).collect())), table
    again = refresh_migration(source, left, later, all_experiments=True)
    assert {r.change for r in again.collect()} == {"unchanged"}

    # R1 can't be copied any more: its copy stays.
    broken = source.with_table("params", source.params.withColumn(
        "value", F.when(F.col("run_id") != R1, F.col("value"))))
    kept = refresh_migration(broken, left, later, all_experiments=True)
    assert [r.source_run_id for r in kept.collect()] == [GOOD]
    assert left.reread_table("runs").where(F.col("run_id") == new_id(R1)).count() == 1


def test_late_points_of_a_hot_run(spark):
    runs = spark.createDataFrame([(R1, 100), (R2, None), (R3, 50)], "run_id string, end_time long")
    log = spark.createDataFrame([(R1, t) for t in range(90, 140)] + [(R2, 500), (R3, 50), (R4, 9)],
                                "run_id string, logged_at long")
    assert [tuple(r) for r in late_metric_points(runs, log).collect()] == [(R1, 39, 101, 39)]


def test_database_addresses_and_ranges():
    assert split_login("postgresql://me:p%40ss@host:5/db") == (
        "postgresql://host:5/db", {"user": "me", "password": "p@ss"})
    assert split_login("/data/a@b") == ("/data/a@b", {})
    assert parse_store_uri("hdfs://n/x", file_schemes=("hdfs",)).kind == "parquet"
    ranges = run_id_ranges()
    assert len(ranges) == 16 and ranges[0].startswith("run_id < '1'") and ranges[-1] == "run_id >= 'f'"
