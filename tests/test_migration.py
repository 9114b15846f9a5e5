"""Stores, whole migrations, retries and artifact trees, written to a new folder per test."""

from __future__ import annotations

import contextlib
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from runshift.operators.selection import ExperimentNotFound
from runshift.options import MigrationOptions
from runshift.plans.migrate import StoreKeyError, migrate
from runshift.schemas import METRICS, RUNS
from runshift.sources.marked import exists
from runshift.sources.store import (
    StoreSchemaError, UnsupportedStoreError, parse_store_uri, read_store,
)
from runshift.streaming.metrics import read_latest_metrics, start_latest_metrics
from runshift.streaming.sources import stream_table
from tests.stores import R1, R2, tiny_source, tiny_target, write_store

NOTEBOOK = MigrationOptions.notebook("m1", 1_800_000_000_000, "file:/target")


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("uri", ["http://tracking:5000", "https://x", "ftp://x/y", "s3x://b", "hdfs://n/x", "c:/x"])
def test_rejects_unsupported_addresses(uri):
    with pytest.raises(UnsupportedStoreError):
        parse_store_uri(uri)


@pytest.mark.parametrize("uri,kind,location", [
    ("file:/data/store", "parquet", "file:/data/store"), ("/data/store/", "parquet", "/data/store"),
    ("jdbc:postgresql://h/db", "jdbc", "jdbc:postgresql://h/db"),
    ("postgresql://h/db", "jdbc", "jdbc:postgresql://h/db"),
    ("mysql://h/db", "jdbc", "jdbc:mysql://h/db"),
    ("sqlite:///tmp/x.db", "jdbc", "jdbc:sqlite:/tmp/x.db")])
def test_classifies_addresses(uri, kind, location):
    address = parse_store_uri(uri)
    assert (address.kind, address.location) == (kind, location)


def test_schema_is_enforced_and_missing_target_tables_are_empty(spark, work):
    write_store(spark, work, "target_", experiments=[("0", "a", "l", "active")])
    target = read_store(spark, work, "target_", missing_as_empty=True)
    assert target.tags.count() == 0 and target.tags.schema == read_store(
        spark, work, "target_", missing_as_empty=True).tags.schema
    with pytest.raises(Exception):
        read_store(spark, work, "target_")  # a source must have every table
    spark.createDataFrame([("r", "e")], "run_id string, experiment_id string") \
        .write.parquet(f"{work}/bad_runs.parquet")
    with pytest.raises(StoreSchemaError):
        read_store(spark, work, "bad_", missing_as_empty=True)
    spark.createDataFrame([("r", "k", "not a number", 1, 1)],
                          "run_id string, key string, value string, step long, logged_at long") \
        .write.parquet(f"{work}/typed_metric_log.parquet")
    with pytest.raises(StoreSchemaError):
        read_store(spark, work, "typed_", missing_as_empty=True)


def _migrate(spark, work, options=NOTEBOOK, **kw):
    kw.setdefault("all_experiments", True)
    return migrate(spark, work, work, options, target_prefix="target_",
                   staging_uri=f"{work}/staging-{options.migration_id}", **kw)


def _before(spark, work):
    """The target as the tiny fixture wrote it (rebuilt in a sibling folder)."""
    tiny_target(spark, work + "-before")
    return read_store(spark, work + "-before", "target_", missing_as_empty=True)


def test_retry_adds_nothing_and_new_id_copies_again(spark, work):
    tiny_source(spark, work)
    tiny_target(spark, work)
    _migrate(spark, work)
    counts = {t: read_store(spark, work, "target_", missing_as_empty=True).table(t).count()
              for t in ("experiments", "runs", "tags", "params", "metrics", "artifacts")}
    _migrate(spark, work)  # same migration id: a retry
    again = read_store(spark, work, "target_", missing_as_empty=True)
    assert {t: again.table(t).count() for t in counts} == counts
    report = _migrate(spark, work, NOTEBOOK.with_changes(migration_id="m2"))
    assert report.target.runs.count() == counts["runs"] + 1
    assert report.target.experiments.count() == counts["experiments"]  # reused by name
    assert report.totals.first().experiments_migrated == 2


def test_bad_store_or_selector_writes_nothing(spark, work):
    tiny_source(spark, work)
    tiny_target(spark, work)
    before = read_store(spark, work, "target_", missing_as_empty=True).runs.count()
    with pytest.raises(ExperimentNotFound):
        _migrate(spark, work, all_experiments=False, experiment_id="404")
    write_store(spark, work, "dup_", experiments=[("1", "x", "l", "active"),
                                                  ("2", "x", "l", "active")],
                runs=[], tags=[], params=[], metrics=[], artifacts=[])
    with pytest.raises(StoreKeyError):
        migrate(spark, work, work, NOTEBOOK, source_prefix="dup_", target_prefix="target_",
                all_experiments=True, staging_uri=f"{work}/staging-dup")
    assert read_store(spark, work, "target_", missing_as_empty=True).runs.count() == before
    assert read_store(spark, work, "target_", missing_as_empty=True).tags.count() == 0


def test_only_runs_never_reads_artifacts(spark, work):
    tiny_source(spark, work)
    tiny_target(spark, work)
    from runshift.operators.selection import select_all
    from runshift.plans.migrate import plan_migration

    source, target = read_store(spark, work), read_store(spark, work, "target_",
                                                         missing_as_empty=True)
    plan = plan_migration(source, target.experiments, select_all(source.experiments),
                          NOTEBOOK.with_changes(only_runs=True))
    assert "artifact_files" not in plan_text(plan.summary())
    report = _migrate(spark, work, NOTEBOOK.with_changes(only_runs=True))
    assert report.target.artifacts.count() == 0


def test_preview_plan_stays_in_the_jvm(spark, work):
    tiny_source(spark, work)
    tiny_target(spark, work)
    from runshift.operators.selection import select_all
    from runshift.plans.migrate import plan_migration

    source, target = read_store(spark, work), read_store(spark, work, "target_",
                                                         missing_as_empty=True)
    plan = plan_migration(source, target.experiments, select_all(source.experiments), NOTEBOOK)
    text = plan_text(plan.summary())
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("least_updates", [1, 100_000])
def test_streaming_latest_metrics_matches_batch(spark, work, least_updates):
    rows = [("r", "k", float(i), i % 7, i) for i in range(50)] + [("r", "k", None, 99, 0)]
    df = spark.createDataFrame(rows, METRICS)
    table = f"{work}/src/metric_log.parquet"
    for i in range(3):
        df.where(F.col("logged_at") % 3 == i).coalesce(1).write.mode("append").parquet(table)
        stream = stream_table(spark, f"{work}/src", "metric_log", METRICS, 1)
        start_latest_metrics(stream, f"{work}/ck", f"{work}/out",
                             least_updates=least_updates).awaitTermination()
    assert exists(spark, f"{work}/out/summaries") == (least_updates == 1)
    got = read_latest_metrics(spark, f"{work}/out").collect()
    assert len(got) == 1 and got[0].step == 99 and got[0].value is None


def test_runs_table_schema_for_streams(spark):
    assert [f.name for f in RUNS.fields][:2] == ["run_id", "experiment_id"]


def test_single_experiment_migration_copies_only_its_runs(spark, work):
    tiny_source(spark, work)
    tiny_target(spark, work)
    report = _migrate(spark, work, all_experiments=False, experiment_id="1")
    summary = report.summary.collect()
    assert [(r.source_experiment_id, r.total_runs, r.failed_run_ids) for r in summary] == [
        ("1", 2, [R2])]
    after = report.target
    assert {r.run_id for r in after.runs.collect()} == {"e" * 32, md5("m1:run:" + R1)}
    assert after.experiments.count() == 2  # experiment "1" reuses target "0"; nothing created
    assert {r.run_id for r in after.metrics.collect()} == {md5("m1:run:" + R1)}
