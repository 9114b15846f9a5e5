"""Jobs run again, files that fail half-way, large trees, and which side of a join travels."""

from __future__ import annotations

import os

import pytest

from runshift.operators import transform
from runshift.options import MigrationOptions
from runshift.plans import migrate as job
from runshift.schemas import ARTIFACTS
from runshift.sources.store import read_store
from tests.stores import R1, R2, R3, open_tiny, tiny_source, tiny_target, write_store
from tests.test_migration import plan_text

NOTEBOOK = MigrationOptions.notebook("m1", 1_800_000_000_000, "file:/target")
LATER = "8" * 32


@pytest.fixture()
def stores(spark, work):
    tiny_source(spark, work)
    tiny_target(spark, work)
    return open_tiny(spark, work)


def test_a_job_run_again_copies_what_the_source_has_gained(spark, work, stores):
    assert job.migrate_stores(*stores, NOTEBOOK, all_experiments=True).target.runs.count() == 2
    write_store(spark, f"{work}/more", params=[(LATER, "lr", "1"), (R1, "late", "x")],
                runs=[(LATER, "2", "FINISHED", 5, 6, "active", "file:/x")])
    for table in ("runs", "run_params"):
        spark.read.parquet(f"{work}/more/{table}.parquet").write.mode("append").parquet(
            f"{work}/{table}.parquet")
    report = job.migrate_stores(*open_tiny(spark, work), NOTEBOOK, all_experiments=True)
    assert report.target.runs.count() == 3
    assert {r.key for r in report.target.params.collect()} == {"lr", "late"}
    assert sum(r.total_runs for r in report.summary.collect()) == 5


def test_a_stopped_job_goes_on_with_its_plan(stores, monkeypatch):
    """The first attempt appends without looking for clashes, the next one adds the rest."""
    source, target = stores
    append, written = job.append_table, []

    def stops_at_metrics(store, logical, rows):
        if logical == "metrics" and "metrics" not in written:
            written.append(logical)
            raise OSError("made-up stop")
        written.append(logical)
        append(store, logical, rows)

    monkeypatch.setattr(job, "append_table", stops_at_metrics)
    with pytest.raises(OSError, match="made-up"):
        job.migrate_stores(source, target, NOTEBOOK, all_experiments=True)
    report = job.migrate_stores(source, target, NOTEBOOK, all_experiments=True)
    assert report.staging.endswith("attempt-1")
    after = report.target
    assert [after.table(t).count() for t in ("runs", "tags", "params", "metrics")] == [2, 2, 1, 2]


def test_the_smaller_set_of_runs_travels(spark, monkeypatch):
    monkeypatch.setattr(transform, "BROADCAST_RUNS", 1)
    files = spark.createDataFrame([(r, p, b"x") for r in (R1, R2, R3) for p in "ab"], ARTIFACTS)
    for named in ([R1], [R1, R2], [R1, R2, R3], []):
        ids = spark.createDataFrame([(r,) for r in named], "run_id string")
        for how in ("left_semi", "left_anti"):
            found = transform.files_by_run(files, ids, how)
            want = {r for r in (R1, R2, R3) if (r in named) == (how == "left_semi")}
            assert {r.run_id for r in found.collect()} == want and found.count() == 2 * len(want)
            assert "Exchange hashpartitioning" not in plan_text(found)


def test_only_declared_tables_belong_to_a_store(spark, work, stores):
    write_store(spark, work, "target_", tags=[(R1, "team", "x")])
    declared = read_store(spark, work, "target_", tables=("experiments", "runs"))
    assert declared.tags.count() == 0 and declared.runs.count() == 1
    assert read_store(spark, work, "target_", missing_as_empty=True).tags.count() == 1


def test_a_log_is_reduced_before_it_is_matched_with_runs(spark, stores):
    source, target = stores
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if there were too many runs to send them to every task
    try:
        latest = job.plan_migration(source, target.experiments, source.experiments, NOTEBOOK,
                                    only_selected_children=True).latest
        steps = latest._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert steps.index("LeftSemi") < steps.index("Aggregate")
