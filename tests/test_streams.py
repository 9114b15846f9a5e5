"""Streams over arriving run files: restarts, late children, replays and new checkpoints."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from runshift.options import MigrationOptions
from runshift.schemas import RUNS
from runshift.sources.store import read_store
from runshift.streaming import runs as stream_runs
from runshift.streaming.sources import stream_table
from tests.stores import R1, R2, R3, R4, tiny_source, tiny_target, write_store

OPTIONS = MigrationOptions.notebook("m1", 1_800_000_000_000, "file:/target")


def new_id(run_id: str) -> str:
    return hashlib.md5(f"m1:run:{run_id}".encode()).hexdigest()


@pytest.fixture()
def stores(spark, work):
    tiny_source(spark, work)
    tiny_target(spark, work)
    return read_store(spark, work), read_store(spark, work, "target_", missing_as_empty=True)


def arrive(source, run_ids, work):
    source.runs.where(F.col("run_id").isin(run_ids)).coalesce(1) \
        .write.mode("append").parquet(f"{work}/arrivals/runs.parquet")


def migrate_arrived(spark, stores, work, checkpoint="ck"):
    stream = stream_table(spark, f"{work}/arrivals", "runs", RUNS, 1)
    stream_runs.start_incremental_migration(stream, *stores, OPTIONS, f"{work}/{checkpoint}",
                                            f"{work}/staging").awaitTermination()
    return {t: stores[1].reread().table(t).collect()
            for t in ("runs", "tags", "params", "metrics", "artifacts", "experiments")}


def test_outcome_counts_over_two_arrivals(spark, work, stores):
    for batch in ([R1, R3], [R2, R4]):
        arrive(stores[0], batch, work)
        stream = stream_table(spark, f"{work}/arrivals", "runs", RUNS, 1)
        stream_runs.start_outcome_counts(stream, *stores, OPTIONS, f"{work}/ck",
                                         f"{work}/out").awaitTermination()
    got = {r.source_experiment_id: (r.total_runs, r.successful_runs, r.failed_runs)
           for r in stream_runs.read_outcome_counts(spark, f"{work}/ck", f"{work}/out").collect()}
    assert got == {"1": (2, 1, 1), "2": (2, 0, 2)}


def test_incremental_migration_restarts_without_repeats(spark, work, stores):
    arrive(stores[0], [R2, R3], work)
    first = migrate_arrived(spark, stores, work)
    assert len(first["runs"]) == 1  # only the original target run: both runs fail
    arrive(stores[0], [R1, R4], work)
    second = migrate_arrived(spark, stores, work)
    assert {r.run_id for r in second["runs"]} == {"e" * 32, new_id(R1)}
    assert len(second["tags"]) == 2 and len(second["artifacts"]) == 2
    third = migrate_arrived(spark, stores, work)  # a restart with nothing new adds nothing
    assert {t: len(rows) for t, rows in third.items()} == {t: len(r) for t, r in second.items()}


def test_runs_that_arrive_later_bring_their_own_children(spark, work, stores):
    good, bad = "1" * 32, "2" * 32
    arrive(stores[0], [R1], work)
    stream = stream_table(spark, f"{work}/arrivals", "runs", RUNS, 1)
    query = stream_runs.start_incremental_migration(
        stream, *stores, OPTIONS, f"{work}/ck", f"{work}/staging", available_now=False)
    try:
        query.processAllAvailable()
        write_store(spark, f"{work}/more", params=[(good, "lr", "1"), (bad, "lr", None)],
                    tags=[(good, "team", "x")], metrics=[(good, "loss", 0.1, 1, 5)],
                    runs=[(r, "1", "FINISHED", 1, 2, "active", "file:/x") for r in (good, bad)])
        for table in ("run_params", "run_tags", "metric_log"):
            spark.read.parquet(f"{work}/more/{table}.parquet").write.mode("append").parquet(
                f"{work}/{table}.parquet")
        spark.read.parquet(f"{work}/more/runs.parquet").write.mode("append").parquet(
            f"{work}/arrivals/runs.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    after = stores[1].reread()
    assert {r.run_id for r in after.runs.collect()} == {"e" * 32, new_id(R1), new_id(good)}
    for table in (after.params, after.tags, after.metrics):
        assert table.where(F.col("run_id") == new_id(good)).count() == 1


def test_a_new_checkpoint_neither_loses_nor_repeats_runs(spark, work, stores):
    arrive(stores[0], [R1, R2], work)
    first = migrate_arrived(spark, stores, work)
    again = migrate_arrived(spark, stores, work, "other")
    assert str(again) == str(first)  # as text, where NaN equals itself
    write_store(spark, f"{work}/more", runs=[("3" * 32, "1", "KILLED", 1, 2, "active", "file:/x")])
    spark.read.parquet(f"{work}/more/runs.parquet").write.mode("append").parquet(
        f"{work}/arrivals/runs.parquet")
    last = migrate_arrived(spark, stores, work, "third")
    assert {r.run_id for r in last["runs"]} == {"e" * 32, new_id(R1), new_id("3" * 32)}
    assert len(last["tags"]) == len(first["tags"])


def test_replayed_batch_writes_nothing_twice(spark, work, stores, monkeypatch):
    arrive(stores[0], [R1, R2, R3, R4], work)
    # A crash made up for the test: micro-batch 0 appends its tags, then stops.
    real = stream_runs.append_table

    def stops_after_tags(target, logical, rows):
        if logical == "params":
            raise RuntimeError("stopped")
        real(target, logical, rows)

    monkeypatch.setattr(stream_runs, "append_table", stops_after_tags)
    with pytest.raises(Exception, match="stopped"):
        migrate_arrived(spark, stores, work)
    monkeypatch.setattr(stream_runs, "append_table", real)
    after = migrate_arrived(spark, stores, work)
    assert len(after["tags"]) == 2 and len(after["runs"]) == 2
