"""A live migration: records before and after their run, corrections both ways, restarts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from runshift.options import MigrationOptions
from runshift.schemas import TABLE_SCHEMAS
from runshift.sources.store import DEFAULT_TABLE_NAMES, read_store
from runshift.streaming import live
from runshift.streaming.sources import stream_table
from tests.stores import R1, R2, R3, tiny_target, write_store

OPTIONS = MigrationOptions.notebook("m1", 1_800_000_000_000, "file:/target")
STREAMED = ("runs", "tags", "params", "metrics", "artifacts")


def new_id(run_id: str) -> str:
    return hashlib.md5(f"m1:run:{run_id}".encode()).hexdigest()


@pytest.fixture()
def arrive(spark, work):
    """Add made-up rows to the arriving tables, take them in, and return the copies."""
    write_store(spark, work, experiments=[("1", "alpha", "file:/s", "active"),
                                          ("2", "", "file:/s", "active")])
    tiny_target(spark, work)
    source, before = (read_store(spark, work, prefix, missing_as_empty=True)
                      for prefix in ("", "target_"))
    calls = []

    def take_in(**rows) -> dict:
        calls.append(1)
        for table in STREAMED:
            if table in rows or len(calls) == 1:
                spark.createDataFrame(rows.get(table, []), TABLE_SCHEMAS[table]).coalesce(1) \
                    .write.mode("append").parquet(
                        f"{work}/in/{DEFAULT_TABLE_NAMES[table]}.parquet")
        streams = {t: stream_table(spark, f"{work}/in", DEFAULT_TABLE_NAMES[t], TABLE_SCHEMAS[t])
                   for t in STREAMED}
        live.migrate_arrived(streams, OPTIONS, f"{work}/live")
        into = read_store(spark, f"{work}/published-{len(calls)}", missing_as_empty=True)
        after = live.publish(source, before, OPTIONS, f"{work}/live", into)
        assert after.runs.where(F.col("run_id") == "e" * 32).count() == 1
        return {r.run_id: r for r in live.copied_records(before, after).collect()}

    return take_in


def run(run_id: str, experiment: str = "1", status: str | None = "FINISHED") -> tuple:
    return (run_id, experiment, status, 1, 2, "active", "file:/x")


def test_records_wait_for_their_run_and_follow_it(arrive):
    assert arrive(tags=[(R1, "team", "x"), (R1, "sys.user", "someone")],
                  metrics=[(R1, "loss", 0.5, 1, 1), (R1, "loss", float("nan"), 1, 1)],
                  artifacts=[(R1, "a.bin", b"\x00"), (R2, "b.bin", b"\x01")]) == {}
    first = arrive(runs=[run(R1), run(R3, "2"), run("9" * 32, "1", None)])
    assert set(first) == {new_id(R1)}
    copy = first[new_id(R1)]
    assert (copy.experiment_id, copy.status, copy.tags, copy.params, copy.files) == (
        "0", "FINISHED", {"team": "x"}, {}, 1)
    assert copy.metrics["loss"] != copy.metrics["loss"]
    # R2's file lies in the same Parquet file as one of R1's that is copied already.
    both = arrive(runs=[run(R2)], params=[(R1, "lr", "1")], artifacts=[(R1, "c.bin", b"\x02")],
                  metrics=[(R1, "loss", 0.1, 2, 0), (R1, "loss", 9.0, 0, 9)])
    late = both[new_id(R1)]
    assert both[new_id(R2)].files == 1
    assert (late.params, late.metrics, late.files) == ({"lr": "1"}, {"loss": 0.1}, 2)
    assert arrive()[new_id(R1)] == late  # a restart with nothing new changes nothing


def test_runs_go_out_and_come_in_as_records_change_them(arrive):
    assert set(arrive(runs=[run(R1), run(R2)], tags=[(R1, "a", "1")])) == {new_id(R1), new_id(R2)}
    out = arrive(metrics=[(R1, "loss", None, 3, 0)], params=[(R2, "lr", None)], tags=[(R1, "b", "2")])
    assert out == {}
    back = arrive(metrics=[(R1, "loss", 0.2, 4, 0)], artifacts=[(R1, "a", b""), (R1, "../b", b"")])
    assert set(back) == {new_id(R1)}
    copy = back[new_id(R1)]
    assert (copy.tags, copy.metrics, copy.files) == ({"a": "1", "b": "2"}, {"loss": 0.2}, 0)


def test_a_run_that_arrives_again_counts_as_it_is_then(arrive):
    assert arrive(runs=[run(R1, status=None), run(R2)]).keys() == {new_id(R2)}
    again = arrive(runs=[run(R1), run(R2, status="FAILED")])
    assert {k: r.status for k, r in again.items()} == {new_id(R1): "FINISHED", new_id(R2): "FAILED"}


def test_arrivals_are_saved_without_state(spark, work):
    """A state for each run would make a large store's arrival too slow."""
    spark.createDataFrame([run(R1), run(R2)], TABLE_SCHEMAS["runs"]).write.parquet(
        f"{work}/in/runs.parquet")
    query = live.start_saving(stream_table(spark, f"{work}/in", "runs", TABLE_SCHEMAS["runs"]),
                              f"{work}/checkpoint", f"{work}/out")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert spark.read.parquet(f"{work}/out").count() == 2
