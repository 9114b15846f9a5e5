"""Jobs that mend a migrated target in place, each run twice, on small made-up stores."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from runshift.options import MigrationOptions
from runshift.plans import changes, corrections
from runshift.plans.migrate import StoreKeyError, migrate_stores
from runshift.schemas import METRICS
from runshift.sources.store import append_table, read_store
from tests.stores import R1, R2, R3, R4, open_tiny, tiny_source, tiny_target

NOTEBOOK = MigrationOptions.notebook("m1", 1_800_000_000_000, "file:/target")
OLD = "e" * 32


def new_id(source_id: str, migration: str = "m1", kind: str = "run") -> str:
    return hashlib.md5(f"{migration}:{kind}:{source_id}".encode()).hexdigest()


def contents(store) -> dict[str, list[str]]:
    return {t: sorted(map(str, store.reread_table(t).collect())) for t in store.tables}


@pytest.fixture()
def migrated(spark, work):
    """A source and a target that 'm1' has filled; only one of the four runs could be copied."""
    tiny_source(spark, work)
    tiny_target(spark, work)
    source, target = open_tiny(spark, work)
    return source, migrate_stores(source, target, NOTEBOOK, all_experiments=True).target


def test_changes_rewrite_only_files_that_hold_removed_rows(spark, migrated):
    _, target = migrated
    append_table(target, "tags", spark.createDataFrame(
        [(OLD, "a", "1"), (OLD, "b", None)], "run_id string, key string, value string").coalesce(1))
    before = set(target.reread_table("tags").inputFiles())
    ids = spark.createDataFrame([(OLD, "a")], "run_id string, key string")
    after = changes.change_tables(target, {"tags": ids})
    assert {(r.run_id, r.key) for r in after.tags.collect()} == {(new_id(R1), "team"),
                                                                (new_id(R1), "sys.parentrunid"), (OLD, "b")}
    assert len(before - set(after.tags.inputFiles())) == 1
    places = changes.table_places(after)
    changes.change_tables(after, {"tags": ids})  # nothing to remove any more
    assert changes.table_places(after) == places
    append_table(after, "tags", spark.createDataFrame([(OLD, "c", "3")], after.tags.schema))
    assert after.reread_table("tags").count() == 4


def test_a_change_that_stops_leaves_the_store_as_it_was(spark, migrated):
    _, target = migrated
    before = contents(target)
    ids = target.runs.select("run_id")
    broken = target.tags.withColumn("value", F.raise_error(F.lit("made-up fault")).cast("string"))
    with pytest.raises(Exception, match="made-up fault"):
        changes.change_tables(target, {"runs": ids, "params": ids}, {"tags": broken})
    assert contents(target) == before
    assert changes.change_tables(target, {"runs": ids}).runs.count() == 0


def test_metric_history_comes_back(spark, migrated):
    source, target = migrated
    later = (new_id(R1), "loss", 0.1, 7, 5)  # logged to the copy after the migration
    append_table(target, "metrics", spark.createDataFrame([later], target.metrics.schema))
    log = source.metrics.union(source.metrics).union(spark.createDataFrame(
        [(R1, "loss", None, 0, 3)], source.metrics.schema))
    for _ in range(2):
        after = corrections.restore_metric_history(source.with_table("metrics", log), target.reread(),
                                                   NOTEBOOK)
        assert sorted(map(str, after.metrics.collect())) == sorted(map(str, spark.createDataFrame([
            later, (new_id(R1), "loss", 0.5, 1, 100), (new_id(R1), "loss", 0.4, 2, 90),
            (new_id(R1), "acc", float("nan"), 1, 100), (new_id(R1), "acc", 0.9, 1, 100)],
            after.metrics.schema).collect()))


def test_run_states_come_back(migrated):
    source, target = migrated
    ended = source.with_table("runs", source.runs.withColumn("end_time", F.lit(None).cast("bigint"))
                              .withColumn("lifecycle_stage", F.lit("deleted")))
    for _ in range(2):
        after = corrections.restore_run_states(ended, target.reread(), "m1")
        assert {tuple(r) for r in corrections.run_states(after).collect()} == {
            (OLD, 2, "active", "active"), (new_id(R1), None, "deleted", "active")}
        # 'beta' was created from a deleted experiment and has no run.
        assert {r.name: r.lifecycle_stage for r in after.experiments.collect()} == {
            "alpha": "active", "beta": "deleted", "gamma": "active"}


def test_newest_copies_stay(migrated, work):
    source, target = migrated
    for migration in ("m0", "m2"):
        target = migrate_stores(source, target, NOTEBOOK.with_changes(migration_id=migration),
                                all_experiments=True).target
    copies = [new_id(R1, m) for m in ("m0", "m1", "m2")]
    for gone in (sorted(copies[:2]), []):
        rows = corrections.keep_newest_copies(source, target.reread(), ["m0", "m1", "m2", "m3"])
        assert [tuple(r) for r in rows.collect()] == [(R1, copies[2], gone)]
        after = target.reread()
        assert {r.run_id for r in after.runs.collect()} == {OLD, copies[2]}
        for table in changes.CHILDREN:
            assert {r.run_id for r in after.table(table).collect()} == {copies[2]}


def test_failed_runs_are_salvaged(spark, migrated):
    source, target = migrated
    before = contents(target)
    name = F.concat(F.lit("recovered/"), "experiment_id")
    # The name of experiment 2 is lost, so it is renamed; R4 has no status.
    lost = source.with_table("experiments", source.experiments.withColumn(
        "name", F.when(F.col("experiment_id") != "2", F.col("name"))))
    rows = corrections.salvage_failed_runs(lost, target, NOTEBOOK, name).collect()
    assert {tuple(map(str, r)) for r in rows} == {
        (R2, new_id(R2), "alpha", "['lr']", "0", "{}"),
        (R3, new_id(R3), "recovered/2", "[]", "1", "{'loss': 1.0}")}
    after = target.reread()
    for table, old in before.items():
        assert set(old) <= set(contents(after)[table])
    assert {(r.run_id, r.path) for r in after.artifacts.collect()} >= {(new_id(R3), "notes.txt")}
    assert {(r.source_run_id, r.kind, r.key, r.step) for r in corrections.quarantine(after).collect()} == {
        (R2, "param", "lr", None), (R3, "metric", "loss", 5)}
    whole = contents(after)
    assert corrections.salvage_failed_runs(lost, after, NOTEBOOK, name).count() == 0
    assert contents(after) == whole
    assert R4 not in {r.source_run_id for r in rows}


def test_salvage_refuses_names_that_clash(spark, migrated):
    source, target = migrated
    lost = source.with_table("experiments", source.experiments.withColumn(
        "name", F.when(F.col("experiment_id") != "2", F.col("name"))))
    with pytest.raises(StoreKeyError):
        corrections.salvage_failed_runs(lost, target, NOTEBOOK, F.lit("alpha"))


def test_a_changed_store_can_be_moved(spark, migrated, work):
    _, target = migrated
    changes.change_tables(target, {"runs": spark.createDataFrame([(OLD,)], "run_id string")})
    rows = contents(target)["runs"]
    assert len(rows) == 1
    assert contents(read_store(spark, work, "target_", missing_as_empty=True))["runs"] == rows


def test_points_are_dealt_out_before_equal_ones_are_sought(spark):
    points = spark.createDataFrame([("r", "k", v, 1, 1) for v in (0.0, -0.0, float("nan"),
                                                                 float("nan"), 2.0)], METRICS)
    found = corrections.distinct_points(points)
    assert found.count() == 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("REBALANCE_PARTITIONS_BY_COL")


def test_many_older_copies_are_not_sent_to_every_task(migrated, monkeypatch):
    source, target = migrated
    older = target.runs.where(F.col("run_id") == new_id(R1)).withColumn("run_id", F.lit(new_id(R1, "m0")))
    append_table(target, "runs", older)
    joins = []

    def change(store, removed):
        joins.append(store.runs.join(removed["runs"], "run_id", "left_semi"))
        return changes.change_tables(store, removed)

    monkeypatch.setattr(corrections, "change_tables", change)
    monkeypatch.setattr(corrections, "SENT_RUNS", 0)
    assert corrections.keep_newest_copies(source, target.reread(), ["m0", "m1"]).count() == 1
    assert "SortMergeJoin" in joins[0]._jdf.queryExecution().executedPlan().toString()
    assert {r.run_id for r in target.reread().runs.collect()} == {OLD, new_id(R1)}
