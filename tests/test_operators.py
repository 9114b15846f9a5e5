"""Operators on small hand-built rows, including the odd cases the rules single out."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from runshift.functions.paths import unsafe_reason
from runshift.operators import audit, selection, tags
from runshift.operators.lineage import run_lineage
from runshift.operators.mapping import append_to_target, classify_experiments
from runshift.operators.metrics import latest_metrics
from runshift.operators.selection import ExperimentNotFound
from runshift.operators.transform import run_records
from runshift.options import MigrationOptions, NOTEBOOK_DROP_TAGS
from runshift.plans.migrate import plan_migration
from runshift.schemas import EXPERIMENTS, METRICS, RUNS, TAGS, ARTIFACTS
from tests.stores import R1, R2, R3, R4, open_tiny, tiny_source, tiny_target


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


OPTIONS = MigrationOptions.notebook("m1", 1_800_000_000_000, "file:/target")


@pytest.fixture()
def tiny(spark, work):
    tiny_source(spark, work)
    tiny_target(spark, work)
    return open_tiny(spark, work)


def test_selector_precedence_and_errors(spark, tiny):
    source, _ = tiny
    exps = source.experiments
    with pytest.raises(ValueError):
        selection.select_experiments(exps)
    with pytest.raises(ExperimentNotFound):
        selection.select_experiments(exps, experiment_id="9")
    with pytest.raises(ExperimentNotFound):
        selection.select_experiments(exps, experiment_name="Alpha")
    # An empty id counts as unset, so the name decides.
    got = selection.select_experiments(exps, experiment_id="", experiment_name="beta")
    assert [r.experiment_id for r in got.collect()] == ["2"]
    # The id wins over the name, and deleted experiments are selectable.
    got = selection.select_experiments(exps, experiment_id="2", experiment_name="alpha")
    assert [r.name for r in got.collect()] == ["beta"]
    assert selection.select_experiments(exps, all_experiments=True,
                                        experiment_id="9").count() == 2
    assert selection.experiment_catalog(exps).count() == 1


def test_empty_source_selects_nothing(spark):
    empty = spark.createDataFrame([], EXPERIMENTS)
    assert selection.select_all(empty).count() == 0


def test_classification_matches_exact_names_only(spark):
    source = spark.createDataFrame([
        ("1", "A", "l", "active"), ("2", "a", "l", "active"), ("3", "", "l", "active"),
        ("4", None, "l", "active"), ("5", " ", "l", "active"), ("6", "gone", "l", "active"),
        ("7", "café", "l", "deleted")], EXPERIMENTS)
    target = spark.createDataFrame([
        ("t1", "A", "file:/t/1", "active"), ("2", "other", "file:/t/2", "active"),
        ("t3", "gone", "file:/t/3", "deleted"), ("t4", "café", "file:/t/4", "active")],
        EXPERIMENTS)
    got = {r.source_experiment_id: r for r in
           classify_experiments(source, target, "m1", "file:/target").collect()}
    assert got["1"].target_experiment_id == "t1" and got["1"].created is False
    assert got["1"].target_artifact_location == "file:/t/1"
    assert got["2"].created is True and got["2"].target_experiment_id == md5("m1:experiment:2")
    assert got["3"].failure_reason == "no_name" and got["4"].failure_reason == "no_name"
    assert got["5"].failure_reason is None  # a blank name is still a name
    assert got["6"].failure_reason == "deleted_on_target"
    assert got["7"].created is True  # a decomposed accent is another name
    assert got["7"].target_artifact_location == "file:/target/" + md5("m1:experiment:7")


def test_append_to_target_is_idempotent(spark):
    old = spark.createDataFrame([("1", "a", "l", "active")], EXPERIMENTS)
    new = spark.createDataFrame([("1", "x", "l", "active"), ("2", "b", "l", "active")],
                                EXPERIMENTS)
    once = append_to_target(old, new, ["experiment_id"])
    twice = append_to_target(once, new, ["experiment_id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.experiment_id: r.name for r in once.collect()} == {"1": "a", "2": "b"}


def test_latest_metric_ordering(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("r", "a", 1.0, 1, 5), ("r", "a", 2.0, 2, 1),  # higher step wins
            ("r", "b", 1.0, 1, 9), ("r", "b", 3.0, 1, 8),  # then later logged_at
            ("r", "c", inf, 1, 1), ("r", "c", nan, 1, 1),  # then value, NaN above +inf
            ("r", "d", None, 1, 1), ("r", "d", -inf, 1, 1),  # NULL is lowest
            ("r", "e", None, 3, 1), ("r", "e", 7.0, 2, 1),  # a NULL latest value
            ("r", "f", 1.0, 1, 1), ("r", "f", 1.0, 1, 1)]  # repeated rows count once
    got = {r.key: r for r in latest_metrics(spark.createDataFrame(rows, METRICS)).collect()}
    assert got["a"].value == 2.0 and got["b"].value == 1.0
    assert math.isnan(got["c"].value) and got["d"].value == -inf
    assert got["e"].value is None and got["e"].step == 3
    assert len(got) == 6


def test_outcome_stage_order_and_presets(spark, tiny):
    source, target = tiny
    selected = selection.select_all(source.experiments)
    plan = plan_migration(source, target.experiments, selected, OPTIONS)
    stages = {r.source_run_id: r.failed_stage for r in plan.outcomes.collect()}
    assert stages == {R1: None, R2: "params", R3: "metrics", R4: "status"}
    summary = {r.source_experiment_id: r for r in plan.summary().collect()}
    assert (summary["1"].total_runs, summary["1"].successful_runs) == (2, 1)
    assert summary["1"].target_experiment_id == "0"
    assert summary["2"].failed_run_ids == sorted([R3, R4])
    assert summary["2"].target_experiment_id == md5("m1:experiment:2")


def test_unreadable_artifact_fails_run_only_under_script_preset(spark, tiny):
    source, target = tiny
    bad = spark.createDataFrame([(R1, "../outside.txt", b"x")], ARTIFACTS)
    source = source.with_table("artifacts", source.artifacts.union(bad))
    selected = selection.select_all(source.experiments)
    note = plan_migration(source, target.experiments, selected, OPTIONS)
    script = plan_migration(source, target.experiments, selected,
                            MigrationOptions.script("m1", 1_800_000_000_000, "file:/target"))
    n = {r.source_run_id: r for r in note.outcomes.collect()}
    s = {r.source_run_id: r for r in script.outcomes.collect()}
    assert n[R1].failed_stage is None and n[R1].artifacts_failed is True
    assert s[R1].failed_stage == "artifacts" and s[R1].artifacts_failed is True
    # A run that fails earlier keeps its earlier stage.
    assert s[R2].failed_stage == "params"
    assert note.target_rows(source)["artifacts"].count() == 0


def test_deny_list_is_exact(spark):
    rows = spark.createDataFrame([("r", "sys.parentRunId", "p"), ("r", "sys.parentrunid", "p"),
                                  ("r", "sys.user", None), ("r", "team", None)], TAGS)
    kept = {r.key for r in tags.scrub_tags(rows, NOTEBOOK_DROP_TAGS).collect()}
    assert kept == {"sys.parentrunid", "team"}
    assert tags.dropped_tags(rows, ("sys.parentRunId",)).count() == 1


def test_run_records_have_empty_maps_and_keep_nulls(spark, tiny):
    source, _ = tiny
    got = {r.run_id: r for r in run_records(source.runs, source.tags, source.params,
                                            source.metrics).collect()}
    assert got[R4].tags == {} and got[R4].params == {} and got[R4].metrics == {}
    assert got[R1].tags["team"] is None and "sys.parentrunid" in got[R1].tags
    assert got[R1].metrics["loss"] == 0.4 and math.isnan(got[R1].metrics["acc"])
    assert got[R3].metrics == {"loss": None}


@pytest.mark.parametrize("path,reason", [
    ("../x", "parent"), ("a/../b", "parent"), ("a/..", "parent"), ("..", "parent"),
    ("/abs/x", "absolute"), ("..x", None), ("a..b", None), ("a/.hidden", None),
    ("_meta/run.json", None), ("sample 100%.csv", None)])
def test_unsafe_path_reasons(spark, path, reason):
    df = spark.createDataFrame([(path,)], "path string")
    assert df.select(unsafe_reason(F.col("path"))).first()[0] == reason


def test_run_lineage_chains_and_cycles(spark):
    ids = ["p", "c", "g", "x", "y", "z", "s", "o"]
    runs = spark.createDataFrame([(i, "e", "FINISHED", 1, 2, "active", "u") for i in ids], RUNS)
    links = [("c", "p"), ("g", "c"),  # chain p <- c <- g
             ("x", "y"), ("y", "x"), ("z", "x"),  # a cycle and a run leading into it
             ("s", "s"),  # a self link is no parent
             ("o", "missing")]  # a parent that is not a run
    tag_rows = spark.createDataFrame([(c, "sys.parentRunId", p) for c, p in links], TAGS)
    got = {r.run_id: (r.root_run_id, r.depth) for r in run_lineage(runs, tag_rows).collect()}
    assert got["p"] == ("p", 0) and got["c"] == ("p", 1) and got["g"] == ("p", 2)
    assert got["x"] == (None, None) and got["z"] == (None, None)
    assert got["s"] == ("s", 0) and got["o"] == ("o", 0)


def test_run_lineage_long_chain(spark):
    n = 40
    runs = spark.createDataFrame([(f"r{i}", "e", "FINISHED", 1, 2, "active", "u")
                                  for i in range(n)], RUNS)
    tag_rows = spark.createDataFrame([(f"r{i}", "sys.parentRunId", f"r{i - 1}")
                                      for i in range(1, n)], TAGS)
    got = {r.run_id: (r.root_run_id, r.depth) for r in run_lineage(runs, tag_rows).collect()}
    assert all(got[f"r{i}"] == ("r0", i) for i in range(n))


def test_name_audits(spark):
    exps = spark.createDataFrame([
        ("1", "Café", "l", "active"), ("2", "café ", "l", "active"),
        ("3", "solo", "l", "active"), ("4", "", "l", "active"), ("5", None, "l", "active")],
        EXPERIMENTS)
    groups = audit.source_name_collisions(exps).collect()
    assert [(g.normal_name, g.experiment_ids) for g in groups] == [("café", ["1", "2"])]
    target = spark.createDataFrame([("t", "CAFÉ", "l", "deleted"),
                                    ("u", "solo", "l", "active")], EXPERIMENTS)
    pairs = {(r.source_experiment_id, r.target_experiment_id, r.target_stage)
             for r in audit.experiment_name_near_misses(exps, target).collect()}
    assert pairs == {("1", "t", "deleted"), ("2", "t", "deleted")}


def test_approx_quantiles_rank_within_tolerance(spark):
    rows = [(f"r{i}", "k", float(i % 997) * 1.5, 1, 1) for i in range(5000)]
    rows += [("x", "k", float("nan"), 1, 1), ("y", "k", float("inf"), 1, 1)]
    from runshift.operators.metrics import approx_metric_quantiles

    got = approx_metric_quantiles(spark.createDataFrame(rows, METRICS)).first()
    values = sorted(v for _, _, v, _, _ in rows if math.isfinite(v))
    assert got.n == len(values)
    for q, est in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact = math.ceil(q * len(values))
        lo = sum(v < est for v in values) + 1
        hi = sum(v <= est for v in values)
        assert lo - 0.01 * len(values) <= exact <= hi + 0.01 * len(values)


def test_approx_distinct_keys_close_to_exact(spark, tiny):
    source, _ = tiny
    got = {r.experiment_id: r for r in audit.approx_distinct_keys_by_experiment(source).collect()}
    assert (got["1"].tag_keys, got["1"].param_keys, got["1"].metric_keys) == (4, 1, 2)
    assert (got["2"].tag_keys, got["2"].param_keys, got["2"].metric_keys) == (1, 1, 1)


def test_store_key_check_finds_repeats(spark):
    exps = spark.createDataFrame([("1", "a", "l", "active"), ("1", "b", "l", "active"),
                                  ("2", "A", "l", "active"), ("3", "a", "l", "active")],
                                 EXPERIMENTS)
    from runshift.sources.store import Store, StoreAddress

    empty = {k: spark.createDataFrame([], s) for k, s in
             (("runs", RUNS), ("tags", TAGS), ("params", TAGS), ("metrics", METRICS),
              ("artifacts", ARTIFACTS))}
    names = {"experiments": "experiments", "runs": "runs", "tags": "run_tags",
             "params": "run_params", "metrics": "metric_log", "artifacts": "artifact_files"}
    store = Store(spark, StoreAddress("parquet", "/nowhere"), table_names=names,
                  opened={"experiments": exps, **empty})
    got = {(r.key_columns, tuple(r.key_value), r.occurrences)
           for r in audit.store_key_check({"source": store}).collect()}
    assert got == {("experiment_id", ("1",), 2), ("name", ("a",), 2)}


def test_hashes_tell_whether_a_key_may_be_repeated(spark, tiny):
    source, target = tiny
    stores = {"source": source, "target": target}
    assert not audit.may_repeat_keys(stores)
    files = spark.createDataFrame([(R1, "a", b"1"), (R1, "a", None), (R2, "a", b"1")], ARTIFACTS)
    twice = {**stores, "target": target.with_table("artifacts", files)}
    assert audit.may_repeat_keys(twice) and not audit.may_repeat_keys(twice, with_artifacts=False)
    nameless = spark.createDataFrame([(None, "k", "v"), (None, "k", "w")],
                                     "run_id string, key string, value string")
    assert audit.may_repeat_keys({"source": source.with_table("tags", nameless)})


def test_pipeline_entry_points(spark, tiny):
    from runshift.plans.migrate import migrate_experiments, migrate_runs

    source, target = tiny
    plan = migrate_experiments(source, target.experiments,
                               selection.select_all(source.experiments), OPTIONS)
    rows = migrate_runs(source, plan)
    assert set(rows) == {"experiments", "runs", "tags", "params", "metrics", "artifacts",
                         "outcomes"}
    assert rows["runs"].count() == 1 and rows["outcomes"].count() == 4
    only = migrate_runs(source, migrate_experiments(
        source, target.experiments, selection.select_all(source.experiments),
        OPTIONS.with_changes(only_runs=True)))
    assert "artifacts" not in only


def test_relations_keep_their_declared_schemas(spark, tiny):
    from runshift.schemas import EXPERIMENT_MAP, RUN_MAP, RUN_OUTCOMES, SUMMARY

    source, target = tiny
    plan = plan_migration(source, target.experiments, selection.select_all(source.experiments),
                          OPTIONS)

    def shape(df):
        return [(f.name, f.dataType) for f in df.schema.fields]

    for df, declared in ((plan.experiment_map, EXPERIMENT_MAP), (plan.run_map, RUN_MAP),
                         (plan.run_outcomes(), RUN_OUTCOMES), (plan.summary(), SUMMARY)):
        assert shape(df) == [(f.name, f.dataType) for f in declared.fields]


def test_latest_metrics_deals_out_the_log_before_sorting_it(spark):
    plan = latest_metrics(spark.createDataFrame([("r", "k", 1.0, 1, 1)], METRICS)) \
        ._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    dealt = next(i for i, line in enumerate(lines) if "REBALANCE_PARTITIONS_BY_COL" in line)
    assert dealt > max(i for i, line in enumerate(lines) if "Sort [" in line)
