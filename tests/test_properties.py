"""Property tests: operators against brute-force Python on generated rows."""

from __future__ import annotations

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runshift.operators.lineage import run_lineage
from runshift.operators.metrics import latest_metrics
from runshift.schemas import METRICS, RUNS, TAGS

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_lineage(ids, parent):
    out = {}
    for r in ids:
        seen, cur, depth = {r}, r, 0
        while cur in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur = depth = None
                break
            seen.add(cur)
        out[r] = (cur, depth)
    return out


@SETTINGS
@given(st.integers(min_value=1, max_value=40), st.integers(min_value=0, max_value=10_000))
def test_lineage_matches_walking_parents(spark, n, seed):
    rng = random.Random(seed)
    ids = [f"r{i}" for i in range(n)]
    links = {}
    for r in ids:
        roll = rng.random()
        if roll < 0.6:
            links[r] = rng.choice(ids)  # may be itself or close a cycle
        elif roll < 0.7:
            links[r] = "not-a-run"
    runs = spark.createDataFrame([(r, "e", "FINISHED", 1, 2, "active", "u") for r in ids], RUNS)
    tags = spark.createDataFrame([(c, "sys.parentRunId", p) for c, p in links.items()], TAGS)
    parent = {c: p for c, p in links.items() if p in set(ids) and p != c}
    got = {r.run_id: (r.root_run_id, r.depth) for r in run_lineage(runs, tags).collect()}
    assert got == brute_lineage(ids, parent)


def brute_latest(rows):
    def order(r):
        v = r[2]
        vk = (0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, v)
        return (r[3], r[4], vk)

    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


values = st.one_of(st.none(), st.just(float("nan")), st.just(float("inf")),
                   st.just(float("-inf")), st.floats(-5, 5, allow_nan=False))
points = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["a", "A", "a/b"]),
                            values, st.integers(0, 3), st.integers(0, 3)),
                  min_size=1, max_size=40)


@SETTINGS
@given(points)
def test_latest_metrics_matches_brute_force(spark, rows):
    got = {(r.run_id, r.key): r for r in
           latest_metrics(spark.createDataFrame(rows, METRICS)).collect()}
    want = brute_latest(rows)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.step, g.logged_at) == (w[3], w[4])
        if w[2] is None or g.value is None:
            assert g.value is None and w[2] is None
        elif math.isnan(w[2]):
            assert math.isnan(g.value)
        else:
            assert g.value == w[2]


def brute_stage(run, params, latest, files, fail_on_files):
    """First failing stage of one run, stated directly from the rules."""
    if any(v is None for r, _, v in params if r == run[0]):
        return "params"
    if any(p[2] is None for (r, _), p in latest.items() if r == run[0]):
        return "metrics"
    bad = any(r == run[0] and (c is None or p.startswith("/") or ".." in p.split("/"))
              for r, p, c in files)
    if fail_on_files and bad:
        return "artifacts"
    if run[2] is None:
        return "status"
    return None


@SETTINGS
@given(st.integers(min_value=0, max_value=10_000))
def test_outcomes_match_the_stage_rules(spark, seed):
    from runshift.operators.selection import select_all
    from runshift.options import MigrationOptions
    from runshift.plans.migrate import plan_migration
    from runshift.schemas import ARTIFACTS, EXPERIMENTS, PARAMS
    from runshift.sources.store import Store, StoreAddress

    rng = random.Random(seed)
    runs = [(f"r{i}", rng.choice(["1", "2"]), rng.choice(["FINISHED", None, "RUNNING"]),
             1, 2, "active", "u") for i in range(12)]
    params = [(r[0], k, rng.choice(["1", None, "x", "y"])) for r in runs
              for k in ("a", "b") if rng.random() < 0.6]
    metrics = [(r[0], rng.choice(["m", "M"]), rng.choice([1.0, None, float("nan")]),
                rng.randint(0, 2), rng.randint(0, 2)) for r in runs for _ in range(3)
               if rng.random() < 0.7]
    files = [(r[0], rng.choice(["a.txt", "../x", "/abs", "d/..x", "d/e"]),
              rng.choice([b"", b"1", None])) for r in runs if rng.random() < 0.5]
    files = list({(r, p): (r, p, c) for r, p, c in files}.values())
    exps = [("1", "one", "l", "active"), ("2", "two", "l", "deleted")]
    names = {"experiments": "experiments", "runs": "runs", "tags": "run_tags",
             "params": "run_params", "metrics": "metric_log", "artifacts": "artifact_files"}
    store = Store(spark, StoreAddress("parquet", "/nowhere"), table_names=names, opened={
        "experiments": spark.createDataFrame(exps, EXPERIMENTS),
        "runs": spark.createDataFrame(runs, RUNS),
        "tags": spark.createDataFrame([], TAGS),
        "params": spark.createDataFrame(params, PARAMS),
        "metrics": spark.createDataFrame(metrics, METRICS),
        "artifacts": spark.createDataFrame(files, ARTIFACTS)})
    target = spark.createDataFrame([], EXPERIMENTS)
    latest = brute_latest(metrics)
    for options in (MigrationOptions.notebook("m", 1, "file:/t"),
                    MigrationOptions.script("m", 1, "file:/t")):
        plan = plan_migration(store, target, select_all(store.experiments), options)
        got = {r.source_run_id: r.failed_stage for r in plan.outcomes.collect()}
        want = {r[0]: brute_stage(r, params, latest, files, options.artifacts_fail_runs)
                for r in runs}
        assert got == want
