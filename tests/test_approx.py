"""Approximate reports against exact answers on a real store: within their tolerances."""

from __future__ import annotations

import math

from runshift.plans import jobs
from runshift.plans.jobs_sql import LATEST_CTE
from tests.conftest import data_dir
from tests.helpers import duck

STORE = "sf0.01"


def _rank_ok(values: list, est, q: float) -> bool:
    n = len(values)
    exact = math.ceil(q * n)
    lo = sum(v < est for v in values) + 1
    hi = sum(v <= est for v in values)
    return lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_metric_quantiles_within_rank_tolerance(spark):
    d = data_dir(STORE)
    con = duck(d)
    rows = con.execute("WITH " + LATEST_CTE + """
        SELECT key, value FROM latest
        WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)""").fetchall()
    by_key: dict[str, list] = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    got = {r.key: r for r in jobs.approx_metric_quantiles(spark, d).collect()}
    assert set(got) == set(by_key)
    for k, values in by_key.items():
        values.sort()
        assert got[k].n == len(values)
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            assert _rank_ok(values, est, q), (k, q)


def test_artifact_size_quantiles_within_rank_tolerance(spark):
    d = data_dir(STORE)
    rows = duck(d).execute("""SELECT path, octet_length(content) FROM artifact_files
                              WHERE content IS NOT NULL""").fetchall()
    by_path: dict[str, list] = {}
    for p, n in rows:
        by_path.setdefault(p, []).append(n)
    got = {r.path: r for r in jobs.approx_artifact_size_quantiles(spark, d).collect()}
    assert set(got) == set(by_path)
    for p, sizes in by_path.items():
        sizes.sort()
        assert (got[p].files, got[p].total_bytes) == (len(sizes), sum(sizes))
        assert _rank_ok(sizes, got[p].p50_bytes, 0.5) and _rank_ok(sizes, got[p].p99_bytes, 0.99)


def test_distinct_keys_within_five_percent(spark):
    d = data_dir(STORE)
    exact = {r[0]: r[1:] for r in duck(d).execute("""
        SELECT r.experiment_id,
          (SELECT count(DISTINCT t.key) FROM run_tags t JOIN runs x ON x.run_id = t.run_id
            WHERE x.experiment_id = r.experiment_id),
          (SELECT count(DISTINCT p.key) FROM run_params p JOIN runs x ON x.run_id = p.run_id
            WHERE x.experiment_id = r.experiment_id),
          (SELECT count(DISTINCT m.key) FROM metric_log m JOIN runs x ON x.run_id = m.run_id
            WHERE x.experiment_id = r.experiment_id)
        FROM (SELECT DISTINCT experiment_id FROM runs) r""").fetchall()}
    got = {r.experiment_id: (r.tag_keys, r.param_keys, r.metric_keys)
           for r in jobs.approx_distinct_keys_by_experiment(spark, d).collect()}
    assert set(got) == set(exact)
    for e, want in exact.items():
        for g, w in zip(got[e], want):
            assert abs(g - w) <= 0.05 * w, (e, g, w)
