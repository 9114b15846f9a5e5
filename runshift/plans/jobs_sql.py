"""Reference SQL (DuckDB dialect) stating what each packaged job returns.

The statements run over views named after the store tables (``experiments``, ``runs``,
``run_tags``, ``run_params``, ``metric_log``, ``artifact_files``, ``target_experiments``,
``target_runs``) and use the packaged job configuration of :mod:`runshift.plans.jobs`.
They are a second, independent statement of the rules, used by the tests: the latest
point is found with a window instead of a struct maximum, bad runs with ``DISTINCT``
instead of flags, and so on.
"""

from __future__ import annotations

#: System tags the notebook preset drops, as a SQL list.
NOTEBOOK_DENIED = "('sys.parentRunId', 'sys.platform.runURL', 'sys.user')"

_UNSAFE = r"(starts_with(path, '/') OR regexp_matches(path, '(^|/)\.\.(/|$)'))"

LATEST_CTE = """
latest AS (
  SELECT run_id, key, value, step, logged_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, key
      ORDER BY step DESC, logged_at DESC, value DESC NULLS LAST) AS rn
    FROM metric_log) WHERE rn = 1)"""

CLASSIFIED_CTE = """
tgt AS (
  SELECT name,
         max(CASE WHEN lifecycle_stage = 'deleted' THEN 1 ELSE 0 END) AS has_deleted,
         min(CASE WHEN lifecycle_stage = 'active' THEN experiment_id END) AS active_id,
         min(CASE WHEN lifecycle_stage = 'active' THEN artifact_location END) AS active_location
  FROM target_experiments WHERE name IS NOT NULL GROUP BY name),
cls AS (
  SELECT e.experiment_id AS source_experiment_id, e.name AS experiment_name,
         e.lifecycle_stage AS source_lifecycle_stage,
         CASE WHEN e.name IS NULL OR e.name = '' THEN 'no_name'
              WHEN t.has_deleted = 1 THEN 'deleted_on_target' END AS reason,
         coalesce(t.active_id, md5('m1:experiment:' || e.experiment_id)) AS target_experiment_id,
         coalesce(t.active_location,
                  'file:/target/' || md5('m1:experiment:' || e.experiment_id))
           AS target_artifact_location,
         t.active_id IS NULL AS created
  FROM experiments e LEFT JOIN tgt t ON e.name = t.name),
emap AS (SELECT * FROM cls WHERE reason IS NULL)"""


def _plan_ctes(artifacts_fail: bool) -> str:
    artifact_stage = "WHEN bad_files THEN 'artifacts'" if artifacts_fail else ""
    return f"""WITH {LATEST_CTE},{CLASSIFIED_CTE},
bad_params AS (SELECT DISTINCT run_id FROM run_params WHERE value IS NULL),
bad_metrics AS (SELECT DISTINCT run_id FROM latest WHERE value IS NULL),
bad_files AS (SELECT DISTINCT run_id FROM artifact_files WHERE content IS NULL OR {_UNSAFE}),
plan AS (
  SELECT r.run_id AS source_run_id, md5('m1:run:' || r.run_id) AS target_run_id,
         m.source_experiment_id, m.target_experiment_id, m.target_artifact_location,
         m.experiment_name, r.status, r.start_time, r.end_time,
         r.lifecycle_stage AS source_lifecycle_stage,
         bp.run_id IS NOT NULL AS bad_params, bm.run_id IS NOT NULL AS bad_metrics,
         bf.run_id IS NOT NULL AS bad_files
  FROM runs r JOIN emap m ON r.experiment_id = m.source_experiment_id
  LEFT JOIN bad_params bp ON bp.run_id = r.run_id
  LEFT JOIN bad_metrics bm ON bm.run_id = r.run_id
  LEFT JOIN bad_files bf ON bf.run_id = r.run_id),
outcomes AS (
  SELECT *,
         CASE WHEN bad_params THEN 'params' WHEN bad_metrics THEN 'metrics' {artifact_stage}
              WHEN status IS NULL THEN 'status' END AS failed_stage
  FROM plan),
ok AS (SELECT * FROM outcomes WHERE failed_stage IS NULL)
"""


#: Latest metrics, experiment classification, run plan and outcomes, notebook preset.
PLAN_CTES = _plan_ctes(artifacts_fail=False)
#: The same under the command-line preset, where an unreadable artifact fails the run.
PLAN_CTES_SCRIPT = _plan_ctes(artifacts_fail=True)

_SUMMARY_COUNTS = """
  SELECT m.experiment_name, m.source_experiment_id, m.target_experiment_id,
         count(o.source_run_id) AS total_runs,
         count(o.source_run_id) FILTER (WHERE o.failed_stage IS NULL) AS successful_runs,
         count(o.source_run_id) FILTER (WHERE o.failed_stage IS NOT NULL) AS failed_runs,
         coalesce(list(o.source_run_id ORDER BY o.source_run_id)
                  FILTER (WHERE o.failed_stage IS NOT NULL), []::VARCHAR[]) AS failed_run_ids
  FROM emap m LEFT JOIN outcomes o ON o.source_experiment_id = m.source_experiment_id
  {where}
  GROUP BY m.experiment_name, m.source_experiment_id, m.target_experiment_id"""

#: Per migrated experiment: ids, run counts and sorted failed run ids (notebook preset).
MIGRATION_SUMMARY_WITH_IDS_SQL = PLAN_CTES + _SUMMARY_COUNTS.format(where="")
#: The same under the command-line preset.
MIGRATION_SUMMARY_WITH_IDS_SCRIPT_SQL = PLAN_CTES_SCRIPT + _SUMMARY_COUNTS.format(where="")
#: The summary of a migration of experiment '0' only.
MIGRATION_SUMMARY_BY_ID_SQL = PLAN_CTES + _SUMMARY_COUNTS.format(
    where="WHERE m.source_experiment_id = '0'")
#: The summary of a migration of the experiment named 'Default' only.
MIGRATION_SUMMARY_BY_NAME_SQL = PLAN_CTES + _SUMMARY_COUNTS.format(
    where="WHERE m.experiment_name = 'Default'")

MIGRATION_SUMMARY_SQL = f"""{PLAN_CTES}, s AS ({_SUMMARY_COUNTS.format(where="")})
SELECT experiment_name, source_experiment_id, target_experiment_id, total_runs,
       successful_runs, failed_runs FROM s"""

MIGRATION_SUMMARY_SCRIPT_SQL = f"""{PLAN_CTES_SCRIPT}, s AS ({_SUMMARY_COUNTS.format(where="")})
SELECT experiment_name, source_experiment_id, target_experiment_id, total_runs,
       successful_runs, failed_runs FROM s"""

FAILED_RUN_IDS_SQL = f"""{PLAN_CTES}, s AS ({_SUMMARY_COUNTS.format(where="")})
SELECT source_experiment_id, failed_run_ids FROM s"""

SUMMARY_LINES_SQL = f"""{PLAN_CTES}, s AS ({_SUMMARY_COUNTS.format(where="")})
SELECT experiment_name, source_experiment_id, target_experiment_id,
       printf('%d/%d successful', successful_runs, total_runs) AS runs_text FROM s"""

FAILED_RUNS_REPORT_SQL = PLAN_CTES + """
SELECT experiment_name, source_experiment_id, source_run_id AS failed_run_id
FROM outcomes WHERE failed_stage IS NOT NULL"""

MIGRATION_TOTALS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT count(*) AS experiments_selected,
       count(*) FILTER (WHERE reason IS NULL) AS experiments_migrated FROM cls"""

EXPERIMENT_FAILURES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT source_experiment_id, experiment_name, reason FROM cls WHERE reason IS NOT NULL"""

RESOLVE_EXPERIMENTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT experiment_name, source_experiment_id, target_experiment_id, created FROM emap"""

CREATED_EXPERIMENTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT target_experiment_id AS experiment_id, experiment_name AS name,
       target_artifact_location AS artifact_location, 'active' AS lifecycle_stage
FROM emap WHERE created"""

TARGET_EXPERIMENTS_AFTER_SQL = "WITH " + CLASSIFIED_CTE + """,
created AS (
  SELECT target_experiment_id AS experiment_id, experiment_name AS name,
         target_artifact_location AS artifact_location, 'active' AS lifecycle_stage
  FROM emap WHERE created)
SELECT * FROM target_experiments
UNION ALL
SELECT * FROM created
WHERE experiment_id NOT IN (SELECT experiment_id FROM target_experiments)"""

RUN_MAP_SQL = PLAN_CTES + """
SELECT source_run_id, target_run_id, source_experiment_id, target_experiment_id FROM plan"""

CREATED_RUNS_SQL = PLAN_CTES + """
SELECT target_run_id AS run_id, target_experiment_id AS experiment_id, status, start_time,
       1800000000000::BIGINT AS end_time, 'active' AS lifecycle_stage,
       target_artifact_location || '/' || target_run_id AS artifact_uri
FROM ok"""

START_TIME_POLICY_SQL = PLAN_CTES_SCRIPT + """
SELECT target_run_id, start_time AS source_start_time, 1800000000000::BIGINT AS start_time
FROM ok"""

FINALIZED_RUNS_SQL = PLAN_CTES + """
SELECT target_run_id, status, 1800000000000::BIGINT AS end_time FROM ok"""

REKEYED_TAGS_SQL = PLAN_CTES + """
SELECT p.target_run_id AS run_id, t.key, t.value
FROM run_tags t JOIN plan p ON t.run_id = p.source_run_id"""

SCRUBBED_TAGS_SQL = f"SELECT run_id, key, value FROM run_tags WHERE key NOT IN {NOTEBOOK_DENIED}"

DROPPED_TAGS_SQL = f"SELECT run_id, key FROM run_tags WHERE key IN {NOTEBOOK_DENIED}"

COPIED_TAGS_SQL = PLAN_CTES + f"""
SELECT o.target_run_id AS run_id, t.key, t.value
FROM run_tags t JOIN ok o ON t.run_id = o.source_run_id
WHERE t.key NOT IN {NOTEBOOK_DENIED}"""

COPIED_PARAMS_SQL = PLAN_CTES + """
SELECT o.target_run_id AS run_id, p.key, p.value
FROM run_params p JOIN ok o ON p.run_id = o.source_run_id"""

LATEST_METRICS_SQL = "WITH " + LATEST_CTE + """
SELECT run_id, key, value, step, logged_at FROM latest"""

COPIED_METRICS_SQL = PLAN_CTES + """
SELECT o.target_run_id AS run_id, l.key, l.value, 0::BIGINT AS step,
       1800000000000::BIGINT AS logged_at
FROM latest l JOIN ok o ON l.run_id = o.source_run_id"""

RUN_OUTCOMES_SQL = PLAN_CTES + """
SELECT source_run_id, source_experiment_id, failed_stage, bad_files AS artifacts_failed
FROM outcomes"""

RUN_OUTCOMES_SCRIPT_SQL = PLAN_CTES_SCRIPT + """
SELECT source_run_id, source_experiment_id, failed_stage,
       coalesce(failed_stage = 'artifacts', false) AS artifacts_failed
FROM outcomes"""

COPIED_ARTIFACTS_SQL = PLAN_CTES + """
SELECT o.target_run_id AS run_id, a.path, a.content
FROM artifact_files a JOIN ok o ON a.run_id = o.source_run_id WHERE NOT o.bad_files"""

ARTIFACT_PATHS_SQL = PLAN_CTES + """
SELECT a.run_id AS source_run_id, a.path, regexp_extract(a.path, '^(.*)/', 1) AS parent_dir,
       p.target_artifact_location || '/' || p.target_run_id || '/' || a.path AS destination
FROM artifact_files a JOIN plan p ON a.run_id = p.source_run_id"""

ARTIFACT_OUTCOMES_SQL = f"""
SELECT run_id, count(*) AS files, count(*) FILTER (WHERE bad) AS unreadable_files,
       coalesce(sum(octet_length(content)) FILTER (WHERE NOT bad), 0)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE bad) = 0 AS copyable
FROM (SELECT *, content IS NULL OR {_UNSAFE} AS bad FROM artifact_files)
GROUP BY run_id"""

UNSAFE_ARTIFACT_PATHS_SQL = f"""
SELECT run_id, path, CASE WHEN starts_with(path, '/') THEN 'absolute' ELSE 'parent' END AS reason
FROM artifact_files WHERE {_UNSAFE}"""

TOP_LEVEL_ARTIFACTS_SQL = f"""
SELECT run_id, child AS path, bool_or(child <> path) AS is_dir
FROM (SELECT run_id, path, split_part(path, '/', 1) AS child FROM artifact_files
      WHERE NOT {_UNSAFE})
GROUP BY run_id, child"""

MODEL_DIR_ARTIFACTS_SQL = f"""
SELECT run_id, child AS path, bool_or(child <> path) AS is_dir
FROM (SELECT run_id, path, 'model/' || split_part(path, '/', 2) AS child FROM artifact_files
      WHERE starts_with(path, 'model/') AND NOT {_UNSAFE})
GROUP BY run_id, child"""

RUNS_WITH_ARTIFACTS_SQL = """
SELECT run_id, artifact_uri FROM runs WHERE run_id IN (SELECT run_id FROM artifact_files)"""

ORPHAN_CHILD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, run_id, count(*) AS child_rows FROM {t} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.run_id = c.run_id) GROUP BY run_id"
    for t in ("run_tags", "run_params", "metric_log", "artifact_files"))

METRIC_LOG_DUPLICATES_SQL = """
SELECT run_id, key, value, step, logged_at, count(*) AS copies
FROM metric_log GROUP BY run_id, key, value, step, logged_at HAVING count(*) > 1"""

LATE_METRIC_POINTS_SQL = """
SELECT m.run_id, count(*) AS late_points, min(m.logged_at) AS first_late_at,
       max(m.logged_at - r.end_time) AS max_delay_ms
FROM metric_log m JOIN runs r ON r.run_id = m.run_id
WHERE r.end_time IS NOT NULL AND m.logged_at > r.end_time
GROUP BY m.run_id"""

METRIC_HISTORY_DROPPED_SQL = """
SELECT run_id, key, count(*) AS points, count(DISTINCT step) AS distinct_steps,
       count(*) - 1 AS dropped_points, min(logged_at) AS first_logged_at,
       max(logged_at) AS last_logged_at
FROM metric_log GROUP BY run_id, key"""

MIGRATION_SIZE_BY_EXPERIMENT_SQL = """
WITH per_run AS (
  SELECT r.run_id, r.experiment_id,
    (SELECT count(*) FROM run_tags t WHERE t.run_id = r.run_id) AS tag_rows,
    (SELECT count(*) FROM run_params p WHERE p.run_id = r.run_id) AS param_rows,
    (SELECT count(*) FROM metric_log m WHERE m.run_id = r.run_id) AS metric_points,
    (SELECT count(*) FROM (SELECT DISTINCT key FROM metric_log m WHERE m.run_id = r.run_id))
      AS metric_keys,
    (SELECT count(*) FROM artifact_files a WHERE a.run_id = r.run_id) AS artifact_files,
    (SELECT coalesce(sum(octet_length(content)), 0) FROM artifact_files a
      WHERE a.run_id = r.run_id) AS artifact_bytes
  FROM runs r)
SELECT e.experiment_id,
       count(p.run_id)::BIGINT AS runs,
       coalesce(sum(p.tag_rows), 0)::BIGINT AS tag_rows,
       coalesce(sum(p.param_rows), 0)::BIGINT AS param_rows,
       coalesce(sum(p.metric_points), 0)::BIGINT AS metric_points,
       coalesce(sum(p.metric_keys), 0)::BIGINT AS metric_keys,
       coalesce(sum(p.artifact_files), 0)::BIGINT AS artifact_files,
       coalesce(sum(p.artifact_bytes), 0)::BIGINT AS artifact_bytes
FROM experiments e LEFT JOIN per_run p ON p.experiment_id = e.experiment_id
GROUP BY e.experiment_id"""

PARENT_LINKS_DROPPED_SQL = """
SELECT t.run_id AS child_run_id, t.value AS parent_run_id, p.run_id IS NOT NULL AS parent_exists,
       coalesce(p.experiment_id = c.experiment_id, false) AS same_experiment
FROM run_tags t LEFT JOIN runs p ON p.run_id = t.value LEFT JOIN runs c ON c.run_id = t.run_id
WHERE t.key = 'sys.parentRunId'"""

RUN_LINEAGE_SQL = """
WITH RECURSIVE parent AS (
  SELECT t.run_id, min(t.value) AS parent FROM run_tags t
  WHERE t.key = 'sys.parentRunId' AND t.value <> t.run_id
    AND t.value IN (SELECT run_id FROM runs)
  GROUP BY t.run_id),
walk(run_id, cur, depth, seen) AS (
  SELECT run_id, run_id, 0, [run_id] FROM runs
  UNION ALL
  SELECT w.run_id, p.parent, w.depth + 1, list_append(w.seen, p.parent)
  FROM walk w JOIN parent p ON p.run_id = w.cur
  WHERE NOT list_contains(w.seen, p.parent)),
last AS (
  SELECT run_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY run_id)
SELECT l.run_id,
       CASE WHEN p.parent IS NULL THEN l.cur END AS root_run_id,
       CASE WHEN p.parent IS NULL THEN l.depth::BIGINT END AS depth
FROM last l LEFT JOIN parent p ON p.run_id = l.cur"""

CASE_CONFLICTING_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, run_id, lower(key) AS folded_key, "
    f"list_sort(list(DISTINCT key)) AS keys FROM {t} "
    f"GROUP BY run_id, lower(key) HAVING count(DISTINCT key) > 1"
    for t in ("run_tags", "run_params", "metric_log"))

RESURRECTED_RECORDS_SQL = PLAN_CTES + """
SELECT 'experiment' AS kind, source_experiment_id AS source_id FROM cls
WHERE source_lifecycle_stage = 'deleted' AND reason IS NULL AND created
UNION ALL
SELECT 'run', source_run_id FROM ok WHERE source_lifecycle_stage = 'deleted'"""

_NORMAL = "lower(trim(nfc_normalize({c})))"

EXPERIMENT_NAME_NEAR_MISSES_SQL = f"""
SELECT s.experiment_id AS source_experiment_id, s.name AS source_name,
       t.experiment_id AS target_experiment_id, t.name AS target_name,
       t.lifecycle_stage AS target_stage
FROM experiments s JOIN target_experiments t
  ON {_NORMAL.format(c="s.name")} = {_NORMAL.format(c="t.name")}
WHERE s.name <> t.name AND {_NORMAL.format(c="s.name")} <> ''"""

SOURCE_NAME_COLLISIONS_SQL = f"""
SELECT {_NORMAL.format(c="name")} AS normal_name,
       list_sort(list(experiment_id)) AS experiment_ids, list_sort(list(name)) AS names
FROM experiments WHERE name IS NOT NULL AND {_NORMAL.format(c="name")} <> ''
GROUP BY {_NORMAL.format(c="name")} HAVING count(*) > 1"""

ALL_EXPERIMENTS_SQL = "SELECT experiment_id, name, artifact_location, lifecycle_stage FROM experiments"
EXPERIMENT_BY_ID_SQL = ALL_EXPERIMENTS_SQL + " WHERE experiment_id = '0'"
EXPERIMENT_BY_NAME_SQL = ALL_EXPERIMENTS_SQL + " WHERE name = 'Default'"
SOURCE_CATALOG_SQL = """
SELECT name, experiment_id, artifact_location, lifecycle_stage FROM experiments
WHERE lifecycle_stage = 'active'"""
SCANNED_RUNS_SQL = """
SELECT run_id, experiment_id, status, start_time, end_time, lifecycle_stage, artifact_uri
FROM runs WHERE experiment_id IN (SELECT experiment_id FROM experiments)"""

STORE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'source' AS store, '{logical}' AS table_name, count(*) AS row_count FROM {t}"
     for logical, t in (("experiments", "experiments"), ("runs", "runs"), ("tags", "run_tags"),
                        ("params", "run_params"), ("metrics", "metric_log"),
                        ("artifacts", "artifact_files"))]
    + ["SELECT 'target', 'experiments', count(*) FROM target_experiments",
       "SELECT 'target', 'runs', count(*) FROM target_runs"]
    + [f"SELECT 'target', '{logical}', 0::BIGINT"
       for logical in ("tags", "params", "metrics", "artifacts")])

_KEY_CHECKS = (
    ("source", "experiments", ("experiment_id",)), ("source", "experiments", ("name",)),
    ("source", "runs", ("run_id",)), ("source", "run_tags", ("run_id", "key")),
    ("source", "run_params", ("run_id", "key")), ("source", "artifact_files", ("run_id", "path")),
    ("target", "target_experiments", ("experiment_id",)),
    ("target", "target_experiments", ("name",)), ("target", "target_runs", ("run_id",)),
)
STORE_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{store}' AS store, '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
    f"[{', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}] AS key_value, count(*) AS occurrences "
    f"FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for store, table, keys in _KEY_CHECKS)

FAILURES_BY_STAGE_SQL = PLAN_CTES + """
SELECT experiment_name, source_experiment_id, failed_stage, count(*) AS failed_runs
FROM outcomes WHERE failed_stage IS NOT NULL
GROUP BY experiment_name, source_experiment_id, failed_stage"""

RUN_STATUS_MIX_SQL = PLAN_CTES + """
SELECT source_experiment_id, status, count(*) AS runs,
       count(*) FILTER (WHERE source_lifecycle_stage = 'deleted') AS deleted_runs,
       count(*) FILTER (WHERE failed_stage IS NULL) AS copied_runs
FROM outcomes GROUP BY source_experiment_id, status"""

#: Reference SQL of each packaged job, by query name.
JOBS_SQL: dict[str, str] = {
    "migration_preview": MIGRATION_SUMMARY_WITH_IDS_SQL,
    "read_store": STORE_ROW_COUNTS_SQL,
    "store_key_check": STORE_KEY_CHECK_SQL,
    "select_all": ALL_EXPERIMENTS_SQL,
    "select_by_id": EXPERIMENT_BY_ID_SQL,
    "select_by_name": EXPERIMENT_BY_NAME_SQL,
    "scan_runs": SCANNED_RUNS_SQL,
    "source_catalog_listing": SOURCE_CATALOG_SQL,
    "experiment_failures": EXPERIMENT_FAILURES_SQL,
    "resolve_experiments": RESOLVE_EXPERIMENTS_SQL,
    "create_experiments": CREATED_EXPERIMENTS_SQL,
    "append_to_target": TARGET_EXPERIMENTS_AFTER_SQL,
    "map_runs": RUN_MAP_SQL,
    "create_runs": CREATED_RUNS_SQL,
    "start_time_policy": START_TIME_POLICY_SQL,
    "finalize_runs": FINALIZED_RUNS_SQL,
    "rekey_children": REKEYED_TAGS_SQL,
    "scrub_tags": SCRUBBED_TAGS_SQL,
    "dropped_tags": DROPPED_TAGS_SQL,
    "copy_tags": COPIED_TAGS_SQL,
    "copy_params": COPIED_PARAMS_SQL,
    "latest_metrics": LATEST_METRICS_SQL,
    "copy_metrics": COPIED_METRICS_SQL,
    "run_outcomes": RUN_OUTCOMES_SQL,
    "run_outcomes_script": RUN_OUTCOMES_SCRIPT_SQL,
    "migration_summary": MIGRATION_SUMMARY_SQL,
    "migration_summary_script": MIGRATION_SUMMARY_SCRIPT_SQL,
    "failed_run_ids": FAILED_RUN_IDS_SQL,
    "migration_totals": MIGRATION_TOTALS_SQL,
    "summary_lines": SUMMARY_LINES_SQL,
    "failed_runs_report": FAILED_RUNS_REPORT_SQL,
    "metric_history_dropped": METRIC_HISTORY_DROPPED_SQL,
    "list_artifacts": TOP_LEVEL_ARTIFACTS_SQL,
    "list_artifact_dir": MODEL_DIR_ARTIFACTS_SQL,
    "runs_with_artifacts": RUNS_WITH_ARTIFACTS_SQL,
    "artifact_paths": ARTIFACT_PATHS_SQL,
    "artifact_outcomes": ARTIFACT_OUTCOMES_SQL,
    "copy_artifacts": COPIED_ARTIFACTS_SQL,
    "unsafe_artifact_paths": UNSAFE_ARTIFACT_PATHS_SQL,
    "orphan_child_rows": ORPHAN_CHILD_ROWS_SQL,
    "metric_log_duplicates": METRIC_LOG_DUPLICATES_SQL,
    "late_metric_points": LATE_METRIC_POINTS_SQL,
    "experiment_name_near_misses": EXPERIMENT_NAME_NEAR_MISSES_SQL,
    "migration_size_by_experiment": MIGRATION_SIZE_BY_EXPERIMENT_SQL,
    "parent_links_dropped": PARENT_LINKS_DROPPED_SQL,
    "run_lineage": RUN_LINEAGE_SQL,
    "case_conflicting_keys": CASE_CONFLICTING_KEYS_SQL,
    "resurrected_records": RESURRECTED_RECORDS_SQL,
    "source_name_collisions": SOURCE_NAME_COLLISIONS_SQL,
    "failures_by_stage": FAILURES_BY_STAGE_SQL,
    "run_status_mix": RUN_STATUS_MIX_SQL,
}
