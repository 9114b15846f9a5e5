"""Declared schemas of the store tables and of the migration's own relations.

Every table is read and written under these types, so an empty store or an empty
report still has its columns.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EXPERIMENTS = _struct(
    ("experiment_id", S), ("name", S), ("artifact_location", S), ("lifecycle_stage", S)
)
RUNS = _struct(
    ("run_id", S), ("experiment_id", S), ("status", S), ("start_time", L),
    ("end_time", L), ("lifecycle_stage", S), ("artifact_uri", S),
)
TAGS = _struct(("run_id", S), ("key", S), ("value", S))
PARAMS = _struct(("run_id", S), ("key", S), ("value", S))
METRICS = _struct(("run_id", S), ("key", S), ("value", D), ("step", L), ("logged_at", L))
ARTIFACTS = _struct(("run_id", S), ("path", S), ("content", T.BinaryType()))

#: The six logical tables of a store, in the order a migration writes its children
#: (runs come last so that a visible run is complete).
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "experiments": EXPERIMENTS,
    "runs": RUNS,
    "tags": TAGS,
    "params": PARAMS,
    "metrics": METRICS,
    "artifacts": ARTIFACTS,
}

#: Key columns of each table; a retry adds only rows missing under these keys.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "experiments": ("experiment_id",),
    "runs": ("run_id",),
    "tags": ("run_id", "key"),
    "params": ("run_id", "key"),
    "metrics": ("run_id", "key"),
    "artifacts": ("run_id", "path"),
}

EXPERIMENT_MAP = _struct(
    ("experiment_name", S), ("source_experiment_id", S), ("target_experiment_id", S),
    ("created", B), ("target_artifact_location", S),
)
RUN_MAP = _struct(
    ("source_run_id", S), ("target_run_id", S), ("source_experiment_id", S),
    ("target_experiment_id", S),
)
RUN_OUTCOMES = _struct(
    ("source_run_id", S), ("source_experiment_id", S), ("failed_stage", S),
    ("artifacts_failed", B),
)
#: The record of attempts that a target keeps beside its tables.
MIGRATIONS = _struct(("migration_id", S), ("job", S), ("attempt", L), ("finished", B))
#: Where the tables of a store lie that was changed in place; each change is numbered.
TABLE_PLACES = _struct(("change", L), ("table_name", S), ("places", T.ArrayType(S)))
#: Records that were left out so that their run could be copied.
QUARANTINE = _struct(("migration_id", S), ("source_run_id", S), ("kind", S), ("key", S),
                     ("step", L), ("logged_at", L))
SUMMARY = _struct(
    ("experiment_name", S), ("source_experiment_id", S), ("target_experiment_id", S),
    ("total_runs", L), ("successful_runs", L), ("failed_runs", L),
    ("failed_run_ids", T.ArrayType(S, True)),
)
