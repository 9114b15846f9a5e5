"""Audits of a store before a migration: repeated keys, orphans, look-alike names, sizes.

All of them are aggregations that combine rows inside each task before shuffling, so a
run or experiment holding a large share of the rows does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.functions.names import normal_name
from runshift.sources.store import Store

#: Keys that must be unique in a store before anything is written to the target.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("experiments", ("experiment_id",)),
    ("experiments", ("name",)),
    ("runs", ("run_id",)),
    ("tags", ("run_id", "key")),
    ("params", ("run_id", "key")),
    ("artifacts", ("run_id", "path")),
)

CHILD_TABLES = ("tags", "params", "metrics", "artifacts")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_key_check(stores: dict[str, Store], with_artifacts: bool = True) -> DataFrame:
    """Every key value that occurs more than once, per store and table.

    Matching is exact text; NULL keys group together and stay NULL in ``key_value``.
    An empty result means the stores are valid.
    """
    parts = []
    for label, store in stores.items():
        for logical, keys in UNIQUE_KEYS:
            if logical == "artifacts" and not with_artifacts:
                continue
            df = store.table(logical)
            parts.append(
                df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(label).alias("store"),
                        F.lit(store.physical_name(logical)).alias("table_name"),
                        F.lit(",".join(keys)).alias("key_columns"),
                        F.array(*[F.col(k).cast("string") for k in keys]).alias("key_value"),
                        F.col("occurrences").cast("bigint").alias("occurrences")))
    return _union(parts)


def may_repeat_keys(stores: dict[str, Store], with_artifacts: bool = True) -> bool:
    """Whether :func:`store_key_check` could find anything. False is certain.

    Equal keys have equal 64-bit hashes, so only hashes are gathered, which take a fraction of the
    room that ids and paths need. Different keys that share a hash are very rare. The hashes are
    dealt into a fixed number of parts: parts of the usual size in bytes would hold so many of
    them that counting takes much memory.
    """
    hashes = _union([
        store.table(logical).select(F.xxhash64(
            F.lit(f"{label} {logical} {','.join(keys)}"), *keys).alias("_key"))
        for label, store in stores.items() for logical, keys in UNIQUE_KEYS
        if logical != "artifacts" or with_artifacts])
    parts = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hashes.repartition(parts, "_key").groupBy("_key").count().where("count > 1").count() > 0


def orphan_child_rows(store: Store) -> DataFrame:
    """Per child table and run id missing from ``runs``: how many rows it has."""
    run_ids = store.runs.select("run_id")
    parts = []
    for logical in CHILD_TABLES:
        counts = store.table(logical).groupBy("run_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("child_rows"))
        parts.append(counts.join(run_ids, "run_id", "left_anti").select(
            F.lit(store.physical_name(logical)).alias("table_name"), "run_id", "child_rows"))
    return _union(parts)


def case_conflicting_keys(store: Store) -> DataFrame:
    """Per table, run and lower-cased key: the distinct keys that fold together, if two or more.

    ``collect_set`` merges per task, so a run with a huge metric history reaches the
    shuffle as a handful of distinct keys.
    """
    parts = []
    for logical in ("tags", "params", "metrics"):
        df = store.table(logical)
        parts.append(
            df.groupBy("run_id", F.lower("key").alias("folded_key"))
            .agg(F.collect_set("key").alias("_keys"))
            .where(F.size("_keys") > 1)
            .select(F.lit(store.physical_name(logical)).alias("table_name"), "run_id",
                    "folded_key", F.array_sort("_keys").alias("keys")))
    return _union(parts)


def _with_normal_name(experiments: DataFrame) -> DataFrame:
    return experiments.withColumn("_normal", normal_name(F.col("name"))).where(
        F.col("_normal").isNotNull() & (F.col("_normal") != ""))


def experiment_name_near_misses(source_experiments: DataFrame,
                                target_experiments: DataFrame) -> DataFrame:
    """Source and target experiments whose names differ but normalise to the same text."""
    s = _with_normal_name(source_experiments).select(
        F.col("experiment_id").alias("source_experiment_id"),
        F.col("name").alias("source_name"), F.col("_normal").alias("_sn"))
    t = _with_normal_name(target_experiments).select(
        F.col("experiment_id").alias("target_experiment_id"),
        F.col("name").alias("target_name"), F.col("lifecycle_stage").alias("target_stage"),
        F.col("_normal").alias("_tn"))
    return (s.join(t, F.col("_sn") == F.col("_tn"), "inner")
            .where(F.col("source_name") != F.col("target_name"))
            .select("source_experiment_id", "source_name", "target_experiment_id",
                    "target_name", "target_stage"))


def source_name_collisions(experiments: DataFrame) -> DataFrame:
    """Normal forms shared by two or more source experiments, with their ids and names."""
    return (_with_normal_name(experiments).groupBy(F.col("_normal").alias("normal_name"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.array_sort(F.collect_list("experiment_id")).alias("experiment_ids"),
                 F.array_sort(F.collect_list("name")).alias("names"))
            .where(F.col("_n") > 1).drop("_n"))


def resurrected_records(classified: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deleted source experiments and runs that the migration would create as active."""
    exps = classified.where(
        (F.col("source_lifecycle_stage") == "deleted") & F.col("failure_reason").isNull()
        & F.col("created")).select(F.lit("experiment").alias("kind"),
                                   F.col("source_experiment_id").alias("source_id"))
    runs = outcomes.where(
        (F.col("source_lifecycle_stage") == "deleted") & F.col("failed_stage").isNull()
    ).select(F.lit("run").alias("kind"), F.col("source_run_id").alias("source_id"))
    return exps.unionByName(runs)


def migration_size_by_experiment(store: Store) -> DataFrame:
    """Per experiment: runs, tag and param rows, metric points and keys, files and bytes.

    Each child table is first reduced to one row per run, then the per-run figures are
    summed per experiment; child rows of unknown runs count nowhere.
    """
    zero = F.lit(0).cast("bigint")
    metric_keys = store.metrics.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("_pts"))
    cols = ("tag_rows", "param_rows", "metric_points", "metric_keys", "artifact_files",
            "artifact_bytes")

    def shape(df: DataFrame, **values) -> DataFrame:
        return df.select("run_id", *[values.get(c, zero).cast("bigint").alias(c) for c in cols])

    per_child = _union([
        shape(store.tags, tag_rows=F.lit(1)),
        shape(store.params, param_rows=F.lit(1)),
        shape(metric_keys, metric_points=F.col("_pts"), metric_keys=F.lit(1)),
        shape(store.artifacts, artifact_files=F.lit(1),
              artifact_bytes=F.coalesce(F.octet_length("content"), F.lit(0))),
    ])
    per_run = per_child.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in cols])
    per_exp = (store.runs.select("run_id", "experiment_id")
               .join(per_run, "run_id", "left")
               .groupBy("experiment_id")
               .agg(F.count(F.lit(1)).alias("runs"), *[F.sum(c).alias(c) for c in cols]))
    return (store.experiments.select("experiment_id").join(per_exp, "experiment_id", "left")
            .select("experiment_id",
                    *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("runs",) + cols]))


def approx_distinct_keys_by_experiment(store: Store, rsd: float = 0.01) -> DataFrame:
    """Per experiment id in ``runs``: approximate distinct tag, param and metric keys.

    Keys are first made distinct per run, then HyperLogLog sketches are merged per
    experiment, which keeps memory per experiment fixed however many runs it holds.
    """
    def keys(df: DataFrame, kind: str) -> DataFrame:
        return df.select("run_id", F.lit(kind).alias("_kind"), "key").distinct()

    child_keys = _union([keys(store.tags, "tag"), keys(store.params, "param"),
                         keys(store.metrics, "metric")])
    joined = store.runs.select("run_id", "experiment_id").join(child_keys, "run_id", "left")

    def est(kind: str):
        return F.approx_count_distinct(F.when(F.col("_kind") == kind, F.col("key")), rsd)

    return joined.groupBy("experiment_id").agg(
        est("tag").cast("bigint").alias("tag_keys"),
        est("param").cast("bigint").alias("param_keys"),
        est("metric").cast("bigint").alias("metric_keys"))
