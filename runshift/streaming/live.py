"""Migrating a store that is still in use: runs and their records arrive in any order.

All five tables of runs are streamed. A micro-batch only saves what has arrived, under its number,
so a replayed one replaces what it wrote, and its cost doesn't depend on how large the store has
grown. Of the metric log, Spark's state keeps the latest point for each run and key.

Whether a run can be copied depends on records that may arrive before or after it: it needs a
status, no NULL param, and no metric whose latest value is NULL. So runs are judged when the
target is published, all at once, by the joins of a full migration. A run whose later records
spoil it is then left out, one that they mend comes in, and records whose run never arrived stay
behind. :func:`publish` writes the target as one full migration would have left it, to an empty
store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runshift.operators.transform import run_records
from runshift.options import MigrationOptions
from runshift.plans.followup import write_tables
from runshift.plans.migrate import stage_plan
from runshift.schemas import TABLE_SCHEMAS
from runshift.sources.marked import exists
from runshift.sources.store import Store
from runshift.streaming.metrics import read_latest_metrics, start_latest_metrics


def start_saving(stream: DataFrame, checkpoint: str, output: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the query that saves each micro-batch of one table below ``output``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def migrate_arrived(streams: dict[str, DataFrame], options: MigrationOptions, folder: str) -> None:
    """Take in all that has arrived, and stop. The next call goes on from there."""
    queries = [start_latest_metrics(streams["metrics"], f"{folder}/checkpoints/metrics",
                                    f"{folder}/metrics")]
    for logical in ("runs", "tags", "params", *([] if options.only_runs else ["artifacts"])):
        queries.append(start_saving(streams[logical], f"{folder}/checkpoints/{logical}",
                                    f"{folder}/arrived/{logical}"))
    for query in queries:
        query.awaitTermination()


def arrived_store(source: Store, folder: str) -> Store:
    """All that has arrived by now, as a store. Of a run that arrived more than once its last row
    counts, and of the metric log the latest points. Experiments are the source's."""
    spark = source.spark
    for logical in ("runs", "tags", "params", "artifacts"):
        schema, path = TABLE_SCHEMAS[logical], f"{folder}/arrived/{logical}"
        if not exists(spark, path):
            rows = spark.createDataFrame([], schema)
        elif logical == "runs":
            rows = (spark.read.parquet(path).groupBy("run_id")
                    .agg(F.max_by(F.struct(*schema.names[1:]), "batch_id").alias("last"))
                    .select("run_id", "last.*"))
        else:
            rows = spark.read.parquet(path).select(schema.names)
        source = source.with_table(logical, rows)
    if exists(spark, f"{folder}/metrics/updates"):
        latest = read_latest_metrics(spark, f"{folder}/metrics")
    else:
        latest = spark.createDataFrame([], TABLE_SCHEMAS["metrics"])
    return source.with_table("metrics", latest)


def publish(source: Store, target: Store, options: MigrationOptions, folder: str,
            into: Store) -> Store:
    """Write ``target`` with the copies of all runs that can be copied by now to the empty store
    ``into``."""
    now = arrived_store(source, folder)
    plan = stage_plan(source.spark, now, target.experiments, options,
                      f"{folder}/plans/{uuid.uuid4().hex}", all_experiments=True)
    new = plan.target_rows(now)
    write_tables({t: target.table(t).unionByName(new[t]) if t in new else target.table(t)
                  for t in TABLE_SCHEMAS}, into)
    return into.reread()


def copied_records(before: Store, after: Store) -> DataFrame:
    """One row per run that ``after`` has and ``before`` hasn't: its records as maps, and its
    number of files."""
    runs = after.runs.join(before.runs, "run_id", "left_anti").select(
        "run_id", "experiment_id", "status")
    files = after.artifacts.groupBy("run_id").agg(F.count("*").alias("_files"))
    return run_records(runs, after.tags, after.params, after.metrics).join(
        files, "run_id", "left").select("*", F.coalesce("_files", F.lit(0)).alias("files")).drop(
        "_files")


__all__ = ["arrived_store", "copied_records", "migrate_arrived", "publish", "start_saving"]
