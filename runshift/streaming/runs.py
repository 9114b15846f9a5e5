"""Runs arriving as a stream: per-experiment outcome counts, and incremental migration.

Only the runs table is streamed. Each micro-batch reads the other tables anew and takes
what belongs to its runs, so a run is judged and copied with the tags, params, metrics and
files that are there when it arrives. Write a run's children before the run itself.

What a stream has done is kept by the id in its checkpoint: a restart goes on where it
stopped, and a new checkpoint starts a count or a migration of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runshift.operators.selection import select_all
from runshift.options import MigrationOptions
from runshift.plans.migrate import WRITE_ORDER, append_missing, plan_migration, stage_plan
from runshift.sources.marked import exists
from runshift.sources.store import Store, append_table

COUNTS = ("total_runs", "successful_runs", "failed_runs")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave the stream of this checkpoint; it outlives restarts."""
    return spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def start_outcome_counts(run_stream: DataFrame, source: Store, target: Store,
                         options: MigrationOptions, checkpoint: str, output: str,
                         available_now: bool = True) -> StreamingQuery:
    """Count the outcomes of arriving runs. Each micro-batch saves the counts of its own runs,
    under its number, so a replayed one replaces what it wrote."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        now = source.reread().with_table("runs", batch)
        plan = plan_migration(now, target.reread_table("experiments"),
                              select_all(now.experiments), options, only_selected_children=True)
        plan.summary(with_failed_ids=False).where("total_runs > 0").write.mode(
            "overwrite").parquet(f"{output.rstrip('/')}/{stream_id(source.spark, checkpoint)}"
                                 f"/batch_id={batch_id}")

    return _start(run_stream, checkpoint, write_batch, available_now)


def read_outcome_counts(spark: SparkSession, checkpoint: str, output: str) -> DataFrame:
    """Current counts per experiment of the stream with this checkpoint."""
    rows = spark.read.parquet(f"{output.rstrip('/')}/{stream_id(spark, checkpoint)}")
    return rows.groupBy("experiment_name", "source_experiment_id", "target_experiment_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


def _start(run_stream: DataFrame, checkpoint: str, write_batch,
           available_now: bool) -> StreamingQuery:
    writer = run_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_incremental_migration(run_stream: DataFrame, source: Store, target: Store,
                                options: MigrationOptions, checkpoint: str, staging: str,
                                available_now: bool = True) -> StreamingQuery:
    """Migrate runs as they arrive; a restart resumes from ``checkpoint``.

    A micro-batch is a migration of its runs: it stages its plan, appends children before
    run rows, and leaves a marker after its last append. A batch that is marked is skipped.
    One whose plan is staged but not marked was stopped half-way, and under a new checkpoint
    any run may have been copied before; such batches append only keys that are missing, so
    no run or child row is ever written twice.
    """
    spark = source.spark

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        where = f"{staging.rstrip('/')}/batches/{stream_id(spark, checkpoint)}"
        done = f"{where}/done/batch_id={batch_id}"
        if exists(spark, done):
            return
        first_of_all = not exists(spark, f"{staging}/streams")
        if batch_id == 0:
            spark.createDataFrame([(where,)], "folder string").write.mode("append").parquet(
                f"{staging}/streams")
        alone = first_of_all or spark.read.parquet(f"{staging}/streams").distinct().count() == 1
        plan_folder = f"{where}/plans/batch_id={batch_id}"
        fresh = alone and not exists(spark, f"{plan_folder}/_manifest")
        now = source.reread().with_table("runs", batch)
        plan = stage_plan(spark, now, target.reread_table("experiments"), options, plan_folder,
                          all_experiments=True, only_selected_children=True)
        rows = plan.target_rows(now)
        for logical in WRITE_ORDER:
            if logical in rows and fresh and logical != "experiments":
                append_table(target, logical, rows[logical])
            elif logical in rows:
                append_missing(target, logical, rows[logical])
        plan.outcomes.write.mode("overwrite").parquet(f"{where}/outcomes/batch_id={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode(
            "overwrite").parquet(done)

    return _start(run_stream, checkpoint, write_batch, available_now)


def migrated_outcomes(spark: SparkSession, checkpoint: str, staging: str) -> DataFrame:
    """Outcomes of every micro-batch that the stream with this checkpoint has processed."""
    where = f"{staging.rstrip('/')}/batches/{stream_id(spark, checkpoint)}"
    return spark.read.parquet(f"{where}/outcomes").drop("batch_id")
