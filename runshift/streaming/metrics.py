"""The latest value per run and metric key, kept while the metric log arrives as a stream.

The same aggregation as the batch operator runs as a stateful streaming aggregation: the
state holds one point per ``(run_id, key)``, and each micro-batch emits only the keys it
changed (update mode). Nothing is dropped for arriving late: a point logged long ago
still competes on ``(step, logged_at, value)``, so no watermark is set and the state is
the set of keys (use the RocksDB state store provider for large key sets).

Each micro-batch's updates are written to ``<output>/updates/batch_id=<n>``, overwriting that
folder, so a micro-batch replayed after a failure rewrites the same rows. Once the updates
outnumber the keys, a summary with one row for each key takes their place for readers. So a
read costs about two rows for each key, however long the stream has run, and all summaries
together cost no more than a fixed multiple of the updates. Because the latest point is a
maximum, it doesn't matter in which order and batches the points came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runshift.operators.metrics import latest_metrics
from runshift.sources.marked import exists

#: Updates to wait for before a first summary is worth its job.
LEAST_UPDATES = 100_000


def latest_metrics_updates(metric_stream: DataFrame) -> DataFrame:
    """Streaming DataFrame of changed latest points, for update output mode."""
    return latest_metrics(metric_stream)


def start_latest_metrics(metric_stream: DataFrame, checkpoint: str, output: str,
                         available_now: bool = True,
                         least_updates: int = LEAST_UPDATES) -> StreamingQuery:
    """Start the query; ``available_now`` processes what has arrived and stops."""
    output = output.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/updates/batch_id={batch_id}")
        summarise(batch.sparkSession, output, batch_id, least_updates)

    writer = (latest_metrics_updates(metric_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _last_summary(spark: SparkSession, output: str) -> tuple[int, int]:
    """The micro-batch up to which the last whole summary goes, and its number of keys."""
    log = f"{output}/summaries"
    if not exists(spark, log):
        return -1, 0
    return tuple(spark.read.parquet(log).orderBy(F.desc("upto")).first())


def _updates_after(spark: SparkSession, output: str, upto: int) -> DataFrame:
    return spark.read.parquet(f"{output}/updates").where(F.col("batch_id") > upto).drop("batch_id")


def summarise(spark: SparkSession, output: str, batch_id: int, least_updates: int) -> None:
    """Write a new summary if the updates since the last one outnumber its keys. It counts from
    the moment it is listed, so one that was left half-written is never read."""
    upto, keys = _last_summary(spark, output)
    if upto >= batch_id or _updates_after(spark, output, upto).count() < max(keys, least_updates):
        return
    path = f"{output}/latest/upto={batch_id}"
    read_latest_metrics(spark, output).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(batch_id, spark.read.parquet(path).count())], "upto long, keys long") \
        .coalesce(1).write.mode("append").parquet(f"{output}/summaries")


def read_latest_metrics(spark: SparkSession, output: str) -> DataFrame:
    """The current latest point per (run_id, key) from the query's output folder."""
    output = output.rstrip("/")
    upto, _ = _last_summary(spark, output)
    rows = _updates_after(spark, output, upto)
    if upto >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{output}/latest/upto={upto}"))
    return latest_metrics(rows)


__all__ = ["latest_metrics_updates", "read_latest_metrics", "start_latest_metrics", "summarise"]
