"""The metric log: reducing it to one value per key, and auditing what that loses.

A migration copies a run's metrics as a dictionary, one value per key, so the history of
logged points is reduced to each key's latest point. Every aggregation here is keyed by
``(run_id, key)`` or ``run_id`` and runs with a map-side partial step, so one very long
run (many points under one run id) is combined inside each scan task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.functions.ordering import latest_point

#: Steps of one metric key that are reduced in the same task.
STEPS_TOGETHER = 10_000


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """One row per (run_id, key): the point with the greatest (step, logged_at, value).

    A task sorts all points it holds. Those of a stored log are first dealt into parts of bounded
    size, since a few compressed files can hold very many points. Neighbouring steps of a key
    stay together, so that each part is reduced before its rest is shuffled.
    """
    if not metrics.isStreaming:
        metrics = metrics.withColumn("_steps", F.expr(f"step div {STEPS_TOGETHER}")).hint(
            "rebalance", "run_id", "key", "_steps")
    return (metrics.groupBy("run_id", "key").agg(latest_point().alias("_p"))
            .select("run_id", "key", F.col("_p.value").alias("value"),
                    F.col("_p.step").alias("step"), F.col("_p.logged_at").alias("logged_at")))


def metric_history_dropped(metrics: DataFrame) -> DataFrame:
    """Per (run_id, key): points logged, distinct steps, points the copy drops, time span."""
    return (metrics.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("step").alias("distinct_steps"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"))
        .select("run_id", "key", "points", "distinct_steps",
                (F.col("points") - 1).alias("dropped_points"), "first_logged_at",
                "last_logged_at"))


def metric_log_duplicates(metrics: DataFrame) -> DataFrame:
    """Groups of two or more identical points (NULL equals NULL, NaN equals NaN)."""
    cols = ["run_id", "key", "value", "step", "logged_at"]
    return (metrics.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_metric_points(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per run, the points logged after the run's end time.

    Only two narrow columns of the log take part in the join. The late points are dealt out
    anew before they are counted: a join whose shuffle also served the grouping could not
    be split, and a run with a very long history would be one task's work.
    """
    ends = runs.where(F.col("end_time").isNotNull()).select("run_id", "end_time")
    late = (metrics.select("run_id", "logged_at").join(ends, "run_id", "inner")
            .where(F.col("logged_at") > F.col("end_time"))
            .repartition(F.col("run_id"), F.xxhash64("logged_at")))
    return late.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("late_points"),
        F.min("logged_at").alias("first_late_at"),
        F.max(F.col("logged_at") - F.col("end_time")).alias("max_delay_ms"))


def approx_metric_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per key, the exact count and approximate p50, p90 and p99 of the runs' latest values.

    Only finite latest values count. ``percentile_approx`` keeps a bounded sketch per key,
    with a rank error of at most ``n / accuracy``.
    """
    finite = latest_metrics(metrics).where(
        F.col("value").isNotNull() & ~F.isnan("value")
        & (F.col("value") != float("inf")) & (F.col("value") != float("-inf")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (finite.groupBy("key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
