"""Saved results that are known to be whole."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def mark(spark: SparkSession, path: str, label: str) -> None:
    """Leave a one-row table at ``path``."""
    spark.createDataFrame([(label,)], "label string").coalesce(1).write.mode(
        "overwrite").parquet(path)


def marked(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The rows saved at ``path``, computed if they aren't there yet.

    A marker is written behind them, so what a stopped job left half-written is never taken
    for the whole.
    """
    if not exists(spark, f"{path}-complete"):
        rows().write.mode("overwrite").parquet(path)
        mark(spark, f"{path}-complete", path)
    return spark.read.parquet(path)
