"""Reading store tables as streams.

A table folder ``<root>/<name>.parquet`` may be a single file or a directory of files
that grows as new files arrive. Spark's file source watches a directory, so a table is
streamed from its directory, or from the store folder with a file-name filter when the
table is a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def stream_table(spark: SparkSession, root: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``table`` of the Parquet store at ``root``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = f"{root.rstrip('/')}/{table}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a table directory rather than a single Parquet file."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return False
    name = path.rstrip("/").split("/")[-1]
    return any(f"/{name}/" in f for f in files)
