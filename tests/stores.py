"""Small hand-built stores for unit tests.

All ids, names, tags and files here are made up for the tests.
"""

from __future__ import annotations

from runshift.schemas import TABLE_SCHEMAS
from runshift.sources.store import DEFAULT_TABLE_NAMES, read_store

R1, R2, R3, R4 = ("a" * 32, "b" * 32, "c" * 32, "d" * 32)


def write_store(spark, root: str, prefix: str = "", **tables) -> None:
    """Write the given logical tables (lists of tuples) as Parquet under ``root``."""
    for logical, data in tables.items():
        name = prefix + DEFAULT_TABLE_NAMES[logical]
        spark.createDataFrame(data, TABLE_SCHEMAS[logical]).coalesce(1) \
            .write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def tiny_source(spark, root: str) -> None:
    """Two experiments with four runs: one bad param, one bad metric, one with files."""
    write_store(
        spark, root,
        experiments=[("1", "alpha", "file:/src/1", "active"),
                     ("2", "beta", "file:/src/2", "deleted")],
        runs=[(R1, "1", "FINISHED", 10, 20, "active", f"file:/src/1/{R1}/artifacts"),
              (R2, "1", "FAILED", 11, None, "active", f"file:/src/1/{R2}/artifacts"),
              (R3, "2", "RUNNING", 12, None, "deleted", f"file:/src/2/{R3}/artifacts"),
              (R4, "2", None, 13, 14, "active", f"file:/src/2/{R4}/artifacts")],
        tags=[(R1, "sys.parentRunId", R3), (R1, "sys.parentrunid", R3), (R1, "team", None),
              (R2, "sys.user", "someone"), (R3, "team", "x")],
        params=[(R1, "lr", "1e-3"), (R2, "lr", None), (R3, "lr", "0.0010")],
        metrics=[(R1, "loss", 0.5, 1, 100), (R1, "loss", 0.4, 2, 90),
                 (R1, "acc", float("nan"), 1, 100), (R1, "acc", 0.9, 1, 100),
                 (R3, "loss", None, 5, 1), (R3, "loss", 1.0, 4, 2)],
        artifacts=[(R1, "model/w.bin", b"\xff\x00\xfe"), (R1, "empty.txt", b""),
                   (R3, "notes.txt", b"hi")],
    )


def tiny_target(spark, root: str, prefix: str = "target_") -> None:
    write_store(
        spark, root, prefix,
        experiments=[("0", "alpha", "file:/tgt/0", "active"),
                     ("2", "gamma", "file:/tgt/2", "active")],
        runs=[("e" * 32, "0", "FINISHED", 1, 2, "active", "file:/tgt/0/" + "e" * 32)],
    )


def open_tiny(spark, root: str):
    return (read_store(spark, root),
            read_store(spark, root, "target_", missing_as_empty=True))
