"""Changing a store in place: rows go, rows come, all of it at once.

Parquet files can't be edited, so the files that hold rows to remove are written anew without
them, next to the added rows. All other files stay as they are: taking out one migration, whose
rows lie in files of their own, rewrites next to nothing. One record in the store's table
``table_places`` then says which files make up each changed table. Before that record the store is
as it was, and after it the whole change is in, so a stopped job is simply run again.

No file is deleted. Programs that read the tables without this library must take the places that
:func:`runshift.sources.store.table_places` gives. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runshift.operators.transform import files_by_run
from runshift.schemas import TABLE_PLACES, TABLE_SCHEMAS
from runshift.sources.store import (
    PLACES_TABLE, Store, UnsupportedStoreError, append_rows, read_rows, table_places,
)

#: Tables that hold the records of a run.
CHILDREN = ("tags", "params", "metrics", "artifacts")


def change_tables(store: Store, removed: dict[str, DataFrame],
                  added: dict[str, DataFrame] | None = None) -> Store:
    """Remove and add rows of several tables in one step; return the store as it is then.

    A row goes if it equals a row of ``removed`` in all columns that the latter has. ``added`` may
    also name tables beside the store's own ones. A change that has nothing to do writes no record.
    """
    if store.address.kind != "parquet":
        raise UnsupportedStoreError("only stores of Parquet tables can be changed in place")
    spark, root, prefix = store.spark, store.address.location, store.address.table_prefix
    now, added, changed = table_places(store), added or {}, []
    for name in dict.fromkeys([*removed, *added]):
        physical = store.table_names.get(name, prefix + name)
        places, rows = now.get(physical, [f"{physical}.parquet"]), added.get(name)
        if rows is not None and name in TABLE_SCHEMAS:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name]])
        touched = _files_with(store, name, removed[name], places) if name in removed else set()
        if touched:
            places_left = _without(places, touched, store.reread_table(name))
            kept = _keep(spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                *[f"{root}/{f}" for f in sorted(touched)]), name, removed[name])
            rows = kept if rows is None else kept.unionByName(rows)
        elif rows is None:
            continue
        else:
            places_left = places if _table(store, name, rows.schema).inputFiles() else []
        new = f"{physical}-{uuid.uuid4().hex}.parquet"
        rows.write.parquet(f"{root}/{new}")
        if touched or not spark.read.parquet(f"{root}/{new}").isEmpty():
            changed.append((physical, [*places_left, new]))
    if changed:
        last = read_rows(store, PLACES_TABLE, TABLE_PLACES).agg(F.max("change")).first()[0] or 0
        append_rows(store, PLACES_TABLE, spark.createDataFrame(
            [(last + 1, *c) for c in changed], TABLE_PLACES).coalesce(1))
    return store.reread()


def _table(store: Store, name: str, schema: T.StructType) -> DataFrame:
    return store.reread_table(name) if name in TABLE_SCHEMAS else read_rows(store, name, schema)


def _place(uri: str, places: set[str]) -> str:
    """A file's path below the store's root; its table may be a folder or the file itself."""
    parts = unquote(uri).split("/")
    return parts[-1] if parts[-1] in places else "/".join(parts[-2:])


def _files_with(store: Store, name: str, rows: DataFrame, places: list[str]) -> set[str]:
    """The files of a table that hold any of these rows."""
    found = (store.reread_table(name).select(*rows.columns, F.input_file_name().alias("_file"))
             .join(rows, rows.columns, "left_semi").select("_file").distinct().collect())
    return {_place(r[0], set(places)) for r in found}


def _without(places: list[str], touched: set[str], table: DataFrame) -> list[str]:
    """The places of a table without some of its files. A folder stays one place if none of its
    files goes."""
    def home(file: str) -> str:
        return file if file in known else file.split("/")[0]

    known = set(places)
    broken = {home(f) for f in touched}
    files = [_place(f, known) for f in table.inputFiles()]
    return [p for p in places if p not in broken] + [
        f for f in files if home(f) in broken and f not in touched]


def _keep(rows: DataFrame, name: str, removed: DataFrame) -> DataFrame:
    if name == "artifacts" and removed.columns == ["run_id"]:
        return files_by_run(rows, removed, "left_anti")
    return rows.join(removed, removed.columns, "left_anti").select(rows.columns)
