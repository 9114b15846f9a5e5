"""Tracking stores held as tables.

A store address is either a folder of Parquet tables (``file:`` URIs and bare paths, and the
file systems of a cluster where the caller names their schemes) or a database reached over JDBC
(``jdbc:`` URLs and ``postgresql``, ``mysql`` and ``sqlite`` addresses). ``http`` and
``https`` addresses name a tracking service, not tables, and are rejected with every other
scheme before anything is read.

Each store has six logical tables. Their physical names default to ``experiments``,
``runs``, ``run_tags``, ``run_params``, ``metric_log`` and ``artifact_files`` and may carry a
prefix, so that two stores can share one folder or one database schema. In a folder,
table ``t`` lives at ``<root>/<t>.parquet`` (a file or a directory of files). A table that was
changed in place (:mod:`runshift.plans.changes`) consists of the files and folders that the
store's table ``table_places`` lists.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from runshift.schemas import TABLE_PLACES, TABLE_SCHEMAS

LOGICAL_TABLES = tuple(TABLE_SCHEMAS)

#: Physical table name of each logical table in an unprefixed store.
DEFAULT_TABLE_NAMES: dict[str, str] = {
    "experiments": "experiments",
    "runs": "runs",
    "tags": "run_tags",
    "params": "run_params",
    "metrics": "metric_log",
    "artifacts": "artifact_files",
}

#: Schemes that address Parquet folders unless the caller names others.
FILE_SCHEMES = ("", "file")
#: Schemes of Spark's file systems on a cluster, for callers to pass as ``file_schemes``.
CLUSTER_SCHEMES = (*FILE_SCHEMES, "hdfs", "viewfs", "s3a", "gs", "abfs", "abfss")
#: A database table is read as one query for each first digit of its hexadecimal run ids.
RUN_ID_DIGITS = "0123456789abcdef"
#: Database schemes, with the JDBC sub-protocol each maps to.
DATABASE_SCHEMES = {"postgresql": "postgresql", "mysql": "mysql", "sqlite": "sqlite"}
#: The table beside a store's own ones that lists where changed tables lie.
PLACES_TABLE = "table_places"


class UnsupportedStoreError(ValueError):
    """The address names no table store this library can open."""


class StoreSchemaError(ValueError):
    """A table lacks a declared column or holds it under another type."""


@dataclass(frozen=True)
class StoreAddress:
    kind: str  # 'parquet' or 'jdbc'
    location: str  # folder URI or JDBC URL
    table_prefix: str = ""


def parse_store_uri(uri: str, table_prefix: str = "",
                    file_schemes: Sequence[str] = FILE_SCHEMES) -> StoreAddress:
    """Classify a store address; raise :class:`UnsupportedStoreError` for any other scheme."""
    if not isinstance(uri, str) or not uri.strip():
        raise UnsupportedStoreError("a store address must be a non-empty string")
    if uri.startswith("jdbc:"):
        return StoreAddress("jdbc", uri, table_prefix)
    scheme = urlparse(uri).scheme.lower()
    if scheme in file_schemes:
        return StoreAddress("parquet", uri.rstrip("/") or uri, table_prefix)
    if scheme in DATABASE_SCHEMES or scheme.split("+")[0] in DATABASE_SCHEMES:
        base = scheme.split("+")[0]
        rest = uri.split(":", 1)[1]
        if base == "sqlite":
            # sqlite:///abs/path.db -> jdbc:sqlite:/abs/path.db
            rest = re.sub(r"^//", "", rest)
        return StoreAddress("jdbc", f"jdbc:{DATABASE_SCHEMES[base]}:{rest}", table_prefix)
    raise UnsupportedStoreError(f"unsupported store address scheme: {scheme!r}")


def split_login(uri: str) -> tuple[str, dict[str, str]]:
    """A database address without its ``user:password@``, and that as properties."""
    found = re.fullmatch(r"((?:jdbc:)?[a-z+]+://)([^/@:]*)(?::([^/@]*))?@(.*)", uri or "", re.I)
    if not found:
        return uri, {}
    start, user, password, rest = found.groups()
    login = {"user": unquote(user), "password": unquote(password or "")}
    return start + rest, {k: v for k, v in login.items() if v}


def run_id_ranges(digits: str = RUN_ID_DIGITS) -> list[str]:
    """Conditions that part a table by run id. Ids outside the usual digits fall into the
    first or the last one, and every row into exactly one."""
    inner = [f"run_id >= '{a}' AND run_id < '{b}'" for a, b in zip(digits[1:-1], digits[2:])]
    return [f"run_id < '{digits[1]}' OR run_id IS NULL", *inner, f"run_id >= '{digits[-1]}'"]


@dataclass(frozen=True)
class Store:
    """The six tables of one store as DataFrames, under their declared schemas.

    A table is opened when it is first used. ``tables`` lists those that the store has: the
    others are empty, whatever lies in its folder under their names.
    """

    spark: SparkSession
    address: StoreAddress
    table_names: dict[str, str] = field(default_factory=dict)
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    tables: tuple[str, ...] = LOGICAL_TABLES
    missing_as_empty: bool = False
    opened: dict[str, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    experiments = property(lambda self: self.table("experiments"))
    runs = property(lambda self: self.table("runs"))
    tags = property(lambda self: self.table("tags"))
    params = property(lambda self: self.table("params"))
    metrics = property(lambda self: self.table("metrics"))
    artifacts = property(lambda self: self.table("artifacts"))

    def table(self, logical: str) -> DataFrame:
        if logical not in self.opened:
            self.opened[logical] = self._read(logical, self.missing_as_empty)
        return self.opened[logical]

    def _read(self, logical: str, missing_as_empty: bool) -> DataFrame:
        schema = TABLE_SCHEMAS[logical]
        if logical not in self.tables:
            return self.spark.createDataFrame([], schema)
        physical = self.table_names[logical]
        return _read_table(self.spark, self.address, schema, physical, missing_as_empty,
                           self.jdbc_properties, table_places(self).get(physical))

    def with_table(self, logical: str, rows: DataFrame) -> Store:
        """The same store with other rows for one table."""
        return replace(self, opened={**self.opened, logical: rows})

    def physical_name(self, logical: str) -> str:
        return self.table_names[logical]

    def reread_table(self, logical: str) -> DataFrame:
        """One table read again, seeing every append made since."""
        return self._read(logical, True)

    def reread(self) -> Store:
        """The same store read again, seeing every append made since."""
        return replace(self, missing_as_empty=True, opened={})


def _conform(df: DataFrame, declared: T.StructType, where: str) -> DataFrame:
    """Check declared names and types, then project the declared columns in order."""
    found = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name not in found:
            raise StoreSchemaError(f"{where}: missing column {f.name!r}")
        if found[f.name] != f.dataType:
            raise StoreSchemaError(
                f"{where}: column {f.name!r} is {found[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    return df.select(*[F.col(f.name) for f in declared.fields])


def _is_missing_path(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cls() if cls else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


_MISSING_TABLE = re.compile(r"(does not exist|not found|no such table|unknown table)", re.I)


def _read_table(spark: SparkSession, address: StoreAddress, schema: T.StructType, physical: str,
                missing_as_empty: bool, jdbc_properties: dict[str, str],
                places: Sequence[str] | None = None) -> DataFrame:
    where = f"{address.location} table {physical}"
    if address.kind == "parquet":
        paths = [f"{address.location}/{p}" for p in places or [f"{physical}.parquet"]]
        try:
            df = spark.read.parquet(*paths)
        except AnalysisException as err:
            if missing_as_empty and _is_missing_path(err):
                return spark.createDataFrame([], schema)
            raise
        return _conform(df, schema, where)
    try:
        parts = run_id_ranges() if "run_id" in schema.names else None
        df = spark.read.jdbc(address.location, physical, predicates=parts,
                             properties=dict(jdbc_properties))
    except Exception as err:  # each JDBC driver words a missing table differently
        if missing_as_empty and _MISSING_TABLE.search(str(err)):
            return spark.createDataFrame([], schema)
        raise
    return _conform(df, schema, where)


def read_store(spark: SparkSession, uri: str | StoreAddress, table_prefix: str = "", *,
               missing_as_empty: bool = False, jdbc_properties: dict[str, str] | None = None,
               table_names: dict[str, str] | None = None,
               file_schemes: Sequence[str] = FILE_SCHEMES,
               tables: Sequence[str] = LOGICAL_TABLES, on_first_use: bool = False) -> Store:
    """Open a store. With ``missing_as_empty`` absent tables read as empty (a fresh target).

    All its ``tables`` are opened and checked here, or each ``on_first_use``, which spares jobs
    that need few of them.

    Folders on a cluster's file system need its scheme in ``file_schemes``. A login inside a
    database address is passed on as connection properties.
    """
    if isinstance(uri, StoreAddress):
        address = uri
    else:
        uri, login = split_login(uri)
        jdbc_properties = {**login, **(jdbc_properties or {})}
        address = parse_store_uri(uri, table_prefix, file_schemes)
    names = dict(table_names) if table_names else {
        k: address.table_prefix + v for k, v in DEFAULT_TABLE_NAMES.items()}
    props = dict(jdbc_properties or {})
    store = Store(spark, address, names, props, tuple(tables), missing_as_empty)
    if not on_first_use:
        for logical in store.tables:
            store.table(logical)
    return store


def table_places(store: Store) -> dict[str, list[str]]:
    """Per table that was changed in place: the files and folders below the store's root that it
    consists of now. Appends go to the last one."""
    if store.address.kind != "parquet":
        return {}
    changes = _read_table(store.spark, store.address, TABLE_PLACES,
                          store.address.table_prefix + PLACES_TABLE, True, {})
    return {r.table_name: r.places for r in changes.groupBy("table_name").agg(
        F.max_by("places", "change").alias("places")).collect()}


def append_table(store: Store, logical: str, rows: DataFrame) -> None:
    """Append rows to one table of a store. Nothing existing is updated or deleted."""
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[logical].fields])
    _append(store, store.table_names[logical], rows)


def _append(store: Store, physical: str, rows: DataFrame) -> None:
    if store.address.kind == "parquet":
        place = table_places(store).get(physical, [f"{physical}.parquet"])[-1]
        rows.write.mode("append").parquet(f"{store.address.location}/{place}")
    else:
        rows.write.jdbc(store.address.location, physical, mode="append",
                        properties=dict(store.jdbc_properties))


def read_rows(store: Store, name: str, schema: T.StructType) -> DataFrame:
    """A table that lies beside a store's own ones, empty if nothing was ever appended."""
    physical = store.address.table_prefix + name
    return _read_table(store.spark, store.address, schema, physical, True, store.jdbc_properties,
                       table_places(store).get(physical))


def append_rows(store: Store, name: str, rows: DataFrame) -> None:
    """Append to a table beside a store's own ones."""
    _append(store, store.address.table_prefix + name, rows)


def store_row_counts(source: Store, target: Store) -> DataFrame:
    """One row per store and logical table with its row count, computed in a single job."""
    parts = []
    for label, store in (("source", source), ("target", target)):
        for logical in LOGICAL_TABLES:
            parts.append(store.table(logical).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(label).alias("store"), F.lit(logical).alias("table_name"),
                                 F.col("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
