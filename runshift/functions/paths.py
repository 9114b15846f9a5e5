"""Artifact path expressions.

Paths are relative to a run's artifact root with ``/`` between segments. A path is unsafe
when it is absolute or has a ``..`` segment: writing it would leave the run's folder, so
such a file counts as unreadable and is never written.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARENT_SEGMENT = r"(^|/)\.\.(/|$)"


def unsafe_reason(path: Column) -> Column:
    """'absolute', 'parent' or NULL for a safe path."""
    return (F.when(path.startswith("/"), F.lit("absolute"))
             .when(path.rlike(_PARENT_SEGMENT), F.lit("parent")))


def is_unsafe(path: Column) -> Column:
    return path.startswith("/") | path.rlike(_PARENT_SEGMENT)


def is_unreadable(path: Column, content: Column) -> Column:
    """A file cannot be copied when its bytes are missing or its path is unsafe."""
    return content.isNull() | is_unsafe(path)


def parent_dir(path: Column) -> Column:
    """Everything before the last '/', or '' for a top-level entry."""
    return F.regexp_extract(path, r"^(.*)/", 1)


def join_path(root: Column, path: Column) -> Column:
    return F.concat(root, F.lit("/"), path)
