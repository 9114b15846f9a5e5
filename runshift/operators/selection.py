"""Choosing what to migrate: experiment views, selectors and the runs they bring.

The full view holds every experiment whatever its lifecycle stage; the default view holds
only active ones. A migration selects from the full view: all experiments, or a list of ids,
or one by id, or one by exact name. ``all`` wins over ids, an id over a name, and an empty
string counts as not given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ExperimentNotFound(ValueError):
    """The selector names no experiment of the source store."""


def scan_experiments(experiments: DataFrame, include_deleted: bool = False) -> DataFrame:
    """The default view (active only) or, with ``include_deleted``, the full view."""
    if include_deleted:
        return experiments
    return experiments.where(F.col("lifecycle_stage") == "active")


def select_all(experiments: DataFrame) -> DataFrame:
    """Every experiment in the full view. An empty store gives no rows and is not an error."""
    return scan_experiments(experiments, include_deleted=True)


def select_by_id(experiments: DataFrame, experiment_id: str) -> DataFrame:
    """The one experiment with exactly this id (compared as text), deleted or not."""
    chosen = experiments.where(F.col("experiment_id") == F.lit(experiment_id))
    if chosen.isEmpty():
        raise ExperimentNotFound(f"experiment with id {experiment_id!r} not found")
    return chosen


def select_by_name(experiments: DataFrame, experiment_name: str) -> DataFrame:
    """The one experiment with exactly this name (case, spaces and Unicode form count)."""
    chosen = experiments.where(F.col("name") == F.lit(experiment_name))
    if chosen.isEmpty():
        raise ExperimentNotFound(f"experiment with name {experiment_name!r} not found")
    return chosen


def select_by_ids(experiments: DataFrame, experiment_ids: Sequence[str]) -> DataFrame:
    """The experiments with these ids (compared as text), deleted or not. Order and repeats
    don't matter; an empty list or an id that no experiment has is an error."""
    if not experiment_ids:
        raise ValueError("experiment_ids is empty")
    wanted = experiments.sparkSession.createDataFrame(
        [(i,) for i in sorted(set(experiment_ids))], "experiment_id string")
    unknown = wanted.join(experiments, "experiment_id", "left_anti").limit(5).collect()
    if unknown:
        raise ExperimentNotFound(
            f"no experiment with id {', '.join(repr(r.experiment_id) for r in unknown)}")
    return experiments.join(wanted, "experiment_id", "left_semi").select(experiments.columns)


def select_experiments(experiments: DataFrame, *, all_experiments: bool = False,
                       experiment_ids: Sequence[str] | None = None,
                       experiment_id: str | None = None,
                       experiment_name: str | None = None) -> DataFrame:
    """Apply the selector precedence: all, then a list of ids, then one id, then a name; no
    selector is an error."""
    if all_experiments:
        return select_all(experiments)
    if experiment_ids is not None:
        return select_by_ids(experiments, experiment_ids)
    if experiment_id:
        return select_by_id(experiments, experiment_id)
    if experiment_name:
        return select_by_name(experiments, experiment_name)
    raise ValueError("give all_experiments, experiment_id or experiment_name")


def scan_runs(runs: DataFrame, selected: DataFrame) -> DataFrame:
    """Every run of the selected experiments, deleted runs included, with no cap.

    A semi join keeps the run rows as they are and can never multiply them; the selected
    experiments are the small side and Spark broadcasts them when their size allows.
    """
    return runs.join(selected.select("experiment_id"), "experiment_id", "left_semi") \
        .select(*runs.columns)


def experiment_catalog(experiments: DataFrame) -> DataFrame:
    """Name, id, location and stage of the experiments in the default view."""
    return scan_experiments(experiments).select(
        "name", "experiment_id", "artifact_location", "lifecycle_stage")
