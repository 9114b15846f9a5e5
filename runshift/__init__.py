"""runshift: move and audit machine-learning experiment records with Spark.

A tracking store is six tables (experiments, runs, tags, params, metrics, artifacts).
The operators in :mod:`runshift.operators` are plain DataFrame-to-DataFrame functions;
:mod:`runshift.plans` chains them into whole migrations and their checks, and
:mod:`runshift.streaming` keeps the same results while source tables grow.
"""

from runshift.options import MigrationOptions, NOTEBOOK_DROP_TAGS, SCRIPT_DROP_TAGS
from runshift.sources.store import Store, read_store

__all__ = ["MigrationOptions", "NOTEBOOK_DROP_TAGS", "SCRIPT_DROP_TAGS", "Store", "read_store"]
