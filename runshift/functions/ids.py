"""Reproducible target ids.

The target store would assign fresh ids; a distributed job cannot ask it row by row, and
a retried task must compute the same id again. Ids are therefore the lower-case hex MD5 of
``<migration_id>:experiment:<source id>`` or ``<migration_id>:run:<source id>``.
``concat`` (not ``concat_ws``) keeps a NULL source id NULL instead of hashing a shorter text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def experiment_id_for(migration_id: str, source_experiment_id: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{migration_id}:experiment:"), source_experiment_id))


def run_id_for(migration_id: str, source_run_id: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{migration_id}:run:"), source_run_id))
