"""Which migrations have written to a target, and which of them came to their end.

The record lies beside the target's tables, one row when an attempt begins and one when it has
appended everything. It answers two questions at the start of a job:

- Was this job stopped half-way? Then its staged plan is taken up again. After a complete
  attempt the job plans anew, so it sees what the source has gained since.
- Can any row of this migration id be on the target already? If the record has no attempt
  under the id, none can, and appends need not look for clashes.

One writer at a time is assumed for each target.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import functions as F

from runshift.schemas import MIGRATIONS
from runshift.sources.store import Store, append_rows, read_rows

RECORD = "migrations"


@dataclass(frozen=True)
class Attempt:
    """One attempt at a job. ``first``: nothing was ever written under its migration id."""

    migration_id: str
    job: str
    number: int
    folder: str
    first: bool


def begin_attempt(target: Store, migration_id: str, job: str, staging: str) -> Attempt:
    """The attempt to go on with, or a new one, recorded before anything is appended.

    ``job`` describes what is migrated and how. Each attempt stages its plan in a folder of
    its own below ``staging``.
    """
    digest = hashlib.md5(job.encode()).hexdigest()
    rows = read_rows(target, RECORD, MIGRATIONS).where(F.col("migration_id") == migration_id)
    attempts = {r.attempt: r.ended for r in rows.where(F.col("job") == digest).groupBy(
        "attempt").agg(F.bool_or("finished").alias("ended")).collect()}
    number = max(attempts, default=0)
    first = not attempts and rows.isEmpty()
    if attempts.get(number, True):
        number += 1
        _record(target, migration_id, digest, number, False)
    return Attempt(migration_id, digest, number, f"{staging}/attempt-{number}", first)


def finish_attempt(target: Store, attempt: Attempt) -> None:
    """Record that every append of the attempt is done."""
    _record(target, attempt.migration_id, attempt.job, attempt.number, True)


def _record(target: Store, *row) -> None:
    append_rows(target, RECORD, target.spark.createDataFrame([row], MIGRATIONS).coalesce(1))
