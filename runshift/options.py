"""Job options and the two behaviour presets.

A migration is identified by ``migration_id``: every new experiment and run id is derived
from it, so the same id always reproduces the same rows (a retry) and a new id copies
everything again.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

#: System tags removed by the notebook preset: the parent-run link, the link to the
#: source platform's run page and the user who logged the run.
NOTEBOOK_DROP_TAGS: tuple[str, ...] = ("sys.parentRunId", "sys.platform.runURL", "sys.user")
#: System tags removed by the command-line preset: only the parent-run link.
SCRIPT_DROP_TAGS: tuple[str, ...] = ("sys.parentRunId",)

ARTIFACT_ERROR_MODES = ("skip", "fail")


@dataclass(frozen=True)
class MigrationOptions:
    """Everything a migration needs besides its stores and its experiment selector.

    ``migrated_at`` (epoch milliseconds) stamps every time the copy does not carry over,
    ``artifact_root`` is where experiments created on the target keep their artifacts.
    ``on_artifact_error`` decides what an unreadable artifact does to its run: ``'skip'``
    copies none of the run's files but lets the run succeed, ``'fail'`` fails the run.
    With ``only_runs`` no artifact is read or written.
    """

    migration_id: str
    migrated_at: int
    artifact_root: str
    only_runs: bool = False
    drop_tags: tuple[str, ...] = field(default=NOTEBOOK_DROP_TAGS)
    keep_start_time: bool = True
    on_artifact_error: str = "skip"

    def __post_init__(self) -> None:
        if not isinstance(self.migration_id, str) or not self.migration_id:
            raise ValueError("migration_id must be a non-empty string")
        if not isinstance(self.migrated_at, int):
            raise ValueError("migrated_at must be epoch milliseconds as an int")
        if self.on_artifact_error not in ARTIFACT_ERROR_MODES:
            raise ValueError(f"on_artifact_error must be one of {ARTIFACT_ERROR_MODES}")
        object.__setattr__(self, "drop_tags", tuple(self.drop_tags))
        object.__setattr__(self, "artifact_root", self.artifact_root.rstrip("/"))

    @classmethod
    def notebook(cls, migration_id: str, migrated_at: int, artifact_root: str,
                 **overrides) -> MigrationOptions:
        """Preset that keeps start times, drops three system tags and skips bad artifacts."""
        return cls(migration_id, migrated_at, artifact_root, drop_tags=NOTEBOOK_DROP_TAGS,
                   keep_start_time=True, on_artifact_error="skip", **overrides)

    @classmethod
    def script(cls, migration_id: str, migrated_at: int, artifact_root: str,
               **overrides) -> MigrationOptions:
        """Preset that restarts the clock, drops only the parent link and fails bad artifacts."""
        return cls(migration_id, migrated_at, artifact_root, drop_tags=SCRIPT_DROP_TAGS,
                   keep_start_time=False, on_artifact_error="fail", **overrides)

    @property
    def artifacts_fail_runs(self) -> bool:
        return self.on_artifact_error == "fail" and not self.only_runs

    def with_changes(self, **changes) -> MigrationOptions:
        return replace(self, **changes)
