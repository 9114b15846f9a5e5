"""Structured Streaming versions of the migration's work, for stores whose tables grow:
the latest metric values, per-experiment outcome counts, and incremental run migration."""
