"""Whole jobs built from the operators: migrations (dry run, staged and resumable writes),
checks of a finished migration, and packaged jobs over a store folder."""
