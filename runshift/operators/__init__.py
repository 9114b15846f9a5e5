"""DataFrame operators of a migration: each takes and returns DataFrames and writes nothing."""
