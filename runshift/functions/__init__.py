"""Column expressions shared by the operators (ids, paths, names, metric ordering)."""
