"""I/O for source tables, databases, CSV, caches, job outputs and scratch space."""
