"""Column-level helpers shared by the jobs."""
