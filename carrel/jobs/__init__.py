"""Batch jobs that persist their results. Each is safe to rerun, including after a partial failure."""
