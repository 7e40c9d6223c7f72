"""Session setup, shared storage and helpers for running NumPy inside Spark tasks."""
