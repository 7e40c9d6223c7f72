"""Batch jobs that read inputs, compose operators and write to the given output folders."""
