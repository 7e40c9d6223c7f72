"""Readers and writers for input tables, stores and results."""
