"""Structured Streaming jobs that update stores, labels and metrics as files arrive."""
