"""Training, persistence and inference for the five model families."""
