"""Cross-validated grid searches that evaluate all candidates in shared passes over the data."""
