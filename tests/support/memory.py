"""Measure a function's memory allocation."""

import tracemalloc
from collections.abc import Callable


def measure_peak_memory[R](func: Callable[..., R], *args) -> tuple[R, int]:
    """Return the function's result and its peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
