"""Stage-scoped caching for Python workers. Workers are reused across jobs, so large objects must not outlive a stage."""

import ctypes
import sys
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa

_stage_caches: list = []


def stage_cache(build: Callable) -> Callable:
    """Cache the most recent result of ``build`` across tasks until the worker enters a different stage."""
    _stage_caches.append(lru_cache(maxsize=1)(build))
    return _stage_caches[-1]


@lru_cache(maxsize=1)
def enter_stage(stage: int) -> None:
    """Clear the previous stage's caches and release memory. Runs only when the worker's stage changes."""
    for cache in _stage_caches:
        cache.cache_clear()
    release_free_memory()


def release_free_memory() -> None:
    """Return unused memory to the OS, since Arrow and NumPy use separate allocators and cannot reuse each other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
