"""Memory management for Python workers, which Spark reuses across tasks and jobs."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

# Holds at most one model per worker, keyed by its builder function and arguments.
_worker_cache: dict[tuple, object] = {}
_was_used = False


def kept_between_tasks[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Cache ``build``'s result until another model is needed or a task ends without using it."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        global _was_used
        _was_used = True
        cache_key = (build, args, *kwargs.items())
        if cache_key not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[cache_key] = build(*args, **kwargs)
        return _worker_cache[cache_key]

    return wrapper


def configure_memory_pool() -> None:
    """Use the system allocator for Arrow, so Arrow and NumPy can reuse each other's freed memory."""
    pa.set_memory_pool(pa.system_memory_pool())


def release_unused_memory() -> None:
    """Free unused memory so it does not count against the executor limit while the worker idles."""
    global _was_used
    if not _was_used:
        _worker_cache.clear()
    _was_used = False
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
