"""Release unused Python worker memory between tasks.

Spark reuses Python workers, and their allocators retain memory that a task has freed. In a job with
many stages, every worker, busy or idle, would otherwise stay at the peak usage of its largest task.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch generator to release freed memory to the OS once it is exhausted."""

    @wraps(task)
    def wrapper(batches: Iterator, *args, **kwargs) -> Iterator:
        yield from task(batches, *args, **kwargs)
        pa.default_memory_pool().release_unused()
        # malloc_trim is only available in glibc.
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return wrapper
