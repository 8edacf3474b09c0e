"""Memory of the Python workers, which stay alive from task to task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_unused() -> None:
    """Hand freed memory back to the system; allocators keep much of what large arrays took."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(task: Task) -> Task:
    """``task`` for mapInArrow, after which its worker holds no memory that it doesn't use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_unused()

    return run
