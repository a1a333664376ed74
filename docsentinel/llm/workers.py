"""Memory of Python workers, which live on from task to task."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def return_memory() -> None:
    """Give back to the system what this worker has freed, in earlier tasks too.

    The allocators keep freed memory for later use, so a worker that has run
    several kinds of tasks would hold the most that any of them needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)
