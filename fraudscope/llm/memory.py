"""Memory of Python workers, which live on between tasks and stages."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system.

    The C library keeps what large arrays took, so an idle worker would go on holding the
    most that any of its tasks ever needed. Only glibc offers this; elsewhere it does nothing.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
