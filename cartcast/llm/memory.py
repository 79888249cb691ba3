"""Limit Python worker memory. Workers outlive their tasks and count towards executor memory."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
