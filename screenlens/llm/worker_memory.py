"""Memory helpers for reused Python workers, so memory retained by one job does not raise the next job's peak usage."""

import ctypes
import sys
from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

_State = TypeVar("_State")


@lru_cache(maxsize=1)
def kept_between_tasks(build: Callable[..., _State], *arguments: Hashable) -> _State:
    """Return ``build(*arguments)``, cached until any operator calls with a different builder or arguments."""
    return build(*arguments)


def release_freed_memory() -> None:
    """Release unused memory from the Arrow and libc allocators to the OS. Neither can reuse the other's free memory."""
    pa.default_memory_pool().release_unused()
    _load_malloc_trim()(0)


@lru_cache(maxsize=1)
def _load_malloc_trim() -> Callable[[int], object]:
    """Return ``malloc_trim``, or a no-op if unavailable. Releasing Arrow's system pool leaves freed numpy arrays resident."""
    libc = ctypes.CDLL(None) if sys.platform == "linux" else None
    return getattr(libc, "malloc_trim", lambda padding: None)
