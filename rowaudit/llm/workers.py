"""What a Python worker keeps between batches and tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object made for ``key``. Making another one first lets go of it, so that a worker holds one at a time."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Lets go of what earlier steps kept, before one that needs much memory itself."""
    _kept.clear()
    give_back()


def give_back() -> None:
    """Returns freed memory to the system. A worker would keep what its largest batch took, also while others need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
