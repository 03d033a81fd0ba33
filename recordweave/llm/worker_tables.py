"""Tables of words that a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


@lru_cache(maxsize=1)
def kept(make: Callable[..., T], *args) -> T:
    """``make(*args)``, kept until a worker asks for another table.

    Workers outlive the jobs they serve, so tables that every job left behind would add up.
    So would the buffers of the last job's batches, which are returned to the system as well.
    """
    pa.default_memory_pool().release_unused()
    return make(*args)
