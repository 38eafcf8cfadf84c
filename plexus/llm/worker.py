"""What Python workers keep from task to task."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

Tool = TypeVar("Tool")


@lru_cache(maxsize=1)
def worker_tool(make: Callable[..., Tool], *args: str) -> Tool:
    """``make(*args)``, shared by the tasks of a worker.

    Tools remember words and may grow large. Workers outlive a stage, so the
    tool of a later one takes the place of the former instead of joining it.
    """
    return make(*args)
