"""What a Python worker keeps in memory from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any


def kept_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once for all tasks in a row that ask for ``key``.

    Code reaches the workers by value, so globals of a module last for one task
    only; the worker's module table lasts as long as the worker. It keeps one thing at a
    time: a worker serves many jobs, and would otherwise hold the tables of all of them.
    """
    memory = sys.modules.setdefault("tenderflow_memory", ModuleType("tenderflow_memory"))
    if getattr(memory, "key", None) != key:
        memory.key = memory.value = None  # given back before the next is made
        memory.value = make()
        memory.key = key
    return memory.value
