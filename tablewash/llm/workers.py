"""What a Python worker remembers between its tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Thing = TypeVar("Thing")
_HELD: dict = {}


def held(key: tuple, make: Callable[[], Thing]) -> Thing:
    """The thing made for ``key``, kept until a task asks for another.

    Spark uses its workers for one stage after the other. Each stage's memory of words is dropped
    when the next stage starts its own, so they never add up."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]
