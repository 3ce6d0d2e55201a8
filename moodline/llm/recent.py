"""A memory of bounded size for results that are needed again and again."""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, TypeVar

Value = TypeVar("Value")


class Recent(Generic[Value]):
    """Remembers results by key and forgets those not asked for lately.

    Once ``most`` results are held, they become the old generation and a new
    one begins; what is asked for moves over, the rest is dropped with the
    next change. ``make`` works out the results of keys that are not known.
    """

    def __init__(self, make: Callable[[list[str]], list[Value]], most: int):
        self.make, self.most = make, most
        self.new: dict[str, Value] = {}
        self.old: dict[str, Value] = {}

    def __call__(self, keys: set[str]) -> dict[str, Value]:
        """A dictionary that holds the result of every given key."""
        missing = keys.difference(self.new)
        if missing:
            if len(self.new) + len(missing) > self.most and self.new:
                self.old, self.new, missing = self.new, {}, keys
            unknown = list(missing.difference(self.old))
            if len(unknown) < len(missing):
                self.new.update((key, self.old[key]) for key in missing.difference(unknown))
            if unknown:
                self.new.update(zip(unknown, self.make(unknown)))
        return self.new
