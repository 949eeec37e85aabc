"""Fault injection for simulating job crashes at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from kickabout.sources.files import Location


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(number: int = 1, *, published: bool = False) -> Iterator[None]:
    """Crash once the given commit's data is written, just before or just after publishing it."""
    original_create = Location.create_text
    call_counter = count(1)

    def create_with_fault(location: Location, text: str) -> None:
        should_fail = next(call_counter) == number
        if published or not should_fail:
            original_create(location, text)
        if should_fail:
            raise Stopped

    with patch.object(Location, "create_text", create_with_fault):
        yield
