"""Fault injection that simulates a cluster failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tagflow.sources.paths import StoragePath


class InjectedFailure(Exception):
    """The job was stopped on purpose."""


@contextmanager
def stop_at_move(number: int) -> Iterator[None]:
    """Let `number` renames succeed and fail all later ones. Every visible change to a folder is a rename."""
    move_counter = count()
    original_move_to = StoragePath.move_to

    def move_or_fail(source: StoragePath, target: StoragePath) -> None:
        if next(move_counter) >= number:
            raise InjectedFailure("stopped on purpose")
        original_move_to(source, target)

    with patch.object(StoragePath, "move_to", move_or_fail):
        yield
