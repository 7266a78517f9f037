"""Fault injection helpers for tests."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from learnflow.storage.files import Files

COMMIT_PATH_PATTERN = r"/_commits/\d+\.json"


class InjectedFailure(Exception):
    """Raised to simulate a failure in a test."""


@contextmanager
def failing_at(target: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before, or ``after``, a file is moved to a matching path."""
    original_move = Files.move

    def faulty_move(fs: Files, source: str, destination: str) -> None:
        matches_target = re.search(target, destination)
        if after or not matches_target:
            original_move(fs, source, destination)
        if matches_target:
            raise InjectedFailure(destination)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InjectedFailure):
        monkeypatch.setattr(Files, "move", faulty_move)
        yield
