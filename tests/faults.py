"""Fault injection for simulating a node failure partway through a run."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopping_after(owner: object, step: str, calls: int = 1) -> Iterator[None]:
    """Patch ``step`` to raise after ``calls`` completed calls, and assert that the block fails."""
    original, results = getattr(owner, step), []

    def inject_failure(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) == calls:
            raise RuntimeError("stopped on purpose")
        return results[-1]

    with patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
