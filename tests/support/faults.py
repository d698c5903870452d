"""Fault injection for failing a job at a chosen step."""

from contextlib import contextmanager
from unittest import mock

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(owner, method: str, after: bool = False):
    """Inject a failure into `method` and expect the block to raise. If `after` is set, the method runs first."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
