"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from readtrail.sources import files

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_before_marking(marker: str) -> Iterator[None]:
    """Inject and expect a failure before writing a marker file whose path contains ``marker``."""
    original_mark = files.mark

    def failing_mark(spark, path):
        if marker in path:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        original_mark(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(files, "mark", failing_mark)
        yield


@contextmanager
def stopped_after(owner: object, method: str) -> Iterator[None]:
    """Inject and expect a failure right after the first call to ``method`` completes."""
    original_method = getattr(owner, method)

    def failing_method(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, failing_method)
        yield
