"""Fault injection that simulates a cluster failure partway through a job."""

from contextlib import contextmanager
from unittest import mock

import pytest

from shoalbook.sources.store import Store


@contextmanager
def stopped_after_writing(table: str):
    """Inject a failure after the first write to ``table`` and assert that the block raises it."""
    original_write = Store._write

    def write_then_fail(store, name, *args):
        result = original_write(store, name, *args)
        if name == table:
            raise RuntimeError("stopped on purpose")
        return result

    with mock.patch.object(Store, "_write", write_then_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
