"""Fault injection that fails a job just before it publishes a table."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from counthouse.sources.stored_table import StoredTable


@contextmanager
def stopped_before_publishing(table: StoredTable) -> Iterator[None]:
    """Inject a failure between writing and publishing `table`, and assert that the job hits it."""
    original_publish = StoredTable.publish

    def publish_or_fail(self, *staged_writes, **options):
        if self.path == table.path:
            raise RuntimeError("stopped on purpose")
        original_publish(self, *staged_writes, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "publish", publish_or_fail)
        yield
