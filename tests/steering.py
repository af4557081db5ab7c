"""Test helpers for injecting a write failure that simulates node loss, and for waiting on streaming queries."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.files import Location
from tillbook.sources.table import TableSpec


@contextmanager
def stopped_before_publishing(spec: TableSpec) -> Iterator[None]:
    """Inject a failure after a load of this table is written but before it is committed, and expect the block to raise."""
    original_rename = Location.rename

    def fail_for_table(source: Location, target: Location) -> None:
        if f"/{spec.name}/era=" in target.path:
            raise OSError("stopped on purpose")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Location, "rename", fail_for_table)
        yield


def wait_until(
    query: StreamingQuery, condition: Callable[[], bool], timeout_seconds: int = 120
) -> None:
    """Block until ``condition`` is true and the streaming query has finished its current micro-batch."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        query.processAllAvailable()
    query.processAllAvailable()
