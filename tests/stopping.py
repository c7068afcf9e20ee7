"""Fault injection that simulates a job failure at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from mirepoix.sources import files


@contextmanager
def stopped_at_commit(after: bool = False) -> Iterator[None]:
    """Fail the block just before or just ``after`` its first store commit, once all its tables are written."""
    original_publish = files.publish_small_file

    def failing_publish(*args) -> None:
        if after:
            original_publish(*args)
        raise ConnectionError("stopped on purpose")

    expect_failure = pytest.raises(
        (ConnectionError, StreamingQueryException), match="stopped on purpose"
    )
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(files, "publish_small_file", failing_publish)
        yield
