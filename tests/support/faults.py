"""Fault injection helpers that simulate job crashes and task failures."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from spreadwatch.sources import files
from spreadwatch.sources.tables import Table


@contextmanager
def stop_at_write(table_name: str, *, after: bool = False) -> Iterator[None]:
    """Inject a failure before (or ``after``) a write to the table and assert the block raises."""
    original_write = Table._write

    def write_or_fail(table: Table, *args):
        if table.spec.name != table_name:
            return original_write(table, *args)
        if after:
            original_write(table, *args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Table, "_write", write_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def fail_each_write_task_once(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the first attempt of every write task after it has emitted all of its rows."""
    original_in_even_files = files.in_even_files

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    def inject_task_failure(df, *partition_columns):
        return original_in_even_files(df, *partition_columns).mapInArrow(
            fail_first_attempt, df.schema
        )

    monkeypatch.setattr(files, "in_even_files", inject_task_failure)
