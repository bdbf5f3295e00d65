"""Fault injection helpers that crash a job immediately before or after a write is committed."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from tallyhouse.sources import stored
from tallyhouse.sources.files import write_note


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def _crash_at_commit(label: str, table: str, committed: bool) -> AbstractContextManager:
    def write_or_crash(spark, path: str, text: str) -> None:
        should_crash = f"{table}/_versions/" in path and path.endswith(f"-{label}")
        if committed or not should_crash:
            write_note(spark, path, text)
        if should_crash:
            raise SimulatedCrash(path)

    return patch.object(stored, "write_note", write_or_crash)


def crash_before_commit(label: str = "", table: str = "") -> AbstractContextManager:
    """Raise ``SimulatedCrash`` after the rows for ``label`` are written to ``table``, but before the commit marker."""
    return _crash_at_commit(label, table, committed=False)


def crash_after_commit(label: str = "", table: str = "") -> AbstractContextManager:
    """Raise ``SimulatedCrash`` after the write is committed, but before it returns to the caller."""
    return _crash_at_commit(label, table, committed=True)
