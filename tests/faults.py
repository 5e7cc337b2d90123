"""Fault injection around table commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tallyhouse.sources.files import Folder


class Stopped(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stop_before_storing(table: str) -> Iterator[None]:
    """Fail a job after it writes the table's new files but before it commits them."""
    with _inject_commit_failure(table, after_storing=False):
        yield


@contextmanager
def stop_after_storing(table: str) -> Iterator[None]:
    """Fail a job immediately after it commits the table's new version."""
    with _inject_commit_failure(table, after_storing=True):
        yield


def _inject_commit_failure(table: str, after_storing: bool):
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        is_target_table = folder.path.endswith(f"/{table}")
        if after_storing or not is_target_table:
            original_create_text(folder, name, text)
        if is_target_table:
            raise Stopped(table)

    return patch.object(Folder, "create_text", failing_create_text)
