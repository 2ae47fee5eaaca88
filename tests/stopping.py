"""Fault injection: fail a job after a table's files are written but before they are committed."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from staylake.sources import table


class Stopped(Exception):
    """Raised to simulate a crash."""


def fail_before_commit(dir_name):
    """Fail writes just before commit for tables whose directory is named ``dir_name``."""
    return stopping_where(lambda path: path.endswith(f"/{dir_name}"))


@contextmanager
def stopping_where(is_doomed):
    """Fail writes just before commit when ``is_doomed`` returns true for the table path."""
    original_create_marker = table.create_marker

    def create_marker_or_fail(spark, marker_path):
        if is_doomed(marker_path.partition("/_finished/")[0]):
            raise Stopped(marker_path)
        original_create_marker(spark, marker_path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "create_marker", create_marker_or_fail)
        yield
