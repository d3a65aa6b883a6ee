"""Fault injection that fails a job after it writes a table but before it writes the completion marker."""

import re
from contextlib import AbstractContextManager
from unittest import mock

from tillmark.sources import storage


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_marker_write(pattern: str) -> AbstractContextManager:
    """Raise :class:`Stopped` instead of writing any marker whose path matches ``pattern``."""
    original_write_text = storage.write_text

    def write_or_fail(spark, path, text):
        if re.search(pattern, path):
            raise Stopped(path)
        original_write_text(spark, path, text)

    return mock.patch.object(storage, "write_text", write_or_fail)
