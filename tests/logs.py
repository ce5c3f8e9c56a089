"""Test helpers for building update and edit log rows and simulating interrupted jobs."""

from __future__ import annotations

from datetime import timedelta
from unittest import mock

from tests.odd_tables import START
from warpweft.sources.folders import Folder


def update(update_id, operand, i, j, v, made=0, arrived=0):
    """Build an update log row. Event time ``made`` and arrival time are in hours since ``START``."""
    event_time = None if made is None else START + timedelta(hours=made)
    return (update_id, operand, i, j, v, event_time, START + timedelta(hours=arrived))


def make_edit(edit_id, i, j, v, hour, kind=None):
    """Build an edit log row. ``kind`` defaults to "delete" if ``v`` is None, otherwise "set"."""
    kind = kind or ("delete" if v is None else "set")
    return (edit_id, i, j, kind, v, START + timedelta(hours=hour))


def interrupt_before_commit(table_path: str):
    """Return a patch that interrupts a job after it writes a table version but before it commits."""
    original_mark_finished = Folder.mark_finished

    def interrupt_or_commit(folder):
        if folder.path.startswith(f"{table_path}/"):
            raise InterruptedError("a stop made up for the test")
        original_mark_finished(folder)

    return mock.patch.object(Folder, "mark_finished", interrupt_or_commit)
