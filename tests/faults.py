"""Fault injection helpers: crash a job at a chosen write, or corrupt files that it must not read."""

from collections.abc import Iterable
from contextlib import contextmanager
from fnmatch import fnmatch
from pathlib import Path
from unittest.mock import patch

import pytest

from marketframe.sources.folders import Folder
from marketframe.sources.tables import Table


@contextmanager
def stopped_after_writing(name: str):
    """Inject a crash after the first completed write to the table or note ``name``, and expect the block to raise.

    ``name`` may be a glob pattern such as ``worklists/*``.
    """
    original_write = Table._write
    original_write_note = Folder.write_note

    def fail_if_matches(written_name: str):
        if fnmatch(written_name, name):
            raise RuntimeError("simulated stop")

    def write_then_fail(table, *args):
        original_write(table, *args)
        fail_if_matches(table.spec.name)

    def write_note_then_fail(folder, note, text):
        original_write_note(folder, note, text)
        fail_if_matches(note)

    with (
        patch.object(Table, "_write", write_then_fail),
        patch.object(Folder, "write_note", write_note_then_fail),
        pytest.raises(Exception, match="simulated stop"),
    ):
        yield


@contextmanager
def stopped_after_moves(n_moves: int):
    """Allow ``n_moves`` folder moves, inject a crash on the next one, and expect the block to raise."""
    original_move = Folder.move_to
    completed_moves = []

    def move_or_fail(folder, target):
        if len(completed_moves) == n_moves:
            raise RuntimeError("simulated stop")
        original_move(folder, target)
        completed_moves.append(target)

    with patch.object(Folder, "move_to", move_or_fail), pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        yield


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt the given files so that any job that reads one fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)
