"""Fault injection helpers that simulate a crash between write and commit, or unreadable files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from ledgerloom.storage.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before_commit(table: str) -> Iterator[None]:
    """Fail every commit to the table whose path ends in `table`."""
    original_publish = Folder.publish_text

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise SimulatedCrash(table)
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_crash):
        yield


@contextmanager
def unreadable(folder: str, pattern: str) -> Iterator[None]:
    """Temporarily corrupt data files under matching directories so that reading one fails the job."""
    files = [
        file for file in Path(folder).glob(f"{pattern}/**/part-*") if file.is_file()
    ]
    assert files, "nothing matches, so the test would prove nothing"
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
