"""Binary files in the folder that the cluster shares, written and read inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs


def _opened(uri: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in uri and uri.startswith("file:"):
        uri = uri[len("file:") :]
    return pafs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator:
    """A stream to a file that appears under its name only when complete.

    A task that runs twice, after a failure or speculatively, writes the same
    content twice; either copy may win.
    """
    system, path = _opened(uri)
    folder, _, name = path.rpartition("/")
    system.create_dir(folder, recursive=True)
    partial = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(partial) as out:
        yield out
    system.move(partial, path)


def open_file(uri: str):
    """A file opened for reads at any position."""
    system, path = _opened(uri)
    return system.open_input_file(path)
