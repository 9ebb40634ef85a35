"""Write and memory-map Arrow IPC files in a directory shared between tasks."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs

_LOCAL_FS_SCHEME = "file:"


def write_mapped(path: str, table: pa.Table) -> None:
    """Write a table atomically via a temporary file. A retried task rewrites the same content."""
    filesystem, fs_path = _locate(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table.combine_chunks())
    filesystem.move(temp_path, fs_path)


def read_mapped(path: str) -> pa.Table:
    """Read a table, memory-mapping it on a mounted file system and loading it in full otherwise."""
    filesystem, fs_path = _locate(path)
    with filesystem.open_input_file(fs_path) as file:
        return pa.ipc.open_file(file).read_all()


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(_LOCAL_FS_SCHEME):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(_LOCAL_FS_SCHEME)
    return fs.FileSystem.from_uri(path)
