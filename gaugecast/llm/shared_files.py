"""Files that tasks write to, and read from, a folder shared by the whole cluster.

Folders are URIs such as ``file:/mnt/shared/x``, ``hdfs://...`` or ``s3://...``,
opened with pyarrow's file systems on the driver and the executors alike.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri:
        return fs.LocalFileSystem(), re.sub(r"^file:", "", uri)
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_files(uri: str, *names: str) -> Iterator[list]:
    """Output streams whose files appear under their names only once all are complete.

    A task that is lost or run twice leaves no half-written file under a final
    name; the last complete attempt stands.
    """
    filesystem, folder = open_folder(uri)
    filesystem.create_dir(folder, recursive=True)
    attempt = uuid.uuid4().hex
    parts = [f"{folder}/_{attempt}-{name}" for name in names]
    streams = [filesystem.open_output_stream(p, compression=None) for p in parts]
    yield streams
    for stream, part, name in zip(streams, parts, names):
        stream.close()
        filesystem.move(part, f"{folder}/{name}")


def mapped_array(uri: str, name: str, dtype: str) -> np.ndarray:
    """A flat binary file as an array: memory-mapped on a mounted folder, read by range elsewhere."""
    filesystem, folder = open_folder(uri)
    path = f"{folder}/{name}"
    size = filesystem.get_file_info(path).size
    if size == 0:
        return np.empty(0, dtype)
    if isinstance(filesystem, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with filesystem.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(size), dtype)
