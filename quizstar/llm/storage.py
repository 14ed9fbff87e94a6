"""Binary files on the storage that the driver and all executors share.

A task writes each file under a name of its own, so a task that runs again never touches
the file of an earlier try. Only the names that the finished tasks report are read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame


def _store(location: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w+:", location):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location))
    return fs.LocalFileSystem(), location


def write_file(folder: str, suffix: str, content: bytes) -> str:
    """Write a new file and return its location."""
    location = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _store(location)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        out.write(content)
    return location


def open_file(location: str) -> NativeFile:
    """A seekable reader of a file."""
    store, path = _store(location)
    return store.open_input_file(path)


def spread(files: DataFrame, most: int = 100_000) -> DataFrame:
    """One partition for each row of a list of files, up to ``most``."""
    return files.repartition(min(max(files.count(), 1), most))
