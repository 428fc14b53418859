"""Files that tasks write to and read from shared storage.

A path is a plain path or a URI of any store that pyarrow can open. A task that
is run again writes new files; only those named in the rows that it returned
are read, so what a lost executor left behind does no harm.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from rentscope.session import new_store_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files, in the session's shared folder."""
    root = new_store_root(spark, name)
    store, path = fs.FileSystem.from_uri(root)
    store.create_dir(path, recursive=True)
    return root


def write_new(folder: str, ending: str, parts) -> tuple[str, int]:
    """Write byte strings to a new file; its path and length."""
    name = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, path = fs.FileSystem.from_uri(name)
    size = 0
    with store.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    return name, size


def open_file(name: str):
    """Open a file for reading at any place."""
    store, path = fs.FileSystem.from_uri(name)
    return store.open_input_file(path)
