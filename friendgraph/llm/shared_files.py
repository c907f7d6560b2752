"""Binary files that executors write and read in the cluster's shared folder.

The folder is the one the session names for checkpoints, so it can be a
shared disk or an object store. A file gets a new name for every attempt at
a task, and the task's output row carries that name: a repeated or
speculative attempt never touches what another one wrote.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_new(folder: str, stem: str, chunks) -> str:
    """Write byte chunks to a new file below the folder and return its name."""
    store, path = _locate(folder)
    store.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
    return name


def open_file(folder: str, name: str):
    """Open a file for random reads."""
    store, path = _locate(folder)
    return store.open_input_file(f"{path}/{name}")


def map_array(folder: str, name: str, dtype) -> np.ndarray:
    """A file as a memory-mapped array. From a remote store it is first copied
    to an unnamed local file, which goes with the mapping."""
    store, path = _locate(folder)
    size = store.get_file_info(f"{path}/{name}").size
    if not size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r")
    with tempfile.TemporaryFile() as local, store.open_input_stream(f"{path}/{name}") as source:
        while chunk := source.read(8 << 20):
            local.write(chunk)
        local.flush()
        return np.memmap(local, dtype, "r")


def remove_folder(folder: str) -> None:
    """Remove a folder that this run made."""
    store, path = _locate(folder)
    if store.get_file_info(path).type == fs.FileType.Directory:
        store.delete_dir(path)
