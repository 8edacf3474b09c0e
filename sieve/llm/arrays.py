"""Numpy arrays in shared storage, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _local(uri: str) -> str | None:
    """The plain path of a folder that this machine mounts, else None."""
    path = uri.removeprefix("file://") if uri.startswith("file://") else uri.removeprefix("file:")
    return None if "://" in path else path


def is_mounted(uri: str) -> bool:
    """Whether arrays in the folder can be mapped in place, without a copy."""
    return _local(uri) is not None


def store_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write ``values`` whole or not at all, so that repeated or lost tasks leave no half file."""
    path = _local(folder)
    if path is not None:
        os.makedirs(path, exist_ok=True)
        draft = os.path.join(path, f".{name}-{uuid.uuid4().hex}")
        with open(draft, "wb") as out:
            np.save(out, values)
        os.replace(draft, os.path.join(path, f"{name}.npy"))
        return
    storage, root = fs.FileSystem.from_uri(folder)
    storage.create_dir(root, recursive=True)
    draft = f"{root}/.{name}-{uuid.uuid4().hex}"
    with storage.open_output_stream(draft) as out:
        np.save(out, values)
    storage.move(draft, f"{root}/{name}.npy")


def map_array(folder: str, name: str) -> np.ndarray:
    """The stored array, mapped from disk: the system pages in what is read and may drop it again."""
    path = _local(folder)
    if path is not None:
        return np.load(os.path.join(path, f"{name}.npy"), mmap_mode="r")
    storage, root = fs.FileSystem.from_uri(folder)
    with tempfile.NamedTemporaryFile() as copy, storage.open_input_stream(f"{root}/{name}.npy") as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")  # the mapping outlives the file's name
