"""NumPy arrays in the shared folder, mapped into memory by the tasks that read them.

The folder must be mounted on every machine.  Files appear whole or not at
all, so a repeated task does no harm, and a missing file is an error.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import SparkSession

from linkstat.sources.sinks import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for arrays under the session's shared folder."""
    place = urlparse(shared_dir(spark))
    if place.scheme not in ("", "file"):
        raise ValueError(f"arrays are mapped into memory; files in {place.scheme}: cannot be")
    folder = os.path.join(place.path, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(folder)
    return folder


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """A file to write to, which gets its name when it is complete."""
    part = os.path.join(folder, f"{uuid.uuid4().hex}.part")
    with open(part, "wb") as file:
        yield file
    os.replace(part, os.path.join(folder, name))


def save(folder: str, name: str, values: np.ndarray) -> None:
    with whole_file(folder, f"{name}.npy") as file:
        np.save(file, values)


class MappedArrays(dict):
    """The arrays of a folder by file name, each mapped when first asked for."""

    #: Files that are mapped at once.
    MOST = 1_000

    def __init__(self, folder: str, kind: str | None = None):
        """``kind`` is that of files without a header, which end in ``.bin``."""
        super().__init__()
        self.folder, self.kind = folder, kind

    def __missing__(self, name: str) -> np.ndarray:
        if len(self) >= self.MOST:
            self.clear()
        path = os.path.join(self.folder, name)
        self[name] = (np.memmap(path, self.kind, mode="r") if name.endswith(".bin")
                      else np.load(f"{path}.npy", mmap_mode="r"))
        return self[name]
