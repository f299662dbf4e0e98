"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A new file ``(path, stream)`` of this task.

    Its name is unique to the attempt.  Writers return it in a manifest, which Spark
    fills from successful attempts only, so a repeated task leaves at most a file
    that nobody reads.
    """
    path = f"{folder}/part-{task_number():05d}-{uuid.uuid4().hex}{suffix}"
    system, local = _located(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    with system.open_output_stream(local, compression=None) as stream:
        yield path, stream


def open_file(path: str) -> pa.NativeFile:
    """A file for reading, at any place."""
    system, local = _located(path)
    return system.open_input_file(local)


def task_number() -> int:
    context = TaskContext.get()
    return context.partitionId() if context else 0


def one_task_each(manifest: DataFrame) -> DataFrame:
    """The rows of a manifest, spread so that files are read side by side."""
    return manifest.repartition(max(1, manifest.count()), "path")
