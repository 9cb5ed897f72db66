"""Binary files on the shared work folder, opened from Spark tasks.

Tasks write under names that are unique to the task attempt and return the names as
rows. Only rows of successful attempts reach the table that Spark commits, so files left
by a lost executor or a repeated task are never read.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path on it of a folder or file named by path or URI."""
    uri = re.sub("^s3[an]:", "s3:", uri)
    if re.match("file:/+", uri):
        uri = re.sub("^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def create(uri: str):
    """A new file opened for writing; missing folders are made."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_shared(uri: str):
    """A file opened for random reads."""
    system, path = locate(uri)
    return system.open_input_file(path)


def attempt_name(prefix: str) -> str:
    """A file name that no other partition and no other attempt of this one uses."""
    task = TaskContext.get()
    return f"{prefix}-{task.partitionId():06d}-{task.taskAttemptId()}"
