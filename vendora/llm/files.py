"""Binary files in a shared folder, written and read by Spark tasks.

Files get names that no other task or attempt uses.  A task returns the names
of its files as rows, which Spark commits once for each partition, so files of
a lost or repeated attempt are never listed and never read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def new_file_name(suffix: str) -> str:
    """A file name that starts with the number of the running partition."""
    context = TaskContext.get()
    return f"part-{context.partitionId() if context else 0:06d}-{uuid.uuid4().hex}{suffix}"
