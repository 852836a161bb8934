"""Shared scratch space for cutting lineage.

Some operators must fix an intermediate result before they continue (for
example surrogate keys, whose numbering must not change if a task is rerun).
They write it as a Parquet table under the folder the cluster names in
``spark.checkpoint.dir`` and read it back.  That folder is shared storage, so
a lost executor cannot take the result with it.

Only a local session without a configured folder gets a folder of its own, in
the machine's temporary directory.  On a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

from vendora.folders import remove_folder

#: Stored tables are mostly ids and text, which zstd packs far smaller than Spark's default does.
COMPRESSION = "zstd"

_handed_out: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("scratch_paths", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only for local sessions."""
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        context = None
    root = (context.getCheckpointDir() if context is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "that every executor can read and write"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="vendora-checkpoint-"))
    return context.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    handed_out = _handed_out.get()
    if handed_out is not None:
        handed_out.append((spark, path))
    return path


@contextmanager
def temporary_copies() -> Iterator[None]:
    """Remove what is written to new scratch paths inside the block, or decorated function, when it ends.

    For work that has stored its results elsewhere by then; a DataFrame that
    is returned lazily still needs its copies.
    """
    paths: list[tuple[SparkSession, str]] = []
    token = _handed_out.set(paths)
    try:
        yield
    finally:
        _handed_out.reset(token)
        for spark, path in paths:
            remove_folder(spark, path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared scratch storage and return a reader of it.

    The returned DataFrame has no lineage before the write, so reruns of later
    stages read the stored rows instead of recomputing them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)
