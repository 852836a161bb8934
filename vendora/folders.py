"""Names, notes and removal of folders on whatever file system holds them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly inside a folder; none if it is absent."""
    files, target = _locate(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(target)] if files.exists(target) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, target = _locate(spark, path)
    return files.exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder and all in it.  Only for folders that the running job made."""
    files, target = _locate(spark, path)
    files.delete(target, True)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file."""
    files, target = _locate(spark, path)
    stream = files.create(target, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The content of a small text file; empty if it is absent."""
    files, target = _locate(spark, path)
    if not files.exists(target):
        return ""
    stream = files.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a new place on the same file system."""
    files, path = _locate(spark, source)
    destination = _locate(spark, target)[1]
    files.mkdirs(destination.getParent())
    if not files.rename(path, destination):
        raise OSError(f"could not move {source} to {target}")
