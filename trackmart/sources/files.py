"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def first_entry(spark: SparkSession, directory: str) -> str | None:
    """Return the name of the first listed entry, or None if the directory is missing or empty."""
    fs, hadoop_path = _resolve_filesystem(spark, directory)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().getName() if entries.hasNext() else None


def list_data_files(spark: SparkSession, directory: str) -> list[tuple[str, int, int]]:
    """List each file's path, size and modification time, skipping hidden files as Spark does."""
    fs, hadoop_path = _resolve_filesystem(spark, directory)
    return sorted(
        (entry.getPath().toString(), entry.getLen(), entry.getModificationTime())
        for entry in fs.listStatus(hadoop_path)
        if not entry.getPath().getName().startswith(("_", "."))
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file that becomes visible at `path` only when fully written."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file via a temporary file and rename, so `path` is never partially written."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def remove_working_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a working directory. Only pass directories written by the current run."""
    fs, hadoop_path = _resolve_filesystem(spark, directory)
    fs.delete(hadoop_path, True)
