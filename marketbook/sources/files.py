"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import hashlib

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if the path is a directory or does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves to the same location everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a digest of the paths, sizes and modification times of all files at or below the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    digest = 0
    while statuses.hasNext():
        status = statuses.next()
        metadata = f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
        digest ^= int.from_bytes(hashlib.sha256(metadata.encode()).digest())
    return f"{digest:x}"


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a directory, excluding those Spark treats as hidden, or [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a marker file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text written by `write_note`, or an empty string if the file is missing or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return text[:-1] if text.endswith("\n") else ""
