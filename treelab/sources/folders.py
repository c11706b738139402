"""Hadoop FileSystem helpers for folders and small files on local disk, HDFS and object storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subfolder names in `folder`, or an empty list if it doesn't exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    return [entry.getPath().getName() for entry in entries]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raises `FileExistsError` if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
