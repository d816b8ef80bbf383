"""File utilities built on the Hadoop FileSystem API, for any file system it supports."""

from __future__ import annotations

from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components with slashes, which works for both local paths and URIs."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each file in a directory and its partition subdirectories, keyed by relative path."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    sizes = {}
    for status in file_system.listStatus(path) if file_system.exists(path) else ():
        name = status.getPath().getName()
        if status.isFile():
            sizes[name] = status.getLen()
        elif "=" in name:
            sizes |= {
                f"{name}/{file}": size
                for file, size in list_files(spark, join_path(folder, name)).items()
            }
    return sizes


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, so it resolves the same way on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, file: str) -> str:
    """Return the content of a small UTF-8 file."""
    return read_file(spark, file).decode()


def read_file(spark: SparkSession, file: str) -> bytes:
    """Return the content of a small file."""
    file_system, path = _get_filesystem_and_path(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text_file(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a small UTF-8 file. See :func:`create_file`."""
    create_file(spark, file, text.encode())


def create_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, file)
    temp_file = f"{file}.{uuid4().hex}.draft"
    write_file(spark, temp_file, content)
    if file_system.exists(path) or not file_system.rename(
        _get_filesystem_and_path(spark, temp_file)[1], path
    ):
        raise FileExistsError(f"{file} was created by another writer")


def write_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, path = _get_filesystem_and_path(spark, file)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_file(spark: SparkSession, draft: str, file: str) -> None:
    """Rename ``draft`` to ``file``, overwriting any existing file. Atomic where the file system supports it."""
    (file_system, source), (_, target) = _get_filesystem_and_path(
        spark, draft
    ), _get_filesystem_and_path(spark, file)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target):
        file_context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        overwrite = spark.sparkContext._gateway.new_array(rename_option, 1)
        overwrite[0] = rename_option.OVERWRITE
        file_context.getFileContext(
            file_system.getUri(), spark._jsc.hadoopConfiguration()
        ).rename(source, target, overwrite)
    elif not file_system.rename(source, target):
        raise OSError(f"{draft} could not be published as {file}")


class ManagedFolder:
    """A directory with a unique, randomly generated name.

    The library only ever deletes these directories, so it can never delete a path that came
    from a caller, a config setting or a previous run.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid4().hex}"
        self.path = join_path(parent, self.name)

    def delete(self) -> None:
        """Delete the directory immediately."""
        file_system, path = _get_filesystem_and_path(self._spark, self.path)
        file_system.delete(path, True)

    def delete_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        file_system, path = _get_filesystem_and_path(self._spark, self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
