"""File and folder utilities for any Hadoop-compatible file system."""

import os
import secrets
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from platewise.errors import PlatewiseError
from platewise.session import new_scratch_path


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, without percent-encoding."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists. File system errors propagate to the caller."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}.")


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist, but its parent folder must."""
    (fs, source), (_, destination) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Cannot move {path} to {new_path}.")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _file_name_encoding(spark: SparkSession) -> str:
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")


def require_decodable_names(spark: SparkSession, folder: str) -> None:
    """Raise if a local folder has non-ASCII file names under a non-UTF-8 JVM locale. Spark would silently skip them."""
    scheme, _, local_path = qualify_path(spark, folder).partition(":")
    if scheme == "file" and _file_name_encoding(spark) != "UTF-8":
        for name in os.listdir(local_path):
            if not name.isascii():
                raise PlatewiseError(
                    f"Spark cannot see {name!r} in {folder}. Start it with LC_ALL=C.UTF-8."
                )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file. The path must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer whose commit ignores task output left by killed jobs."""
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def write_if_absent(rows: DataFrame, path: str) -> None:
    """Write `rows` as Parquet unless `path` exists, staging next to the parent folder and then renaming into place.

    The output is rarely read twice, so it uses zstd for a higher compression ratio than Spark's default.
    """
    spark = rows.sparkSession
    parent = path.rpartition("/")[0]
    if not exists(spark, path):
        staging_path = f"{parent}.staging/{uuid.uuid4().hex}"
        rows.write.parquet(staging_path, compression="zstd")
        make_folder(spark, parent)
        move(spark, staging_path, path)


class ManagedFolder:
    """A folder created and owned by the current run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self._spark = spark
        self.path = path

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it on exit."""
    folder = ManagedFolder(spark, new_scratch_path(spark, purpose))
    try:
        yield folder.path
    finally:
        folder.remove()
