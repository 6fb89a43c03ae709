"""File listing, small text file I/O and atomic publishing on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

DRAFT_PREFIX = "_draft-"


def join(location: str, *names: str) -> str:
    """Join path segments onto a base location."""
    return "/".join([str(location).rstrip("/"), *names])


def escape_glob(location: str) -> str:
    """Escape a location so that Spark and Hadoop do not read it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, so that equivalent locations compare equal."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted glob matches relative to ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    matched_paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    # Fetch the whole listing in one JVM call; iterating over it would take several calls per path.
    listing = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(matched_paths)
        .mkString("\r\n")
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(match.split("/")[-depth:]) for match in listing.split("\r\n") if match
    )


def list_modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each file name directly in ``folder``, including hidden ones, to its modification time in milliseconds."""
    file_system, path = resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(path)
    return {
        status.getPath().getName(): status.getModificationTime()
        for status in statuses
        if status.isFile()
    }


def is_readable_by_spark(spark: SparkSession, location: str) -> bool:
    """Return whether Spark can read the file under its current name.

    Spark skips hidden files and expands glob patterns, and a colon makes the local checksum file name invalid.
    """
    name = location.rpartition("/")[2]
    return (
        not name.startswith(("_", "."))
        and escape_glob(name) == name
        and not _is_local_name_with_colon(spark, location)
    )


def head(spark: SparkSession, location: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    _get_hadoop_class(spark, "fs.FileUtil").copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        _get_hadoop_conf(spark),
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within its file system. The target must not exist."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if _is_local_name_with_colon(spark, target):
        file_system, _ = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(
            f"Could not move {source} to {target}. Is another job writing there?"
        )


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Like ``move``, but first move any existing target to a hidden backup directory that readers skip."""
    if exists(spark, target):
        parent, name = target.rsplit("/", 1)
        move(spark, target, join(parent, "_replaced", uuid.uuid4().hex, name))
    move(spark, source, target)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique directory path under ``parent`` and delete the directory on exit."""
    temp_dir = join(parent, prefix + uuid.uuid4().hex)
    try:
        yield temp_dir
    finally:
        file_system, path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``name`` on success.

    Readers never see partial output, provided the file system supports atomic directory renames.
    """
    with temporary_folder(spark, parent, DRAFT_PREFIX) as staging_dir:
        yield staging_dir
        move(spark, staging_dir, join(parent, name))


@contextmanager
def replacing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Like ``publishing``, but back up and replace any existing ``name`` using ``replace``."""
    with temporary_folder(spark, parent, DRAFT_PREFIX) as staging_dir:
        yield staging_dir
        replace(spark, staging_dir, join(parent, name))


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a file written by ``write_text_file``."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(
            _get_hadoop_class(spark, "io.IOUtils").readFullyToByteArray(stream)
        ).decode()
    finally:
        stream.close()


def read_text_file_if_exists(spark: SparkSession, location: str) -> str | None:
    """Read a file written by ``write_text_file``, or return None if it does not exist."""
    return read_text_file(spark, location) if exists(spark, location) else None


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        file_system.getRawFileSystem()
        if _is_local_name_with_colon(spark, location)
        else file_system
    ), path


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_hadoop_class(spark, "fs.Path")(str(location))
    return path.getFileSystem(_get_hadoop_conf(spark)), path


def _is_local_name_with_colon(spark: SparkSession, location: str) -> bool:
    return (
        ":" in str(location).rpartition("/")[2]
        and _resolve_hadoop_path(spark, location)[0].getScheme() == "file"
    )


@cache
def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsc.hadoopConfiguration()


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return _get_java_class(spark, f"org.apache.hadoop.{class_name}")


@cache
def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
