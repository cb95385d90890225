"""Directory listing and single-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_BYTES_PER_CALL = 2**23


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Resolve a fully qualified class name in one JVM call, avoiding a failed class lookup per package level."""
    return getattr(spark._jvm, name)


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = locate(spark, location)
    return file_system.exists(path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match `pattern`; empty if the folder does not exist."""
    file_system, path = locate(spark, folder)
    escaped_folder = re.sub(r"[][{}*?]", r"\\\g<0>", folder)
    matches = file_system.globStatus(locate(spark, f"{escaped_folder}/{pattern}")[1])
    if not matches:
        return []
    # Fetch all paths as one string, `{a,b}`, because a Py4J call per path would cost more than the listing itself.
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    joined_paths = get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)[1:-1]
    return sorted(
        f",{joined_paths}".split(f",{file_system.makeQualified(path).toString()}/")[1:]
    )


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    file_system, path = locate(spark, location)
    if not file_system.rename(path, locate(spark, new_location)[1]):
        raise OSError(f"could not rename {location}")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write `content` to a new file, failing if the file already exists."""
    file_system, path = locate(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str, limit: int) -> bytes:
    """Read an entire file, raising `ValueError` if it is larger than `limit` bytes."""
    file_system, path = locate(spark, location)
    if file_system.getFileStatus(path).getLen() > limit:
        raise ValueError(f"{location} is larger than {limit} bytes")
    with closing(file_system.open(path)) as stream:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_BYTES_PER_CALL)), b""))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    write_bytes(spark, location, text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    return read_bytes(spark, location, _BYTES_PER_CALL).decode()
