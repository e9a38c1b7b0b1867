"""Lightweight metadata operations on the file system configured for Spark.

These helpers never overwrite files and only delete their own temporary files.
"""

import errno
import os
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Error codes indicating that a file system does not support hard links.
_NO_LINKS = (errno.EPERM, errno.ENOTSUP, errno.ENOSYS)


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, or ``[]`` if it is missing. Names Spark treats as hidden are excluded."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\n")
    )
    names = (line.rpartition("/")[2] for line in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if ``path`` already exists."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if ``path`` already exists.

    Concurrent write conflicts are detected on local and mounted disks that support hard links, and on file systems
    whose rename does not overwrite, such as HDFS. Object stores offer neither guarantee.
    """
    file_system, hadoop_path = _locate(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    src_and_dst = _locate(spark, temp_path)[1], hadoop_path
    is_local_fs = file_system.getUri().getScheme() == "file"
    if is_local_fs and _move_by_link(
        *(file_system.makeQualified(p).toUri().getPath() for p in src_and_dst)
    ):
        return
    if file_system.exists(hadoop_path) or not file_system.rename(*src_and_dst):
        raise FileExistsError(path)


def _move_by_link(temp_path: str, path: str) -> bool:
    """Move a file via a hard link, which unlike a local rename fails if ``path`` exists. Return False if unsupported."""
    try:
        os.link(temp_path, path)
    except OSError as error:
        if error.errno in _NO_LINKS:
            return False
        raise
    os.unlink(temp_path)
    return True
