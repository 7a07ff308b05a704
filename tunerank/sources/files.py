"""Directory listing and small text file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

# Decompressing LZ4 is faster than reading uncompressed text from disk.
_PART_COMPRESSION = "lz4"


def _path_class(spark: SparkSession):
    """Return Hadoop's ``Path`` class. A fully qualified lookup takes one JVM call instead of one per package."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _path_class(spark)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_without_checksums(spark: SparkSession, path: str):
    """Like ``resolve_hadoop_path``, but bypass checksum files, which prevent editing or concatenating local files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    checksum_fs_class = getattr(
        spark._jvm, "org.apache.hadoop.fs.ChecksumFileSystem"
    )._java_lang_class
    return (
        file_system.getRawFileSystem()
        if checksum_fs_class.isInstance(file_system)
        else file_system
    ), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    paths = (
        status.getPath().toString().split("/")
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return ["/".join(parts[-1 - pattern.count("/") :]) for parts in paths]


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent``. Only the new directory is deleted on application exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_without_checksums(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically."""
    file_system, hadoop_path = _resolve_without_checksums(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def part_compression(spark: SparkSession, path: str) -> str:
    """Return the codec for part files that ``concatenate`` will merge. Native concat needs them uncompressed."""
    return (
        "none"
        if _can_concatenate(*_resolve_without_checksums(spark, path))
        else _PART_COMPRESSION
    )


def concatenate(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    path: str,
    copied: Callable[[str], None] = lambda name: None,
) -> None:
    """Atomically concatenate non-empty files from one directory into a new file. The source files may be removed.

    Uses native concat where supported; HDFS only relinks the blocks. Otherwise, each file is streamed, decompressed
    if it uses the ``part_compression`` codec, and ``copied`` is called with its name once it is no longer needed.
    """
    file_system, hadoop_path = _resolve_without_checksums(spark, path)
    path_class = _path_class(spark)
    temp_path = path_class(folder, f"{uuid.uuid4().hex}.draft")
    parts = spark.sparkContext._gateway.new_array(path_class, len(names))
    parts[:] = [path_class(folder, name) for name in names]
    if _can_concatenate(file_system, hadoop_path):
        file_system.create(temp_path, False).close()
        file_system.concat(temp_path, parts)
    else:
        codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            spark._jsc.hadoopConfiguration()
        )
        with closing(file_system.create(temp_path, False)) as target:
            for name, part in zip(names, parts):
                stream, is_compressed = file_system.open(part), name.endswith(
                    f".{_PART_COMPRESSION}"
                )
                with closing(
                    codecs.getCodec(part).createInputStream(stream)
                    if is_compressed
                    else stream
                ) as source:
                    source.transferTo(target)
                copied(name)
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def _can_concatenate(file_system, hadoop_path) -> bool:
    """Check for native concat, excluding the local file system, which copies all files before any can be deleted."""
    is_local = file_system.getUri().getScheme() == "file"
    return not is_local and file_system.hasPathCapability(
        hadoop_path, "fs.capability.paths.concat"
    )
