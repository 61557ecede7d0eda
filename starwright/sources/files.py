"""Small-file I/O and directory listings on any file system Spark is configured for: local, HDFS or object stores."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

OUTPUT_MARKERS_DIR = "_outputs"


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so the path matches literally; Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly inside ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under an existing path."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Compute a digest of the names, sizes and modification times of the files at or under the paths."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{digest}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _rename_if_absent(file_system: Any, source: Any, target: Any) -> bool:
    """Rename a file unless ``target`` exists. Locally, try a hard link first because a rename would overwrite."""
    if file_system.getUri().getScheme() == "file":
        with suppress(OSError):
            os.link(
                *(
                    file_system.makeQualified(path).toUri().getPath()
                    for path in (source, target)
                )
            )
            return True
    return not file_system.exists(target) and file_system.rename(source, target)


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file.

    Raises:
        FileExistsError: If the file already exists.
    """
    temp_path = posixpath.join(
        posixpath.dirname(path), f"_unfinished-{uuid.uuid4().hex}"
    )
    write_text(spark, temp_path, text)
    (file_system, source), (_, target) = locate(spark, temp_path), locate(spark, path)
    was_created = _rename_if_absent(file_system, source, target)
    file_system.delete(source, False)
    if not was_created:
        raise FileExistsError(f"{path} was written by someone else")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def safe_overwrite_writer(df: DataFrame, directory: str) -> DataFrameWriter:
    """Return a writer that overwrites all of ``directory``, provided it is empty or was written by this library.

    The output marker is stored outside the directory so that it survives an interrupted write.

    Raises:
        FileExistsError: If the directory is not empty and was not written by this library.
    """
    spark, (parent, name) = df.sparkSession, posixpath.split(directory.rstrip("/"))
    marker_path = posixpath.join(parent, OUTPUT_MARKERS_DIR, name)
    if not exists(spark, marker_path):
        if list_names(spark, directory):
            raise FileExistsError(
                f"Refusing to replace {directory}, which starwright did not write"
            )
        write_text(spark, marker_path, "")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
