"""Small-file I/O and directory listing for any file system that Spark supports."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

_OUTPUT_MARKERS = "_outputs"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that PyArrow can resolve on any node.

    A path without a scheme resolves against Spark's default file system, not the node's local disk.
    """
    scheme, _, rest = full_uri(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file paths matching a glob, including hidden files that Spark's readers skip."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return [status.getPath().toString() for status in statuses if status.isFile()]


def total_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def register_output(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as a library output that reruns may overwrite, and return it.

    Fails if the path exists without a marker, so a wrong output directory cannot overwrite inputs.
    """
    folder, _, name = path.rpartition("/")
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/{_OUTPUT_MARKERS}/{name}")
    if not fs.exists(marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} is not the output of an earlier run, so it is kept"
            )
        fs.create(marker_path).close()
    return path


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        )
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a JSON document via a temp file and rename, so readers never see a partial write."""
    fs, temp_path = _resolve_hadoop_path(
        spark, f"{register_output(spark, path)}.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(document, indent=indent).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop.Path(path)), options
    )
