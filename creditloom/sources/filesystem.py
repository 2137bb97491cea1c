"""File utilities that work on any Hadoop file system Spark is configured for."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from creditloom.runtime import new_work_dir

SUCCESS_MARKER = "_SUCCESS"
STAGING_FOLDER = "_temporary"


def join(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}"


def _get_java_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finished writing the dataset in ``folder``."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def is_partly_written(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains an uncommitted Spark write. The path must exist."""
    return is_folder(spark, path) and exists(spark, join(path, STAGING_FOLDER))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder``, if it exists, without a JVM round trip per entry."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    serialized_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return f",{serialized_paths[1:-1]}".split(f",{qualify_path(spark, folder)}/")[1:]


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the input files that Spark would read from ``path``."""
    return sorted(map(unquote, spark.read.text(path).inputFiles()))


def iter_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield lines one at a time from a plain or compressed text file. Intended for headers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    try:
        reader = _get_java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        for line in iter(
            _get_java_class(spark, "java.io.BufferedReader")(reader).readLine, None
        ):
            yield line.removeprefix("\N{BYTE ORDER MARK}") + "\n"
    finally:
        stream.close()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it when the block exits."""
    folder = new_work_dir(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_json_state(spark: SparkSession, path: str, state: dict[str, Any]) -> None:
    """Write job state to a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(state).encode())
    finally:
        stream.close()


def read_json_state(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read job state, returning an empty dict if the file is missing or truncated by a crash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
