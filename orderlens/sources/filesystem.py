"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist in ``folder``, without listing a potentially large directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [
        join(folder, name)
        for name in names
        if fs.exists(hadoop_path.suffix(f"/{name}"))
    ]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's immediate children or a file's own name. Return an empty list if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a file. Intended for small files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(content))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    write_bytes(spark, path, b"")


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return True if the two paths are equal or one is nested under the other."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        return join(fs.makeQualified(hadoop_path).toString(), "")

    first_uri = qualify_path(first)
    second_uri = qualify_path(second)
    return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)
