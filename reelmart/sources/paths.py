"""Hadoop FileSystem helpers for path operations that PySpark does not expose."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename_path(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raise ``OSError`` if the target exists or the rename fails."""
    file_system, source = resolve_hadoop_path(spark, path)
    target = resolve_hadoop_path(spark, new_path)[1]
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`. Return an empty string if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if ``path`` is a directory or does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.isFile(hadoop_path)
        else None
    )


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and without a trailing slash."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")
