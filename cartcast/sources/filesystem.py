"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any configured storage."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a fully written staging directory to ``target_path``, which must not exist."""
    filesystem, source = resolve_path(spark, staging_path)
    _, target = resolve_path(spark, target_path)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"{staging_path} could not be published as {target_path}.")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def uri_prefix(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI prefix that Spark reports for files under ``folder``."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    _, qualified_path = resolve_path(
        spark, filesystem.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString().rstrip("/") + "/"
