"""Filesystem helpers for operations that DataFrame readers do not support."""

from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that contain a ``_SUCCESS`` commit marker."""
    filesystem, marker_glob = _resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(marker_glob) or []
    ]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each path that matches a glob pattern."""
    filesystem, glob = _resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.globStatus(glob)
    )
    return [path.getName() for path in paths or []]


def count_files(spark: SparkSession, folder: str) -> int:
    """Return the recursive file count of ``folder``, as reported by the filesystem."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getFileCount()


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of ``folder``, including its scheme, as Spark's readers and writers resolve it."""
    filesystem, path = _resolve_hadoop_path(spark, str(folder))
    return filesystem.makeQualified(path).toString()


def get_task_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve the Spark path ``folder`` to an Arrow filesystem and path that Python tasks can use."""
    filesystem, path = _resolve_hadoop_path(spark, str(folder))
    uri = filesystem.makeQualified(path).toUri()
    scheme = uri.getScheme()
    if scheme == "file":
        return fs.LocalFileSystem(), uri.getPath()
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{uri.getRawSchemeSpecificPart()}"
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
