"""Directory listing for any Hadoop-compatible file system."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FileEntry(NamedTuple):
    path: str
    name: str
    size: int
    is_folder: bool


def _glob(spark: SparkSession, pattern: str) -> tuple[Sequence, list[str]]:
    """Return matching ``FileStatus`` objects and their paths in a constant number of JVM calls."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(pattern)
    statuses = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).globStatus(path)
    if not statuses:
        return (), []
    paths = spark._jvm.scala.Predef.genericWrapArray(
        hadoop.FileUtil.stat2Paths(statuses)
    )
    return statuses, paths.mkString("\0").split("\0")


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the names in ``directory`` that match a glob. A missing directory has no matches."""
    return [
        path.rpartition("/")[2] for path in _glob(spark, f"{directory}/{pattern}")[1]
    ]


def list_folder(
    spark: SparkSession,
    directory: str,
    pattern: str = "*",
    name_filter: Callable[[str], bool] = bool,
) -> list[FileEntry]:
    """Like ``list_names``, but include file metadata.

    Fetching metadata takes JVM calls for each entry, so ``name_filter`` is applied first.
    """
    statuses, paths = _glob(spark, f"{directory}/{pattern}")
    entries = []
    for i, path in enumerate(paths):
        if name_filter(name := path.rpartition("/")[2]):
            status = statuses[i]
            entries.append(FileEntry(path, name, status.getLen(), status.isDirectory()))
    return entries


def list_parquet_files(spark: SparkSession, root: str, *directories: str) -> DataFrame:
    """Return one row per Parquet file under ``directories``, without opening the files.

    The columns are ``path``, ``length``, ``modificationTime`` and the partition columns
    discovered under ``root``.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.parquet", basePath=root
    )
    return reader.load(list(directories)).drop("content")
