"""Readers for rotated plain-text and gzip logs in the log directory or per-host subdirectories."""

from __future__ import annotations

import datetime as dt
import math
import re
import time
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.streaming import DataStreamReader

from logkiln.functions.line_format import DATED_FILE_PATTERN, FILE_PREFIX, GZIP_SUFFIX
from logkiln.operators.quality import file_inventory
from logkiln.runtime import rebalance_for_write, create_small_df
from logkiln.schemas import schema_of
from logkiln.sources.filesystem import list_folder, list_names

_ESTIMATED_GZIP_RATIO = 10
# Lower and upper bounds on the compressed input size per parsing task.
_MIN_GZIP_BYTES_PER_TASK = 512 * 1024
_MAX_GZIP_BYTES_PER_TASK = 32 * 1024 * 1024

_PLAIN_GLOB = f"{FILE_PREFIX}????????"
_LOG_SUBDIR_GLOBS = ("", "[!._]*/")


class MissingLogError(Exception):
    """Raised when no rotated log file exists for a date."""


class LogFile(NamedTuple):
    log_date: dt.date
    name: str
    path: str
    size: int

    @property
    def is_gzip(self) -> bool:
        return self.name.endswith(GZIP_SUFFIX)

    @property
    def text_size(self) -> int:
        """Estimated uncompressed size in bytes."""
        return self.size * _ESTIMATED_GZIP_RATIO if self.is_gzip else self.size


def _parse_file_date(name: str) -> dt.date | None:
    if not re.fullmatch(DATED_FILE_PATTERN, name):
        return None
    try:
        return dt.date.fromisoformat(
            name.removeprefix(FILE_PREFIX).removesuffix(GZIP_SUFFIX)
        )
    except ValueError:
        return None


def find_log_dates(spark: SparkSession, log_dir: str) -> set[dt.date]:
    """Return the dates that have a rotated log file, based on file names only."""
    patterns = (f"{subdir_glob}{_PLAIN_GLOB}*" for subdir_glob in _LOG_SUBDIR_GLOBS)
    names = {
        name for pattern in patterns for name in list_names(spark, log_dir, pattern)
    }
    return set(map(_parse_file_date, names)) - {None}


def find_log_files(
    spark: SparkSession,
    log_dir: str,
    start_date: dt.date = dt.date.min,
    end_date: dt.date = dt.date.max,
    among: Collection[dt.date] | None = None,
) -> list[LogFile]:
    """List rotated files in an inclusive date range, even empty ones, sorted by date and name."""

    def matches_date_filter(name: str) -> bool:
        date = _parse_file_date(name)
        return (
            date is not None
            and start_date <= date <= end_date
            and (among is None or date in among)
        )

    file_glob = (
        f"{FILE_PREFIX}{start_date:%Y%m%d}*"
        if start_date == end_date
        else f"{_PLAIN_GLOB}*"
    )
    return sorted(
        LogFile(_parse_file_date(entry.name), entry.name, entry.path, entry.size)
        for subdir_glob in _LOG_SUBDIR_GLOBS
        for entry in list_folder(
            spark, log_dir, subdir_glob + file_glob, matches_date_filter
        )
        if not entry.is_folder
    )


def await_log_files(
    spark: SparkSession,
    log_dir: str,
    log_date: dt.date,
    wait_seconds: float = 0,
    poll_seconds: float = 300,
) -> list[LogFile]:
    """Return the files for ``log_date``, polling up to ``wait_seconds`` for at least one."""
    deadline = time.monotonic() + wait_seconds
    while not (files := find_log_files(spark, log_dir, log_date, log_date)):
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise MissingLogError(f"No log file for {log_date} in {log_dir}")
        time.sleep(min(poll_seconds, remaining))
    return files


def first_file_name_by_date(files: Iterable[LogFile]) -> dict[dt.date, str]:
    """Map each date to its first file name, which identifies the date in the audit trail."""
    name_by_date: dict[dt.date, str] = {}
    for file in sorted(files):
        name_by_date.setdefault(file.log_date, file.name)
    return name_by_date


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(col("_metadata.file_name"), col("value").alias("line"))


def read_log_files(spark: SparkSession, files: Sequence[LogFile]) -> DataFrame:
    """Read log files as ``(file_name, line)`` rows, using LF as the only line separator.

    Gzip is not splittable, so each file is decompressed by a single task. Files well above the
    target task size are then repartitioned to parallelize parsing, which is far more expensive.
    Plain and gzip files are scanned separately because Spark ignores compression when sizing tasks.
    """

    def read_lines(selected_files: Iterable[LogFile]) -> DataFrame:
        return _select_lines_with_file_name(
            spark.read.text([file.path for file in selected_files], lineSep="\n")
        )

    gzip_files = [file for file in files if file.is_gzip]
    bytes_per_core = (
        sum(file.size for file in gzip_files) / spark.sparkContext.defaultParallelism
    )
    bytes_per_task = min(
        max(bytes_per_core, _MIN_GZIP_BYTES_PER_TASK), _MAX_GZIP_BYTES_PER_TASK
    )
    lines_df = read_lines(file for file in files if not file.is_gzip)
    if small_files := [file for file in gzip_files if file.size <= 2 * bytes_per_task]:
        lines_df = lines_df.union(read_lines(small_files))
    if large_files := [file for file in gzip_files if file.size > 2 * bytes_per_task]:
        num_partitions = math.ceil(
            sum(file.size for file in large_files) / bytes_per_task
        )
        lines_df = lines_df.union(read_lines(large_files).repartition(num_partitions))
    return lines_df


def measure_log_files(spark: SparkSession, files: Sequence[LogFile]) -> DataFrame:
    """Return line and byte counts per file name, with zeros for empty files."""
    date_by_name = {file.name: file.log_date for file in files}
    records = (
        {"file_name": name, "log_date": date} for name, date in date_by_name.items()
    )
    files_df = create_small_df(spark, records, schema_of("file_name", "log_date"))
    stats_df = file_inventory(read_log_files(spark, files))
    return files_df.join(stats_df, files_df.columns, "left").fillna(0)


def _create_stream_reader(
    spark: SparkSession, pattern: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
        # By default, a file delivered over a week after its modification time would be skipped.
        maxFileAge="36500d",
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_file_arrivals(
    spark: SparkSession, log_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_name`` of each new non-empty file without opening it."""
    reader = _create_stream_reader(spark, f"{_PLAIN_GLOB}*", files_per_batch).format(
        "binaryFile"
    )
    schema_ddl = "path string, modificationTime timestamp, length long, content binary"
    files_df = reader.schema(schema_ddl).load(log_dir)
    return files_df.select(substring_index("path", "/", -1).alias("file_name"))


def stream_log_lines(
    spark: SparkSession, log_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from new log files. Files must be delivered atomically, e.g. by a rename.

    Lines from gzip files are rebalanced because each file is decompressed by a single task.
    ``files_per_batch`` applies to plain and gzip files separately.
    """

    def read_stream(pattern: str) -> DataFrame:
        return _select_lines_with_file_name(
            _create_stream_reader(spark, pattern, files_per_batch).text(
                log_dir, lineSep="\n"
            )
        )

    return read_stream(_PLAIN_GLOB).union(
        rebalance_for_write(read_stream(_PLAIN_GLOB + GZIP_SUFFIX))
    )
