"""Compact the small files that late-arriving rows and streams leave in date-partitioned tables."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from logkiln.runtime import checkpoint, collect_distinct_periods
from logkiln.sources.filesystem import list_parquet_files
from logkiln.sources.tables import Table
from logkiln.sources.warehouse import Warehouse

MAX_SMALL_FILES = 16

# Well below the file size that compaction produces, so a day isn't compacted repeatedly.
_SMALL_FILE_BYTES = 4 * 1024 * 1024


def find_fragmented_days(
    table: Table, days: Collection, max_small_files: int
) -> list[dt.date]:
    """Return the ``days`` that have a partition with too many small files, using only listings.

    A partition is skipped if it has at most ``max_small_files`` small files, or fewer small files
    than large ones, because rewriting it would cost more than it saves.
    """
    if not days:
        return []
    date_col = table.spec.partition_by[0]
    paths = (f"{table.location}/{date_col}={day}" for day in days)
    small_file_count = count_if(col("length") < _SMALL_FILE_BYTES)
    is_fragmented = (small_file_count > max_small_files) & (
        2 * small_file_count >= count("*")
    )
    files = list_parquet_files(table.spark, table.location, *paths).groupBy(
        *table.spec.partition_by
    )
    return collect_distinct_periods(
        files.agg(is_fragmented.alias("is_scattered")).filter("is_scattered"), date_col
    )


def compact(
    table: Table, days: Collection, max_small_files: int = MAX_SMALL_FILES
) -> None:
    """Rewrite the days returned by ``find_fragmented_days`` without changing their data."""
    if fragmented_days := find_fragmented_days(table, days, max_small_files):
        table.replace(fragmented_days, table.read(fragmented_days))


def compact_requests(
    warehouse: Warehouse, max_small_files: int = MAX_SMALL_FILES
) -> DataFrame:
    """Compact the request table and return before/after row and file counts per rewritten day."""
    table = warehouse.requests
    days = find_fragmented_days(table, table.partitions(), max_small_files)

    def count_rows_and_files(suffix: str) -> DataFrame:
        rows_per_file = (
            table.read(days).groupBy("event_date", "_metadata.file_path").count()
        )
        totals = F.sum("count").alias(f"rows_{suffix}"), count("*").alias(
            f"files_{suffix}"
        )
        return rows_per_file.groupBy("event_date").agg(*totals)

    counts_before = checkpoint(count_rows_and_files("before"))
    compact(table, days, max_small_files)
    return counts_before.join(count_rows_and_files("after"), "event_date")
