"""Copy staged dates to the archive, which can be on any file system that Spark can write to.

Each date partition holds exactly that date's rows, so any Parquet reader can use it. New files are
appended to it. A status partition whose rows have changed is overwritten through an external table
over the archive. Dates that aren't being archived are never modified.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    split,
    struct,
    substring_index,
    when,
)

from logkiln.functions.requests import content_hash
from logkiln.operators.audit import ARCHIVE
from logkiln.operators.keys import join_null_safe
from logkiln.operators.quality import checksum, compare_checksums
from logkiln.runtime import (
    collect_distinct_periods,
    limit_split_size,
    tune_for_skewed_files,
    written_out,
)
from logkiln.schemas import schema_of
from logkiln.sources.audit_trail import AuditTrail
from logkiln.sources.dated_folders import (
    date_partition_path,
    list_partition_dates,
    read_date_partitions,
    scan_dated_folders,
)
from logkiln.sources.filesystem import list_parquet_files
from logkiln.sources.tables import (
    PARQUET_OPTIONS,
    Table,
    TableSpec,
    collect_partitions,
    partition_predicate,
)
from logkiln.sources.warehouse import STAGING, Warehouse

_FOLDER = STAGING.partition_by


def archive_days(
    warehouse: Warehouse,
    dates: Collection[dt.date] | None = None,
    audit: AuditTrail | None = None,
) -> None:
    """Archive the given staged dates (default: all) and record their paths in the audit trail.

    Does nothing if ``skip_archive`` is set.
    """
    if warehouse.settings.skip_archive:
        return
    root = _archive_root(warehouse)
    dates = warehouse.staged_dates() if dates is None else dates
    with (audit or AuditTrail(warehouse)).step(ARCHIVE, dates) as entries:
        sync_archive(warehouse, dates)
        for entry in entries.values():
            entry.gcs_path = date_partition_path(root, entry.log_date)


def sync_archive(warehouse: Warehouse, dates: Collection[dt.date]) -> None:
    """Incrementally sync ``dates`` from the staging area to the archive.

    Dates that aren't staged are skipped, so a staging cleanup never removes an archived day.
    """
    dates = set(warehouse.staged_dates(dates))
    archived_dates = list_archived_dates(warehouse, dates)
    with tune_for_skewed_files(warehouse.spark), limit_split_size(warehouse.spark):
        if archived_dates and (
            candidate_dates := _find_possibly_stale_dates(warehouse, archived_dates)
        ):
            _sync_changed_partitions(warehouse, candidate_dates)
        if dates - archived_dates:
            _append_to_archive(
                warehouse, _scan_staged(warehouse, dates - archived_dates)
            )


def read_archive(
    warehouse: Warehouse, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Read the archived rows for the given dates (default: all) with the staged row schema."""
    return read_date_partitions(
        warehouse.spark, _archive_root(warehouse), list_archived_dates(warehouse, dates)
    )


def list_archived_dates(
    warehouse: Warehouse, among: Collection[dt.date] | None = None
) -> set[dt.date]:
    dates = list_partition_dates(warehouse.spark, _archive_root(warehouse))
    return {date for date in dates if among is None or date in among}


def verify_archive(
    warehouse: Warehouse, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Check whether the archive exactly matches staging for the given dates (default: all)."""
    dates = warehouse.staged_dates(dates)
    comparison = compare_checksums(
        warehouse.staged_rows(dates), read_archive(warehouse, dates)
    )
    return comparison.toDF("log_date", "staged_rows", "archived_rows", "identical")


def archive_table(warehouse: Warehouse) -> Table:
    """Return an external table over the archive, used to overwrite status partitions.

    Dropping the table leaves the files in place. Its name includes a hash of the root, so writes
    can't go to the old root after a config change. ``status`` is a string because a write can't
    target the null partition of a numeric column.
    """
    root = _archive_root(warehouse)
    name = f"archive_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    schema = schema_of(*STAGING.columns[:-1]).add("status", "string")
    return warehouse.table(TableSpec(name, schema, _FOLDER, location=root))


def _find_possibly_stale_dates(
    warehouse: Warehouse, dates: Collection[dt.date]
) -> list[dt.date]:
    """Find dates where a partition differs in size or is newer in staging, using only listings."""

    def list_files(root: str, sign: int) -> DataFrame:
        files = list_parquet_files(
            warehouse.spark, root, *(date_partition_path(root, date) for date in dates)
        )
        partition = F.slice(split("path", "/"), -len(_FOLDER) - 1, len(_FOLDER))
        return files.select(partition, "length", "modificationTime", lit(sign))

    files = list_files(warehouse.staging_root, 1).union(
        list_files(_archive_root(warehouse), -1)
    )
    by_partition = files.toDF("folder", "size", "time", "side").groupBy("folder")
    size_differs = F.sum(col("side") * col("size")) != 0
    is_staging_newer = F.max(struct("time", "side"))["side"] > 0
    candidates = by_partition.agg(
        (size_differs | is_staging_newer).alias("in_doubt")
    ).filter("in_doubt")
    return collect_distinct_periods(
        candidates, substring_index(col("folder")[0], "=", -1).cast("date")
    )


def _sync_changed_partitions(warehouse: Warehouse, dates: Collection[dt.date]) -> None:
    """Append to partitions that differ only by new files, and overwrite other changed ones."""
    staged = _scan_staged(warehouse, dates)
    changed = written_out(_find_changed_partitions(warehouse, dates))
    if not (append_only := changed.filter("has_grown")).isEmpty():
        with_mtime = staged.withColumn("time", col("_metadata.file_modification_time"))
        rows = join_null_safe(with_mtime, broadcast(append_only), _FOLDER, "inner")
        _append_to_archive(warehouse, rows.filter(col("time") > col("archived_at")))
    if partitions := collect_partitions(changed.filter("NOT has_grown"), STAGING):
        rows = staged.filter(partition_predicate(STAGING, partitions))
        archive_table(warehouse).replace_folders(partitions, rows, rebalance=False)


def _find_changed_partitions(
    warehouse: Warehouse, dates: Collection[dt.date]
) -> DataFrame:
    """Return one row per (date, status) partition that differs between staging and the archive.

    ``has_grown`` is true if the archive holds exactly the rows staged up to ``archived_at``.
    """

    def compute_checksums(root: str, sign: int) -> DataFrame:
        rows = scan_dated_folders(warehouse.spark, root, dates)
        return rows.groupBy(
            *_FOLDER, col("_metadata.file_modification_time").alias("time")
        ).agg(
            (sign * count("*")).alias("rows"),
            (sign * checksum(content_hash())).alias("checksum"),
        )

    def totals_match(condition: Column) -> Column:
        count_diff, checksum_diff = (
            F.sum(when(condition, col(name))) for name in ("rows", "checksum")
        )
        return count_diff.eqNullSafe(0) & checksum_diff.eqNullSafe(0)

    mtime = col("time")
    archived_at = F.max(when(col("rows") < 0, mtime)).over(Window.partitionBy(*_FOLDER))
    return (
        compute_checksums(warehouse.staging_root, 1)
        .union(compute_checksums(_archive_root(warehouse), -1))
        .withColumn("archived_at", archived_at)
        .groupBy(*_FOLDER, "archived_at")
        .agg(
            totals_match(lit(True)).alias("is_equal"),
            totals_match(mtime <= col("archived_at")).alias("has_grown"),
        )
        .filter("NOT is_equal")
    )


def _scan_staged(warehouse: Warehouse, dates: Collection[dt.date]) -> DataFrame:
    return scan_dated_folders(warehouse.spark, warehouse.staging_root, dates)


def _append_to_archive(warehouse: Warehouse, rows: DataFrame) -> None:
    """Append rows to the archive without a shuffle, since staged files are already well sized."""
    writer = rows.select(*STAGING.columns).write.options(**PARQUET_OPTIONS)
    writer.parquet(_archive_root(warehouse), mode="append", partitionBy=list(_FOLDER))


def _archive_root(warehouse: Warehouse) -> str:
    return warehouse.settings.require("archive_root")
