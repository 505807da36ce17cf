"""Idempotent strategies for loading staged batches into the request table.

==================  ========================================================================
``replace_days``    Overwrite each batch's UTC day. Used by the daily run.
``replace_files``   Overwrite only the rows previously loaded from the same file.
``append_missing``  Insert only the keys that are missing from the table.
``merge``           Upsert: insert missing keys and update existing rows.
``deliver``         Insert missing keys into the external database table instead.
==================  ========================================================================

All strategies read and write only the days affected by the batches, and quarantine rows that
exceed the table's length limits.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count

from logkiln.functions.clock import (
    DAY,
    day_of,
    event_date,
    hour_bits,
    collect_event_hours,
    decode_hour_bits,
    is_in_periods,
    time_bucket,
    within_hours,
)
from logkiln.functions.requests import fits, has_null_required_field
from logkiln.operators import keys
from logkiln.operators.audit import LOAD
from logkiln.operators.quality import split_by_length_limits
from logkiln.plans import modelling
from logkiln.runtime import (
    run_concurrently,
    rebalance_for_write,
    limit_split_size,
    tune_for_skewed_files,
    written_out,
)
from logkiln.schemas import KEY_COLUMNS, STORED_SCHEMA, STORED_COLUMNS
from logkiln.sources.audit_trail import AuditTrail
from logkiln.sources.tables import Table
from logkiln.sources.warehouse import REJECTED_ROWS, REQUESTS_BY_FILE, Warehouse

Dates = Collection[dt.date]


@dataclass(frozen=True)
class BatchStats:
    """Row counts per staged batch, and the event hours covered by valid rows."""

    row_counts: Counter[dt.date]
    hours: set[int]


def admit(warehouse: Warehouse, staged: DataFrame, dates: Dates) -> BatchStats:
    """Collect batch statistics for ``dates`` and quarantine rows that exceed a length limit."""
    grouped = staged.groupBy(
        "log_date", time_bucket("ts", DAY).alias("day"), fits().alias("fits")
    )
    with tune_for_skewed_files(warehouse.spark):
        group_stats = grouped.agg(count("*").alias("rows"), hour_bits()).collect()
    row_counts: Counter[dt.date] = Counter()
    for group in group_stats:
        row_counts[group.log_date] += group.rows

    quarantine = warehouse.table(REJECTED_ROWS)
    if dates_with_rejects := {
        group.log_date for group in group_stats if not group.fits
    }:
        _, rejected = split_by_length_limits(
            staged.filter(is_in_periods("log_date", dates_with_rejects))
        )
        quarantine.replace(dates, rejected)
    else:
        quarantine.drop(dates)
    hours = {
        hour
        for group in group_stats
        if group.fits
        for hour in decode_hour_bits(group.day, group.hour_bits)
    }
    return BatchStats(row_counts, hours)


def read_hours(table: Table, hours: Collection[int]) -> DataFrame:
    """Read a superset of the rows in ``hours`` from a table partitioned by UTC date of ``ts``."""
    return table.read(set(map(day_of, hours))).filter(within_hours(hours))


def insert_missing(table: Table, rows: DataFrame, hours: Collection[int]) -> None:
    """Append rows with new keys. ``rows`` must be unique by key and fall within ``hours``."""
    if hours:
        new_rows = rows.join(
            read_hours(table, hours).select(*KEY_COLUMNS),
            list(KEY_COLUMNS),
            "left_anti",
        )
        rebalanced = rebalance_for_write(
            new_rows.select("*", event_date()), "event_date"
        )
        table.append(
            rebalanced.sortWithinPartitions("event_date", "ts"), rebalance=False
        )


def replace_days(
    warehouse: Warehouse, dates: Dates | None = None, audit: AuditTrail | None = None
) -> set[dt.date]:
    """Overwrite each date's UTC day with its batch and return the affected days.

    All batches are loaded at once, with the same result as loading them in ascending date order. A
    requested date with no staged rows has its day cleared. If an external database is configured,
    the same changes are applied to its table.
    """
    return replace_days_from(warehouse, *_read_staged_batches(warehouse, dates), audit)


def replace_days_from(
    warehouse: Warehouse,
    dates: set[dt.date],
    batches: DataFrame,
    audit: AuditTrail | None,
) -> set[dt.date]:
    """Run ``replace_days`` on ``batches``, which may include later batches' rows for ``dates``."""
    if not dates:
        return set()
    table = warehouse.requests
    staged = batches.filter(is_in_periods("log_date", dates))
    replacement_rows, spillover_rows = keys.split_day_loads(
        batches.filter(fits()), dates
    )

    def overwrite_partitions() -> None:
        # For a single day, the shuffle by key already produces evenly sized files.
        table.replace(
            dates, replacement_rows.select("*", event_date()), rebalance=len(dates) > 1
        )

    with (audit or AuditTrail(warehouse)).step(LOAD, dates) as entries:
        validate_batches = partial(admit, warehouse, staged, dates)
        _, stats = run_concurrently(
            warehouse.spark, overwrite_partitions, validate_batches
        )
        spillover_hours = [hour for hour in stats.hours if day_of(hour) not in dates]
        insert_missing(table, spillover_rows, spillover_hours)
        if warehouse.settings.mirrors_requests:
            external_table = warehouse.external_table()
            external_table.delete_days(dates)
            external_table.insert_missing(replacement_rows.unionByName(spillover_rows))
        for entry in entries.values():
            entry.mysql_rows = stats.row_counts[entry.log_date]
    return dates | set(map(day_of, stats.hours))


def replace_files(
    warehouse: Warehouse, dates: Dates | None = None, audit: AuditTrail | None = None
) -> DataFrame:
    """Overwrite each log date in the table partitioned by source file, and return its rows.

    Rows that spill over midnight stay in their file's partition, so load order doesn't matter. The
    marts and reports read this table together with the request table and deduplicate by key.
    """
    dates, staged = _read_staged_batches(warehouse, dates)
    table = warehouse.table(REQUESTS_BY_FILE)
    overwrite_partitions = partial(
        table.replace,
        dates,
        _partition_batches_for_write(staged.filter(fits())),
        rebalance=False,
    )
    validate_batches = partial(admit, warehouse, staged, dates)
    with (audit or AuditTrail(warehouse)).step(LOAD, dates) as entries:
        modelling.mark_outdated(warehouse, _list_loaded_days(table, dates))
        with limit_split_size(warehouse.spark):
            _, stats = run_concurrently(
                warehouse.spark, overwrite_partitions, validate_batches
            )
        modelling.mark_outdated(warehouse, _list_loaded_days(table, dates))
        for entry in entries.values():
            entry.mysql_rows = stats.row_counts[entry.log_date]
    return table.read().select("log_date", *STORED_COLUMNS)


def _partition_batches_for_write(staged: DataFrame) -> DataFrame:
    """Deduplicate each batch, add ``event_date`` and partition the rows for writing.

    Staged files are already well sized, so unique rows on their batch's log date are written by the
    task that reads them. Only duplicate candidates and rows from other days are shuffled.
    """
    unique_rows, duplicate_candidates = keys.split_duplicate_candidates(
        staged.select("*", event_date()), ("log_date", *KEY_COLUMNS)
    )
    is_on_log_date = col("event_date").eqNullSafe(col("log_date"))
    rows_to_shuffle = unique_rows.filter(~is_on_log_date).union(
        duplicate_candidates.distinct()
    )
    return unique_rows.filter(is_on_log_date).union(
        rebalance_for_write(rows_to_shuffle, *REQUESTS_BY_FILE.partition_by)
    )


def unload_files(warehouse: Warehouse, dates: Dates) -> None:
    """Drop the partitions that ``replace_files`` loaded for the given dates."""
    table = warehouse.table(REQUESTS_BY_FILE)
    modelling.mark_outdated(warehouse, _list_loaded_days(table, dates))
    table.drop(dates)


def _list_loaded_days(requests_by_file: Table, dates: Dates) -> set[dt.date]:
    return {dt.date.fromisoformat(day) for _, day in requests_by_file.folders(dates)}


def append_missing(warehouse: Warehouse, dates: Dates | None = None) -> None:
    """Insert missing keys, each from its earliest batch. Existing rows are never updated."""
    dates, staged = _read_staged_batches(warehouse, dates)
    hours = admit(warehouse, staged, dates).hours
    insert_missing(
        warehouse.requests, keys.get_earliest_per_key(staged.filter(fits())), hours
    )


def import_history(warehouse: Warehouse, requests: DataFrame) -> None:
    """Import requests from a previous installation, inserting only missing keys.

    Columns are matched by name. Nothing is inserted if any row violates the table's constraints.
    """
    rows = requests.select(*STORED_COLUMNS).to(STORED_SCHEMA)
    if invalid_count := rows.filter(has_null_required_field() | ~fits()).count():
        raise ValueError(
            f"{invalid_count} row(s) lack a required value or hold an over-long one"
        )
    deduplicated = keys.get_earliest_per_key(rows.withColumn("log_date", event_date()))
    insert_missing(warehouse.requests, deduplicated, collect_event_hours(rows))


def merge(warehouse: Warehouse, dates: Dates | None = None) -> DataFrame:
    """Upsert each key from its latest batch and return the changed rows.

    Only days with updates are rewritten; insert-only days are appended to. Existing marts are
    refreshed for all affected days.
    """
    dates, staged = _read_staged_batches(warehouse, dates)
    table = warehouse.requests
    stored = read_hours(table, admit(warehouse, staged, dates).hours)
    changes = keys.detect_merge_changes(staged.filter(fits()), stored)
    with tune_for_skewed_files(warehouse.spark):
        changes = written_out(changes.select("*", event_date()))
    any_updated = bool_or(col("merge_action") == "updated")
    changed_days = changes.groupBy("event_date").agg(any_updated).collect()
    updated_days = [day for day, has_updates in changed_days if has_updates]
    is_on_updated_day = is_in_periods("event_date", updated_days)
    modelling.mark_outdated(warehouse, [day for day, _ in changed_days])
    if updated_days:
        table.upsert(updated_days, changes.filter(is_on_updated_day), KEY_COLUMNS)
    if len(updated_days) < len(changed_days):
        table.append(changes.filter(~is_on_updated_day))
    modelling.refresh_outdated(warehouse)
    return changes.drop("event_date")


def deliver(warehouse: Warehouse, dates: Dates | None = None) -> DataFrame:
    """Insert each missing key's earliest row into the external table and return its contents."""
    dates, staged = _read_staged_batches(warehouse, dates)
    valid, rejected = split_by_length_limits(staged)
    external_table = warehouse.external_table()
    quarantine = warehouse.table(REJECTED_ROWS)
    run_concurrently(
        warehouse.spark,
        partial(external_table.insert_missing, keys.get_earliest_per_key(valid)),
        partial(quarantine.replace, dates, rejected),
    )
    return external_table.read()


def _read_staged_batches(
    warehouse: Warehouse, dates: Dates | None
) -> tuple[set[dt.date], DataFrame]:
    """Return the given dates (default: all staged dates) and their staged rows."""
    dates = set(warehouse.staged_dates() if dates is None else dates)
    return dates, warehouse.staged_rows(dates)
