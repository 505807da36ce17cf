"""Parse log files into the staging area and manage the staged data."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, hour, lit, when

from logkiln.operators import parsing, quality
from logkiln.operators.audit import FAILED, GATE, PARSE
from logkiln.runtime import rebalance_for_write, tune_for_skewed_write, create_small_df
from logkiln.schemas import STAGED_COLUMNS, schema_of
from logkiln.sources.audit_trail import AuditEntry, AuditTrail
from logkiln.sources.dated_folders import from_partition_layout, to_partition_layout
from logkiln.sources.log_files import LogFile, first_file_name_by_date, read_log_files
from logkiln.sources.warehouse import (
    STAGING,
    STAGING_BY_HOUR,
    UNPARSED_LINES,
    Warehouse,
)

_LINE_COUNTS_SCHEMA = schema_of("log_date", "raw_lines", "parsed_lines")
_TEXT_PER_SHUFFLE_BYTE = 3


def stage_rows(
    warehouse: Warehouse, parsed_df: DataFrame, dates: Collection[dt.date]
) -> None:
    """Overwrite the staging partitions for ``dates`` with already parsed rows."""
    _drop_compacted(warehouse, dates)
    warehouse.table(STAGING).replace(dates, to_partition_layout(parsed_df))


def stage_files(warehouse: Warehouse, files: Sequence[LogFile]) -> DataFrame:
    """Parse files and overwrite the staging partitions for their dates.

    Returns ``raw_lines`` (counted lines) and ``parsed_lines`` per date, computed in the same pass.
    Unparsed lines are kept through the shuffle so that the metrics are collected in the write
    stage. Only there does Spark apply each task's metrics exactly once, regardless of retries.
    """
    dates = list(first_file_name_by_date(files))
    if not dates:
        return create_small_df(warehouse.spark, [], _LINE_COUNTS_SCHEMA)
    lines = parsing.extract_timestamps(read_log_files(warehouse.spark, files))
    counted_df = parsing.with_request_fields(lines.filter("counted")).select(
        *STAGED_COLUMNS
    )
    staging_df = rebalance_for_write(
        to_partition_layout(counted_df), *STAGING.partition_by
    )

    is_parsed = col("ts").isNotNull()
    observation = Observation()
    staging_df = staging_df.observe(
        observation,
        _count_rows_per_date(is_parsed, len(dates)).alias("parsed"),
        _count_rows_per_date(~is_parsed, len(dates)).alias("lost"),
    )
    shuffle_bytes = sum(file.text_size for file in files) // _TEXT_PER_SHUFFLE_BYTE
    _drop_compacted(warehouse, dates)
    with tune_for_skewed_write(warehouse.spark, shuffle_bytes):
        warehouse.table(STAGING).replace(
            dates, staging_df.filter(is_parsed), rebalance=False
        )

    parsed, lost = (
        Counter(dict(observation.get[metric])) for metric in ("parsed", "lost")
    )
    line_counts = (
        {
            "log_date": date,
            "raw_lines": parsed[date] + lost[date],
            "parsed_lines": parsed[date],
        }
        for date in dates
    )
    return create_small_df(warehouse.spark, line_counts, _LINE_COUNTS_SCHEMA)


def _count_rows_per_date(condition: Column, num_dates: int) -> Column:
    """Compute ``(date, count)`` pairs in one aggregate, since observations don't support grouping.

    The sketch has capacity for every date plus null, so it never evicts and its counts are exact.
    """
    capacity = lit(num_dates + 1)
    return call_function(
        "approx_top_k", when(condition, col("date")), capacity, capacity
    )


def stage_and_validate(warehouse: Warehouse, files: Sequence[LogFile]) -> list[Row]:
    """Stage the files, apply the quality gate per date, then record and return the results."""
    file_names = first_file_name_by_date(files)
    max_loss_pct = warehouse.settings.max_loss_pct
    with AuditTrail(warehouse, file_names).step(PARSE, file_names) as entries:
        results = quality.check_parse_loss(
            stage_files(warehouse, files), max_loss_pct
        ).collect()
        _record_gate_results(entries, results, max_loss_pct)
    return results


def validate_lines(warehouse: Warehouse, lines: DataFrame) -> list[Row]:
    """Apply the quality gate to each date in ``lines`` without staging, and record the results."""
    max_loss_pct = warehouse.settings.max_loss_pct
    files_df = parsing.extract_log_dates(lines.select("file_name").distinct())
    file_names = dict(files_df.groupBy("log_date").agg(F.min("file_name")).collect())
    with AuditTrail(warehouse, file_names).step(PARSE, file_names) as entries:
        results = quality.check_parse_loss(
            quality.count_lines_by_date(lines), max_loss_pct
        ).collect()
        _record_gate_results(entries, results, max_loss_pct)
    return results


def _record_gate_results(
    entries: dict[dt.date, AuditEntry], results: Iterable[Row], max_loss_pct: float
) -> None:
    for result in results:
        entry = entries[result.log_date]
        entry.raw_lines, entry.parsed_lines = result.raw_lines, result.parsed_lines
        if not result.passed:
            entry.step, entry.status = GATE, FAILED
            entry.error = quality.format_loss_message(result, max_loss_pct)


def list_loadable_dates(warehouse: Warehouse) -> list[dt.date]:
    """Return the staged dates, excluding those that need reparsing according to the audit trail."""
    dates = warehouse.staged_dates()
    states = AuditTrail(warehouse).states(dates)
    return [
        date for date in dates if date not in states or states[date].next_step != PARSE
    ]


def quarantine_unparsed(warehouse: Warehouse, files: Sequence[LogFile]) -> DataFrame:
    """Quarantine and return the files' unparsed lines, to help diagnose a quality gate failure."""
    dates = first_file_name_by_date(files).keys()
    lines = read_log_files(warehouse.spark, files)
    quarantine = warehouse.table(UNPARSED_LINES)
    quarantine.replace(dates, parsing.unparsed(lines, "file_name"))
    return quarantine.read(dates)


def compact_by_hour(
    warehouse: Warehouse, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Rewrite staged dates partitioned by hour of day, and return the compacted rows.

    Status is heavily skewed, so most status partitions are tiny, whereas hourly ones are balanced.
    Loads and reports read the compacted copy until its date is restaged or dropped.
    """
    dates = warehouse.staged_dates(dates)
    staged_df = warehouse.table(STAGING).read(dates).withColumn("hour", hour("ts"))
    compacted = warehouse.table(STAGING_BY_HOUR)
    compacted.replace(dates, staged_df)
    return from_partition_layout(compacted.read(dates), col("hour").alias("event_hour"))


def _drop_compacted(warehouse: Warehouse, dates: Collection[dt.date]) -> None:
    for table in warehouse.existing(STAGING_BY_HOUR):
        table.drop(dates)


def discard_staged(warehouse: Warehouse, dates: Collection[dt.date]) -> None:
    _drop_compacted(warehouse, dates)
    warehouse.table(STAGING).drop(dates)


def drop_staged(warehouse: Warehouse, dates: Collection[dt.date]) -> list[dt.date]:
    """Drop dates from staging unless ``keep_staged`` is set, and return the dropped dates."""
    dropped = [] if warehouse.settings.keep_staged else warehouse.staged_dates(dates)
    discard_staged(warehouse, dropped)
    return dropped


def clean_up(warehouse: Warehouse) -> list[dt.date]:
    """Drop the staged dates whose run has finished; the others are still needed to resume."""
    return drop_staged(
        warehouse, AuditTrail(warehouse).finished(warehouse.staged_dates())
    )
