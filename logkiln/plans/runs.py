"""End-to-end pipeline runs: parse, validate, archive, load, build the marts and clean up.

Each step processes all dates in one batch, so a month takes as many Spark jobs as a day. Steps
are idempotent and write one audit row per date, which allows an interrupted run to be resumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row

from logkiln.functions.clock import within_days
from logkiln.operators.audit import ARCHIVE, LOAD, MARTS, stored_rows_per_day
from logkiln.operators.quality import ParseLossError, format_loss_message
from logkiln.plans import archiving, loading, modelling, staging
from logkiln.runtime import create_small_df
from logkiln.schemas import schema_of
from logkiln.sources.audit_trail import AuditTrail
from logkiln.sources.log_files import (
    LogFile,
    MissingLogError,
    await_log_files,
    find_log_dates,
    find_log_files,
    first_file_name_by_date,
)
from logkiln.sources.warehouse import Warehouse

_OUTCOME_SCHEMA = schema_of("log_date", "outcome", "raw_lines", "parsed_lines")


def run_day(
    warehouse: Warehouse, log_date: dt.date, wait_seconds: float = 0
) -> DataFrame:
    """Run the full pipeline for one date and return the run report.

    Raises ``MissingLogError`` if no file appears within ``wait_seconds``, and ``ParseLossError``
    if the date fails the quality gate. In both cases the archive and request table are unchanged.
    """
    log_dir = warehouse.settings.require("log_dir")
    files = await_log_files(warehouse.spark, log_dir, log_date, wait_seconds)
    (result,) = _run_files(warehouse, files)
    if not result.passed:
        raise ParseLossError(
            format_loss_message(result, warehouse.settings.max_loss_pct)
        )
    return _build_run_report(warehouse, [result])


def backfill(warehouse: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Process every date from ``start`` to ``end`` that has a file, regardless of earlier runs."""
    if start > end:
        raise ValueError(f"The range {start} to {end} is empty")
    files = find_log_files(
        warehouse.spark, warehouse.settings.require("log_dir"), start, end
    )
    return _build_run_report(warehouse, _run_files(warehouse, files))


def catch_up(warehouse: Warehouse) -> DataFrame:
    """Process every date that has a file and is not marked as finished in the audit trail."""
    spark = warehouse.spark
    log_dir = warehouse.settings.require("log_dir")
    dates = find_log_dates(spark, log_dir)
    finished = AuditTrail(warehouse).finished(dates)
    gate_results = _run_files(
        warehouse, find_log_files(spark, log_dir, among=dates - finished)
    )
    return _build_run_report(warehouse, gate_results, skipped=finished)


def resume(warehouse: Warehouse) -> list[dt.date]:
    """Resume each staged date's interrupted run from its first incomplete step.

    Dates that never passed the quality gate need their raw files and are skipped. Returns the
    resumed dates.
    """
    states = AuditTrail(warehouse).states(warehouse.staged_dates())
    pending = {
        date
        for date, state in states.items()
        if state.next_step in (ARCHIVE, LOAD, MARTS)
    }
    loaded = {date for date in pending if states[date].next_step == MARTS}
    unarchived = {date for date in pending if not states[date].archived}
    audit = AuditTrail(
        warehouse, {date: state.filename for date, state in states.items()}
    )
    if pending:
        archiving.archive_days(warehouse, unarchived - loaded, audit)
        if not warehouse.settings.skip_archive:
            # Not audited: an archive entry after the load would reset the run to the load step.
            archiving.sync_archive(warehouse, unarchived & loaded)
        loading.replace_days(warehouse, pending - loaded, audit)
        modelling.finish_runs(warehouse, pending, audit)
    staging.clean_up(warehouse)
    return sorted(pending)


def restore(warehouse: Warehouse, dates: Collection[dt.date] | None = None) -> None:
    """Reload the given dates (default: all) from the archive when the raw files are unavailable.

    Late-arriving rows are archived under later dates, so those are scanned too. To recover from an
    interrupted restore, rerun it. Staged data for the dates is discarded first; otherwise a resume
    could mistake it for the restored rows and archive it.
    """
    archived = archiving.list_archived_dates(warehouse)
    dates = archived if dates is None else set(dates)
    if missing := dates - archived:
        raise MissingLogError(
            f"Not in the archive: {', '.join(map(str, sorted(missing)))}"
        )
    staging.discard_staged(warehouse, dates)
    start = min(dates, default=dt.date.max)
    later_df = archiving.read_archive(
        warehouse, {day for day in archived - dates if day > start}
    )
    late_rows = later_df.filter(within_days(dates))
    audit = AuditTrail(warehouse)
    archived_rows = archiving.read_archive(warehouse, dates)
    days = loading.replace_days_from(
        warehouse, dates, archived_rows.union(late_rows), audit
    )
    modelling.finish_runs(warehouse, dates, audit, days)


def _run_files(warehouse: Warehouse, files: Sequence[LogFile]) -> list[Row]:
    """Run all steps on the files. Dates failing the quality gate stay staged; the rest proceed."""
    gate_results = staging.stage_and_validate(warehouse, files)
    if passed_dates := [result.log_date for result in gate_results if result.passed]:
        audit = AuditTrail(warehouse, first_file_name_by_date(files))
        archiving.archive_days(warehouse, passed_dates, audit)
        days = loading.replace_days(warehouse, passed_dates, audit)
        modelling.finish_runs(warehouse, passed_dates, audit, days)
        staging.drop_staged(warehouse, passed_dates)
    return gate_results


def _build_run_report(
    warehouse: Warehouse, gate_results: Sequence[Row], skipped: Collection[dt.date] = ()
) -> DataFrame:
    """Return each date's outcome and its current row count in the request table."""
    outcomes = [{"log_date": date, "outcome": "skipped"} for date in skipped]
    outcomes += [
        {**result.asDict(), "outcome": "loaded" if result.passed else "failed"}
        for result in gate_results
    ]
    row_counts = stored_rows_per_day(
        warehouse.requests.read([row["log_date"] for row in outcomes])
    )
    return (
        create_small_df(warehouse.spark, outcomes, _OUTCOME_SCHEMA)
        .join(row_counts, "log_date", "left")
        .fillna({"stored_rows": 0})
    )
