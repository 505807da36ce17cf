"""Streaming pipeline: validate, archive and load each new log file, then refresh the marts.

A date is validated across all of its files, so a new file triggers a reparse of every file in the
log directory for that date. Each step overwrites the date's previous output. The result is
therefore unaffected by arrival order or batch replays, and rows that cross midnight are not lost.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from logkiln.operators.audit import FAILED, GATE, MARTS
from logkiln.operators.parsing import extract_log_dates
from logkiln.plans import archiving, loading, modelling, staging
from logkiln.runtime import collect_distinct_periods
from logkiln.sources.audit_trail import AuditTrail
from logkiln.sources.log_files import find_log_files, first_file_name_by_date
from logkiln.sources.warehouse import Warehouse
from logkiln.streaming.runner import start_foreach_batch


def start_runs(
    warehouse: Warehouse, new_files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that runs the pipeline for the date of each new log ``file_name``.

    A date that fails the quality gate stays staged and does not block other dates. Its requests
    are unloaded even if its earlier files passed; rows already archived from them are retained.

    A date with fewer rows than previously loaded must be missing files. It is marked as failed
    and otherwise left unchanged, so that a late-arriving file cannot overwrite a full day.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if dates := set(collect_distinct_periods(extract_log_dates(batch), "log_date")):
            _run_dates(warehouse, dates)

    return start_foreach_batch(
        warehouse, "live_runs", new_files, process_batch, interval
    )


def _run_dates(warehouse: Warehouse, dates: Collection[dt.date]) -> None:
    files = find_log_files(
        warehouse.spark, warehouse.settings.require("log_dir"), among=dates
    )
    validation_results = staging.stage_and_validate(warehouse, files)
    audit = AuditTrail(warehouse, first_file_name_by_date(files))
    complete_dates = first_file_name_by_date(files).keys() - _reject_truncated_dates(
        validation_results, audit
    )
    valid_dates = complete_dates & {
        result.log_date for result in validation_results if result.passed
    }

    loading.unload_files(warehouse, complete_dates - valid_dates)
    if valid_dates:
        archiving.archive_days(warehouse, valid_dates, audit)
        loading.replace_files(warehouse, valid_dates, audit)
    with audit.step(MARTS, valid_dates):
        modelling.refresh_marts(warehouse, valid_dates)
    staging.drop_staged(warehouse, valid_dates)


def _reject_truncated_dates(
    validation_results: list[Row], audit: AuditTrail
) -> set[dt.date]:
    parsed = {result.log_date: result.parsed_lines for result in validation_results}
    loaded = {
        date: state.loaded_rows or 0 for date, state in audit.states(parsed).items()
    }
    truncated_dates = {
        date for date, row_count in loaded.items() if parsed[date] < row_count
    }
    with audit.step(GATE, truncated_dates) as entries:
        for date, entry in entries.items():
            entry.status = FAILED
            entry.error = (
                f"{parsed[date]} rows are left of {loaded[date]}; are files missing?"
            )
    return truncated_dates
