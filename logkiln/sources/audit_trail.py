"""The append-only audit trail: one row per log date and step."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from logkiln.functions.clock import is_in_periods
from logkiln.functions.line_format import FILE_PREFIX
from logkiln.operators.audit import FAILED, SUCCESS, get_run_states
from logkiln.runtime import create_small_df
from logkiln.sources.warehouse import AUDIT, Warehouse

logger = logging.getLogger(__name__)


@dataclass
class AuditEntry:
    log_date: dt.date
    filename: str
    step: str
    status: str = SUCCESS
    raw_lines: int | None = None
    parsed_lines: int | None = None
    gcs_path: str | None = None
    mysql_rows: int | None = None
    error: str | None = None


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


class AuditTrail:
    """Reads and appends to a warehouse's audit table.

    ``filenames`` maps log dates to source file names, overriding the default uncompressed name.
    """

    def __init__(
        self, warehouse: Warehouse, filenames: Mapping[dt.date, str] | None = None
    ):
        self._table = warehouse.table(AUDIT)
        self._filenames = filenames or {}

    def read(self) -> DataFrame:
        return self._table.read()

    def states(self, dates: Iterable[dt.date] | None = None) -> dict[dt.date, Row]:
        """Return the ``get_run_states`` row per audited date, optionally filtered to ``dates``."""
        audit_df = self.read()
        if dates is not None:
            audit_df = audit_df.filter(is_in_periods("log_date", list(dates)))
        return {row.log_date: row for row in get_run_states(audit_df).collect()}

    def finished(self, dates: Iterable[dt.date]) -> set[dt.date]:
        return {
            date
            for date, state in self.states(dates).items()
            if state.next_step is None
        }

    @contextmanager
    def step(
        self, step: str, dates: Iterable[dt.date]
    ) -> Iterator[dict[dt.date, AuditEntry]]:
        """Record the ``with`` block as one step of each date's run.

        The block may update the yielded entries. If it raises, those updates are discarded and
        the step is recorded as failed.
        """
        initial_entries = [
            AuditEntry(date, self._filename(date), step) for date in sorted(dates)
        ]
        entries = {entry.log_date: replace(entry) for entry in initial_entries}
        started_at = utc_now()
        logger.info("Step '%s' starts for %d date(s)", step, len(initial_entries))
        try:
            yield entries
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            failed_entries = [
                replace(entry, status=FAILED, error=message)
                for entry in initial_entries
            ]
            self._append(failed_entries, started_at)
            raise
        self._append(list(entries.values()), started_at)

    def _filename(self, log_date: dt.date) -> str:
        return self._filenames.get(log_date, f"{FILE_PREFIX}{log_date:%Y%m%d}")

    def _append(self, entries: list[AuditEntry], started_at: dt.datetime) -> None:
        """Append the entries as a single file so that the write is atomic."""
        if not entries:
            return
        (last_id,) = self.read().select("id").orderBy(desc("id")).first() or (0,)
        timestamps = {"started_at": started_at, "finished_at": utc_now()}
        rows = (
            {"id": entry_id, **asdict(entry), **timestamps}
            for entry_id, entry in enumerate(entries, start=last_id + 1)
        )
        entries_df = create_small_df(self._table.spark, rows, AUDIT.schema)
        self._table.append(entries_df.coalesce(1), rebalance=False)
