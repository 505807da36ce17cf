"""Registry of CLI reports and the readers that load their inputs from the warehouse."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logkiln.learning import anomalies, segments, templates
from logkiln.operators import audit, keys, marts, parsing, quality, sessions
from logkiln.reports import clients, errors, estimates, navigation, traffic
from logkiln.schemas import STORED_COLUMNS
from logkiln.sources import log_files
from logkiln.sources.audit_trail import AuditTrail
from logkiln.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Period:
    """Warehouse data from ``first`` to ``last`` inclusive. Dates outside the range are not read."""

    warehouse: Warehouse
    first: dt.date = dt.date.min
    last: dt.date = dt.date.max

    def files(self) -> list[log_files.LogFile]:
        log_dir = self.warehouse.settings.require("log_dir")
        return log_files.find_log_files(
            self.warehouse.spark, log_dir, self.first, self.last
        )

    def inventory(self) -> DataFrame:
        return log_files.measure_log_files(self.warehouse.spark, self.files())

    def lines(self) -> DataFrame:
        return log_files.read_log_files(self.warehouse.spark, self.files())

    def unparsed(self) -> DataFrame:
        return parsing.unparsed(self.lines())

    def staged(self) -> DataFrame:
        return self._within(self.warehouse.staged_rows(), "log_date")

    def requests(self) -> DataFrame:
        return self._within(self.warehouse.dated_requests(), "event_date").select(
            *STORED_COLUMNS
        )

    def address_sketches(self) -> DataFrame:
        return estimates.build_hourly_ip_sketches(self.requests())

    def audit_rows(self) -> DataFrame:
        return self._within(AuditTrail(self.warehouse).read(), "log_date")

    def _within(self, df: DataFrame, date_column: str) -> DataFrame:
        return df.filter(df[date_column].between(str(self.first), str(self.last)))


# Maps each report name to its compute function, followed by its input readers.
REPORTS = {
    "files": (lambda inventory_df: inventory_df, Period.inventory),
    "calendar": (quality.delivery_calendar, Period.inventory),
    "funnel": (quality.funnel, Period.lines),
    "line-templates": (templates.learn_templates, Period.unparsed),
    "broken-links": (errors.broken_links, Period.lines),
    "deliveries": (keys.deliveries, Period.staged),
    "field-gaps": (quality.field_gaps, Period.staged),
    "spillover": (keys.spillover, Period.staged),
    "differences": (keys.differences, Period.staged, Period.requests),
    "runs": (audit.resume_points, Period.audit_rows),
    "reconcile": (audit.reconcile, Period.audit_rows, Period.requests),
    "violations": (quality.table_violations, Period.requests),
    "rollup": (traffic.rollup, Period.requests),
    "top-paths": (traffic.top_paths, Period.requests),
    "agents": (traffic.agent_shares, Period.requests),
    "routes": (traffic.routes, Period.requests),
    "gaps": (traffic.gaps, Period.requests),
    "errors": (errors.ranked, Period.requests),
    "errors-folded": (marts.daily_errors_folded, Period.requests),
    "spikes": (errors.spikes, Period.requests),
    "outages": (errors.outages, Period.requests),
    "new-errors": (errors.new_errors, Period.requests),
    "recoveries": (errors.recoveries, Period.requests),
    "top-clients": (clients.top_clients, Period.requests),
    "rolling-addresses": (clients.rolling_addresses, Period.requests),
    "retention": (clients.weekly_retention, Period.requests),
    "peak-rates": (clients.peak_rates, Period.requests),
    "sessions": (sessions.sessions, Period.requests),
    "transitions": (navigation.transitions, Period.requests),
    "page-ranks": (navigation.page_ranks, Period.requests),
    "click-depths": (navigation.click_depths, Period.requests),
    "scanner-groups": (navigation.scanner_groups, Period.requests),
    "address-estimates": (estimates.address_estimates, Period.address_sketches),
    "size-quantiles": (estimates.size_quantiles, Period.requests),
    "heavy-hitters": (estimates.heavy_hitters, Period.requests),
    "sample": (estimates.stratified_sample, Period.requests),
    "segments": (segments.segment, Period.requests),
    "anomalies": (anomalies.unusual_clients, Period.requests),
}


def compute_report(name: str, period: Period) -> DataFrame:
    compute, *readers = REPORTS[name]
    return compute(*(read(period) for read in readers))
