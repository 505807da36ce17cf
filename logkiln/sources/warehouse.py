"""The catalog database that holds a deployment's tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from logkiln import schemas
from logkiln.functions.clock import is_in_periods
from logkiln.operators.keys import get_earliest_per_key, split_duplicate_candidates
from logkiln.schemas import (
    KEY_COLUMNS,
    PARSED_COLUMNS,
    STAGED_COLUMNS,
    STORED_COLUMNS,
    schema_of,
)
from logkiln.settings import Settings
from logkiln.sources.dated_folders import from_partition_layout, read_date_partitions
from logkiln.sources.external import ExternalMart, ExternalTable
from logkiln.sources.tables import Table, TableSpec, validate_identifier
from logkiln.sources.views import build_dedup_sql

STAGING = TableSpec("staged", schema_of(*PARSED_COLUMNS, "date"), ("date", "status"))
STAGING_BY_HOUR = TableSpec(
    "staged_by_hour", schema_of(*PARSED_COLUMNS, "date", "hour"), ("date", "hour")
)
REQUESTS = TableSpec(
    "stg_access_log", schema_of(*STORED_COLUMNS, "event_date"), ("event_date",)
)
REQUESTS_BY_FILE = TableSpec(
    "requests_by_file",
    schema_of("log_date", *STORED_COLUMNS, "event_date"),
    ("log_date", "event_date"),
)
REJECTED_ROWS = TableSpec(
    "rejected_rows",
    schema_of(*STAGED_COLUMNS, "bad_column", "found_length"),
    ("log_date",),
)
UNPARSED_LINES = TableSpec(
    "unparsed_lines",
    schema_of("file_name", "log_date", "line", "reason"),
    ("log_date",),
)
HOURLY_MART = TableSpec(
    "fct_requests_hourly",
    schema_of(*schemas.HOURLY_COLUMNS, "event_date"),
    ("event_date",),
)
ERROR_MART = TableSpec(
    "fct_errors_daily", schema_of(*schemas.ERROR_COLUMNS), ("log_date",)
)
AUDIT = TableSpec("run_audit", schemas.AUDIT_SCHEMA)
STALE_MART_DAYS = TableSpec("outdated_mart_days", schema_of("event_date"))

BUILTIN_TABLES = {
    spec.name: spec
    for spec in (
        STAGING,
        STAGING_BY_HOUR,
        REQUESTS,
        REQUESTS_BY_FILE,
        REJECTED_ROWS,
        UNPARSED_LINES,
        HOURLY_MART,
        ERROR_MART,
        AUDIT,
        STALE_MART_DAYS,
    )
}


class Warehouse:
    """Shared job context: the Spark session, settings and tables of the configured database."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.database = validate_identifier(settings.database)
        self.location = self._open_database(self.database, settings.warehouse_dir)
        self._staging_database = self.database
        if settings.staging_dir:
            self._staging_database = f"{self.database}_staging"
            self._open_database(self._staging_database, settings.staging_dir)
        self._tables: dict[str, Table] = {}

    def _open_database(self, name: str, location: str | None) -> str:
        location_clause = " LOCATION :folder" if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}",
            args={"folder": location},
        )
        return unquote(self.spark.catalog.getDatabase(name).locationUri).rstrip("/")

    def _database_of(self, spec: TableSpec) -> str:
        return (
            self._staging_database
            if spec in (STAGING, STAGING_BY_HOUR)
            else self.database
        )

    def table(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(self.spark, self._database_of(spec), spec)
        return self._tables[spec.name]

    def existing(self, *specs: TableSpec) -> list[Table]:
        """Return the tables for ``specs`` that already exist in the catalog."""
        exists = self.spark.catalog.tableExists
        return [
            self.table(s) for s in specs if exists(f"{self._database_of(s)}.{s.name}")
        ]

    @property
    def requests(self) -> Table:
        """The request table: one row per key, partitioned by UTC request date."""
        return self.table(replace(REQUESTS, name=self.settings.requests_table))

    def request_tables(self) -> list[Table]:
        """Return the request table, plus the per-file request table if it exists."""
        return [self.requests, *self.existing(REQUESTS_BY_FILE)]

    def requests_relation(self) -> str:
        """Return a SQL relation of all loaded requests with ``event_date``, deduplicated by key."""
        names = [table.name for table in self.request_tables()]
        for name in names:
            self.spark.catalog.refreshTable(name)
        return build_dedup_sql(*names) if len(names) > 1 else names[0]

    def dated_requests(self) -> DataFrame:
        return self.spark.sql(f"SELECT * FROM {self.requests_relation()}")

    def merged_requests(
        self, event_dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Return the ``dated_requests`` rows for the given UTC dates (default: all).

        Intended for use after per-file loads. Unions both request tables and shuffles only the
        rows whose key may be duplicated.
        """
        by_file_df = self.table(REQUESTS_BY_FILE).read()
        df = self.requests.read().unionByName(by_file_df, allowMissingColumns=True)
        if event_dates is not None:
            df = df.filter(is_in_periods("event_date", event_dates))
        unique_df, duplicate_candidates_df = split_duplicate_candidates(df, KEY_COLUMNS)
        return unique_df.union(get_earliest_per_key(duplicate_candidates_df)).select(
            *STORED_COLUMNS, "event_date"
        )

    def stored_requests(self) -> DataFrame:
        return self.dated_requests().select(*STORED_COLUMNS)

    def sql(self, statement: str, /, **parameters) -> DataFrame:
        """Run SQL with unqualified table names resolved against the warehouse database.

        An unbound ``:name`` parameter raises an error.
        """
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement, args=parameters)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def external_table(self) -> ExternalTable:
        """Return the request table's replica in the ``jdbc`` database, creating it if needed."""
        jdbc_table = ExternalTable(self.spark, self.settings.require("jdbc"))
        jdbc_table.create_if_absent()
        return jdbc_table

    def external_mart(self, spec: TableSpec) -> ExternalMart:
        return ExternalMart(self.spark, self.settings.require("jdbc"), spec)

    @property
    def staging_root(self) -> str:
        return self.table(STAGING).location

    def staged_dates(
        self, candidate_dates: Collection[dt.date] | None = None
    ) -> list[dt.date]:
        """Return the log dates that have staged rows, in ascending order."""
        dates = map(dt.date.fromisoformat, self.table(STAGING).partitions())
        return sorted(
            date for date in dates if candidate_dates is None or date in candidate_dates
        )

    def staged_rows(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read staged rows for the given log dates (default: all), preferring compacted copies."""
        dates, compacted_tables = self.staged_dates(dates), self.existing(
            STAGING_BY_HOUR
        )
        compacted_partitions = (
            compacted_tables[0].partitions() if compacted_tables else ()
        )
        compacted_dates = {date for date in dates if str(date) in compacted_partitions}
        df = read_date_partitions(
            self.spark, self.staging_root, sorted(set(dates) - compacted_dates)
        )
        return (
            df.union(from_partition_layout(compacted_tables[0].read(compacted_dates)))
            if compacted_dates
            else df
        )
