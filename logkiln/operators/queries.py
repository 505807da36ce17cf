"""Parsing, data quality, mart and audit queries that run against a snapshot directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logkiln.operators import audit, keys, marts, parsing, quality
from logkiln.runtime import ensure_parallelism
from logkiln.schemas import KEY_COLUMNS
from logkiln.settings import MAX_LOSS_PCT
from logkiln.sources import snapshot, views
from logkiln.sources.warehouse import ERROR_MART, HOURLY_MART, REJECTED_ROWS


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into typed rows with a UTC timestamp and a content hash."""
    return parsing.parse(ensure_parallelism(snapshot.lines(spark, data_dir)), "line_id")


def parse_loss_gate(
    spark: SparkSession, data_dir: str, max_loss_pct: float = MAX_LOSS_PCT
) -> DataFrame:
    """Check whether each log date's parse loss is low enough for its run to continue."""
    return quality.check_parse_loss(
        quality.count_lines_by_date(snapshot.lines(spark, data_dir)), max_loss_pct
    )


def log_file_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates with missing or empty log files so they can be investigated and backfilled."""
    return quality.delivery_calendar(
        quality.file_inventory(snapshot.lines(spark, data_dir))
    )


def unparsed_lines(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write unparsed lines and their rejection reasons to a date-partitioned quarantine table."""
    unparsed = parsing.unparsed(snapshot.lines(spark, data_dir), "line_id")
    return snapshot.publish(unparsed, "unparsed_lines_by_id", database, "log_date")


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines remaining after each ingestion stage."""
    return quality.funnel(ensure_parallelism(snapshot.lines(spark, data_dir)))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by key and count how often each key was delivered."""
    return keys.deliveries(snapshot.staged(spark, data_dir))


def constraint_rejects(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Quarantine staged rows that exceed a length limit and return the rejection reasons."""
    _, rejected = quality.split_by_length_limits(snapshot.staged(spark, data_dir))
    quarantined = snapshot.publish(rejected, REJECTED_ROWS.name, database, "log_date")
    return quarantined.select("log_date", *KEY_COLUMNS, "bad_column", "found_length")


def field_gaps_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with null or empty fields per batch to detect log format changes."""
    return quality.field_gaps(snapshot.staged(spark, data_dir))


def spillover_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the UTC days each batch covers and the lines a later load would delete."""
    return keys.spillover(snapshot.staged(spark, data_dir))


def diff_staged_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose rows differ between the staged batches and the request table."""
    return keys.differences(
        snapshot.staged(spark, data_dir), snapshot.requests(spark, data_dir)
    )


def check_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, null required fields and length violations in stored rows per day."""
    return quality.table_violations(snapshot.requests(spark, data_dir))


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of the stored requests with the derived columns used by the marts."""
    table = snapshot.register_requests(spark, data_dir)
    return views.define_requests_view(spark, views.REQUESTS_VIEW, table, temporary=True)


def select_day(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 3, 4)
) -> DataFrame:
    """Return the stored requests for one UTC day."""
    return views.requests_on_day(
        spark, table=snapshot.register_requests(spark, data_dir), day=day
    )


def requests_hourly(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build the hourly request mart: requests, client IPs, bytes and errors."""
    mart = marts.aggregate_hourly_requests_with_date(snapshot.requests(spark, data_dir))
    return snapshot.publish(mart, HOURLY_MART.name, database).drop("event_date")


def errors_daily(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build the daily error mart: failed requests and client IPs per day, path and status."""
    mart = marts.aggregate_daily_errors(snapshot.requests(spark, data_dir))
    return snapshot.publish(mart, ERROR_MART.name, database)


def errors_daily_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error mart with case- and accent-insensitive path grouping."""
    return marts.daily_errors_folded(snapshot.requests(spark, data_dir))


def lines_to_requests_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request metrics directly from raw lines, without staging or loading."""
    lines = ensure_parallelism(snapshot.lines(spark, data_dir))
    return marts.aggregate_hourly_requests(marts.deduplicate_hourly_input(lines))


def audit_trail_for_day(
    spark: SparkSession, data_dir: str, log_date: dt.date = dt.date(2026, 3, 10)
) -> DataFrame:
    """Return one log date's audit rows in write order, with retries numbered."""
    return audit.get_audit_trail(snapshot.read_audit(spark, data_dir), log_date)


def audit_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run status and the next step to run for each log date."""
    return audit.resume_points(snapshot.read_audit(spark, data_dir))


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile audited row counts with stored row counts per day."""
    return audit.reconcile(
        snapshot.read_audit(spark, data_dir), snapshot.requests(spark, data_dir)
    )
