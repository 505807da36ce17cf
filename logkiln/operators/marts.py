"""The hourly request mart and the daily error mart.

Distinct IP counts are exact. Spark computes them in two stages, aggregating by group and IP first,
so a high-traffic hour is spread across the cluster and a hot IP is combined before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    try_sum,
)

from logkiln.functions.clock import HOUR, event_date, event_hour, time_bucket_start
from logkiln.functions.requests import (
    is_client_error,
    is_error,
    is_server_error,
    path_clean,
)
from logkiln.functions.text import fold_case_and_accents
from logkiln.operators.parsing import parse
from logkiln.schemas import (
    ERROR_COLUMNS,
    ERROR_GROUP_COLUMNS,
    HOURLY_COLUMNS,
    KEY_COLUMNS,
)

HOURLY_INPUT_COLUMNS = (*KEY_COLUMNS, "remote_ip", "status", "bytes")


def _percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half up to two decimals.

    Uses integer arithmetic, since doubles can round exact halves incorrectly.
    """
    basis_points = call_function(
        "div", 20_000 * numerator + denominator, 2 * denominator
    )
    return basis_points / 100


def aggregate_hourly_requests(requests: DataFrame) -> DataFrame:
    """Aggregate requests, distinct IPs, bytes, errors and the server error rate per UTC hour.

    Extreme response sizes can overflow an hour's bigint byte total. Overflow yields null rather
    than an error, which would fail every later build of the mart.
    """
    return (
        requests.groupBy(event_hour())
        .agg(
            count("*").alias("requests"),
            count_distinct("remote_ip").alias("unique_ips"),
            try_sum("bytes").alias("total_bytes"),
            count_if(is_server_error()).alias("errors_5xx"),
            count_if(is_client_error()).alias("errors_4xx"),
        )
        .withColumns(
            {
                "hour_bucket": time_bucket_start(col("hour"), HOUR).cast("string"),
                "error_5xx_pct": _percent(col("errors_5xx"), col("requests")),
            }
        )
        .select(*HOURLY_COLUMNS)
    )


def aggregate_hourly_requests_with_date(requests: DataFrame) -> DataFrame:
    """Return ``aggregate_hourly_requests`` with the ``event_date`` partition column added."""
    return aggregate_hourly_requests(requests).withColumn(
        "event_date", col("hour_bucket").cast("date")
    )


def deduplicate_hourly_input(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate lines, keeping only the columns that the hourly mart needs."""
    return parse(lines).select(*HOURLY_INPUT_COLUMNS).distinct()


def select_error_requests(requests: DataFrame) -> DataFrame:
    """Select the error mart's grouping columns and the client IP for each failed request."""
    return requests.filter(is_error()).select(
        event_date().alias("log_date"), path_clean(), "status", "remote_ip"
    )


def aggregate_daily_errors(requests: DataFrame) -> DataFrame:
    """Count failed requests and affected IPs per UTC day, path and status."""
    return (
        select_error_requests(requests)
        .groupBy(*ERROR_GROUP_COLUMNS)
        .agg(
            count("*").alias("error_count"),
            count_distinct("remote_ip").alias("affected_ips"),
        )
    )


def daily_errors_folded(requests: DataFrame) -> DataFrame:
    """Aggregate like ``aggregate_daily_errors``, but ignore case and accents in paths."""
    return (
        select_error_requests(requests)
        .withColumn("folded", fold_case_and_accents(col("path_clean")))
        .groupBy("log_date", "folded", "status")
        .agg(
            F.min("path_clean").alias("path_clean"),
            count("*").alias("error_count"),
            count_distinct("remote_ip").alias("affected_ips"),
            count_distinct("path_clean").alias("spellings"),
        )
        .select(*ERROR_COLUMNS, "spellings")
    )
