"""Error reports: rankings, spikes, outages, new errors, recoveries and broken links."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lit,
    row_number,
    substring_index,
    transform,
    when,
    xxhash64,
)

from logkiln.functions import line_format
from logkiln.functions.clock import (
    HOUR,
    MINUTE,
    epoch_seconds,
    event_date,
    event_hour,
    from_epoch_seconds,
    time_bucket,
    time_bucket_start,
)
from logkiln.functions.requests import is_error, is_server_error, is_success, path_clean
from logkiln.operators.marts import aggregate_daily_errors
from logkiln.operators.parsing import parsed_lines
from logkiln.operators.ranking import with_global_rank
from logkiln.runtime import written_out
from logkiln.schemas import ERROR_COLUMNS, ERROR_GROUP_COLUMNS, KEY_COLUMNS

_MISSING_STATUSES = (404, 410)


def ranked(requests: DataFrame) -> DataFrame:
    """Return the daily error mart with a global rank by descending error count."""
    order_by = [
        desc("error_count"),
        asc_nulls_first("path_clean"),
        "status",
        "log_date",
    ]
    return with_global_rank(aggregate_daily_errors(requests), order_by, "error_rank")


def _server_errors_per_hour(requests: DataFrame) -> DataFrame:
    """Count requests and 5xx errors per hour.

    With one row per hour, the result is small enough for a broadcast or an unpartitioned window.
    """
    return requests.groupBy(event_hour()).agg(
        count("*").alias("requests"), count_if(is_server_error()).alias("errors_5xx")
    )


def spikes(
    requests: DataFrame, base_hours: int = 24, factor: int = 3, min_errors: int = 3
) -> DataFrame:
    """Return hours whose 5xx rate exceeds ``factor`` times that of the preceding ``base_hours``."""

    def product(left: str, right: str) -> Column:
        return col(left).cast("decimal(19, 0)") * col(right)

    baseline_window = Window.orderBy("hour").rangeBetween(-base_hours, -1)
    return (
        _server_errors_per_hour(requests)
        .select(
            time_bucket_start(col("hour"), HOUR).alias("hour_start"),
            "requests",
            "errors_5xx",
            F.sum("requests").over(baseline_window).alias("base_requests"),
            F.sum("errors_5xx").over(baseline_window).alias("base_errors"),
        )
        .filter(col("errors_5xx") >= min_errors)
        .filter(
            product("errors_5xx", "base_requests")
            > factor * product("base_errors", "requests")
        )
    )


def outages(requests: DataFrame, min_error_pct: int = 20) -> DataFrame:
    """Group consecutive hours with a high 5xx rate into outages and count the affected IPs."""
    # Gaps and islands: hour minus row number is constant across consecutive hours.
    outage_id = col("hour") - row_number().over(Window.orderBy("hour"))
    outage_window = Window.partitionBy("run")
    outage_hours = (
        _server_errors_per_hour(requests)
        .filter(100 * col("errors_5xx") >= min_error_pct * col("requests"))
        .withColumn("run", outage_id)
        .select(
            "hour",
            time_bucket_start(F.min("hour").over(outage_window), HOUR).alias(
                "outage_start"
            ),
            time_bucket_start(F.max("hour").over(outage_window) + 1, HOUR).alias(
                "outage_end"
            ),
            F.sum("requests").over(outage_window).alias("requests"),
        )
    )
    return (
        requests.filter(is_server_error())
        .select(event_hour(), "remote_ip")
        .join(broadcast(outage_hours), "hour")
        .groupBy("outage_start", "outage_end", "requests")
        .agg(
            count("*").alias("errors_5xx"),
            count_distinct("remote_ip").alias("affected_ips"),
        )
    )


def new_errors(requests: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Return each day's (path, status) errors that did not occur in the preceding ``quiet_days``.

    A path's successes are aggregated as an extra daily group with a null status. The windows
    therefore process one row per path, day and status, regardless of the path's traffic.
    """
    daily_counts = (
        requests.filter(is_error() | is_success())
        .select(
            event_date().alias("log_date"),
            path_clean(),
            when(is_error(), col("status")).alias("status"),
            when(is_error(), col("remote_ip")).alias("remote_ip"),
        )
        .groupBy(*ERROR_GROUP_COLUMNS)
        .agg(
            count("*").alias("error_count"),
            count_distinct("remote_ip").alias("affected_ips"),
        )
    )
    log_date = col("log_date")
    succeeded = col("status").isNull()
    first_success = F.min(when(succeeded, log_date)).over(
        Window.partitionBy("path_clean")
    )
    error_window = Window.partitionBy("path_clean", "status").orderBy(log_date)
    return (
        daily_counts.withColumn(
            "worked_before", coalesce(first_success < log_date, lit(False))
        )
        .filter(~succeeded)
        .withColumn("last_seen", lag(log_date).over(error_window))
        .filter(
            col("last_seen").isNull() | (datediff(log_date, "last_seen") > quiet_days)
        )
        .select(*ERROR_COLUMNS, "last_seen", "worked_before")
    )


def recoveries(requests: DataFrame, within: int = 10 * MINUTE) -> DataFrame:
    """Match each server error to the same client's next successful retry, if any.

    This is an as-of join. Successes near an error are aggregated into one row per request key and
    time bucket of ``within`` seconds, holding at most that many distinct timestamps. Each error
    joins to at most two rows, for its own bucket and the next, regardless of the number of retries.
    """
    request_keys = ["remote_ip", "method", "path"]
    bucket = col("slot")
    join_keys = [*request_keys, "slot"]
    bucketed_df = requests.withColumn("slot", time_bucket("ts", within))
    errors = bucketed_df.filter(is_server_error())

    # Materialize the keys so Spark knows their size and can broadcast them when small, which
    # avoids shuffling unrelated successes.
    key_hashes = array(*(xxhash64(*request_keys, bucket + offset) for offset in (0, 1)))
    error_keys = written_out(
        errors.select(explode(key_hashes).alias("digest")).distinct()
    )
    successes = (
        bucketed_df.filter(is_success())
        .join(error_keys, xxhash64(*join_keys) == col("digest"), "left_semi")
        .groupBy(*join_keys)
        .agg(collect_set(epoch_seconds("ts")).alias("seconds"))
        .withColumn("slot", explode(array(bucket, bucket - 1)))
    )
    waits = transform("seconds", lambda second: second - epoch_seconds("ts"))
    min_wait = array_min(F.filter(waits, lambda wait: wait.between(1, within)))
    recovered_at = from_epoch_seconds(epoch_seconds("ts") + col("wait_seconds"))
    return (
        errors.join(successes, join_keys, "left")
        .groupBy(*KEY_COLUMNS, "remote_ip", "status")
        .agg(F.min(min_wait).alias("wait_seconds"))
        .select(
            *KEY_COLUMNS,
            "remote_ip",
            "status",
            recovered_at.alias("recovered_at"),
            "wait_seconds",
        )
    )


def broken_links(lines: DataFrame) -> DataFrame:
    """Aggregate 404s and 410s by referer and path. The referer is only available in raw lines."""
    line = col("line")
    # A cheap substring prefilter avoids parsing most lines.
    is_candidate = greatest(
        *(line.contains(f'" {status} ') for status in _MISSING_STATUSES)
    )
    referer = substring_index(line_format.field(line, "referer"), "?", 1)
    return (
        parsed_lines(lines.filter(is_candidate))
        .filter(col("status").isin(*_MISSING_STATUSES))
        .select(referer.alias("referer"), path_clean(), "remote_ip", *KEY_COLUMNS)
        .filter(~col("referer").isin("", "-"))
        .distinct()
        .groupBy("referer", "path_clean")
        .agg(
            count("*").alias("hits"),
            count_distinct("remote_ip").alias("affected_ips"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
