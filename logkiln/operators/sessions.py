"""Sessionization and page transitions per client IP.

The data can be heavily skewed: one IP, such as a gateway, may send a third of all requests. To
avoid sorting all of an IP's rows in one task, rows are first processed in short time buckets. Only
bucket summaries reach the per-IP step, and the time range bounds the number of buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    pmod,
    struct,
    substring,
    try_sum,
    when,
    xxhash64,
)

from logkiln.functions.clock import MINUTE, epoch_seconds, time_bucket
from logkiln.functions.requests import is_error, is_success, path_clean

SESSION_TIMEOUT_SECONDS = 30 * MINUTE
SESSION_COLUMNS = (
    "remote_ip",
    "session_start",
    "session_end",
    "requests",
    "errors",
    "total_bytes",
)

_TRANSITION_SLOT_SECONDS = 5 * MINUTE
# To detect skew, (IP, time bucket) keys are counted in hash buckets. A hash bucket is hot if it is
# far larger than the 1,000th largest, so no unsplit key has much more than 0.2% of all views.
_SLOT_BUCKETS = 4_096
_MAX_HOT_BUCKETS = 1_000
_SKEW_THRESHOLD_VIEWS = 50_000


def build_partial_sessions(requests: DataFrame, *extra_aggs) -> DataFrame:
    """Aggregate by IP and time bucket. A bucket is one timeout long, so it can't span sessions."""
    return (
        requests.groupBy(
            "remote_ip", time_bucket("ts", SESSION_TIMEOUT_SECONDS).alias("slot")
        )
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            try_sum("bytes").alias("total_bytes"),
            *extra_aggs,
        )
        .drop("slot")
    )


def merge_partial_sessions(partial_sessions: DataFrame, *extra_aggs) -> DataFrame:
    """Merge each IP's partial sessions that overlap or are within the timeout of each other."""
    ip_window = Window.partitionBy("remote_ip").orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = epoch_seconds("session_start") - epoch_seconds(previous_end)
    cumulative_window = ip_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        partial_sessions.withColumn(
            "after_break", idle_seconds > SESSION_TIMEOUT_SECONDS
        )
        .withColumn("session", count_if("after_break").over(cumulative_window))
        .groupBy("remote_ip", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            try_sum("total_bytes").alias("total_bytes"),
            *extra_aggs,
        )
        .drop("session")
    )


def sessions(requests: DataFrame) -> DataFrame:
    """Sessionize requests by IP with a 30-minute idle timeout, including entry and exit paths."""
    request = struct("ts", "line_hash", path_clean())
    partial_sessions = build_partial_sessions(
        requests, F.min(request).alias("first"), F.max(request).alias("last")
    )
    return merge_partial_sessions(
        partial_sessions,
        F.min("first")["path_clean"].alias("entry_path"),
        F.max("last")["path_clean"].alias("exit_path"),
    )


def extract_page_views(
    requests: DataFrame, skew_threshold: int = _SKEW_THRESHOLD_VIEWS
) -> DataFrame:
    """Return page views with ``slot`` and ``part`` keys that subpartition each IP's views.

    A page view is a successful GET of a path without a dot, which excludes static assets. Time
    buckets are five minutes long, but skewed ones are split by second and line hash prefix.
    Skew detection affects only how the work is distributed.
    """
    second, page = col("second"), col("page")
    successful_gets = requests.filter((col("method") == "GET") & is_success()).select(
        "remote_ip",
        "line_hash",
        epoch_seconds("ts").alias("second"),
        path_clean().alias("page"),
    )
    bucket_start = second - pmod(second, _TRANSITION_SLOT_SECONDS)
    hash_bucket = pmod(xxhash64("remote_ip", bucket_start), _SLOT_BUCKETS)
    bucket_sizes = successful_gets.groupBy(hash_bucket).count()
    top_buckets = bucket_sizes.orderBy(desc("count")).take(_MAX_HOT_BUCKETS)
    baseline = top_buckets[-1]["count"] if len(top_buckets) == _MAX_HOT_BUCKETS else 0
    is_skewed = hash_bucket.isin(
        [
            bucket_id
            for bucket_id, size in top_buckets
            if size > 2 * baseline + skew_threshold
        ]
    )
    return successful_gets.filter((page != "") & ~page.contains(".")).withColumns(
        {
            "slot": when(is_skewed, second).otherwise(bucket_start),
            "part": when(is_skewed, substring("line_hash", 1, 2)),
        }
    )


def extract_page_transitions(
    requests: DataFrame, skew_threshold: int = _SKEW_THRESHOLD_VIEWS
) -> DataFrame:
    """Return one ``(remote_ip, from_path, to_path)`` row per page change within a session.

    Most views follow another in the same time bucket. A bucket's first view follows the last view
    of an earlier bucket, so only those two boundary rows per bucket are sorted again per IP.
    """
    page = col("page")
    bucket_window = Window.partitionBy("remote_ip", "slot", "part").orderBy(
        "second", "line_hash"
    )
    within_buckets = extract_page_views(requests, skew_threshold).withColumns(
        {
            "before": lag(page).over(bucket_window),
            "is_last": lead("second").over(bucket_window).isNull(),
        }
    )

    is_first = col("before").isNull()
    ip_window = Window.partitionBy("remote_ip").orderBy("slot", "part", "is_last")
    is_same_session = (
        col("second") - lag("second").over(ip_window) <= SESSION_TIMEOUT_SECONDS
    )
    across_buckets = within_buckets.filter(is_first | col("is_last")).withColumn(
        "before", when(is_first & is_same_session, lag(page).over(ip_window))
    )
    return (
        within_buckets.unionByName(across_buckets)
        .filter(col("before") != page)
        .select("remote_ip", col("before").alias("from_path"), page.alias("to_path"))
    )
