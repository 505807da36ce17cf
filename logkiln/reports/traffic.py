"""Traffic reports: volume, top paths, user agents, routes and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lag,
    try_sum,
)

from logkiln.functions.clock import HOUR, epoch_seconds, event_date, time_bucket
from logkiln.functions.requests import (
    agent_product,
    is_client_error,
    is_error,
    is_server_error,
    path_clean,
    route,
    status_class,
)
from logkiln.operators.keys import join_null_safe
from logkiln.operators.ranking import exact_percentiles, top_n_per_group


def rollup(requests: DataFrame) -> DataFrame:
    """Roll up totals by day, status class and method; ``depth`` identifies the grouping level.

    Pre-aggregates by IP so that the rollup expands the aggregates instead of the raw requests.
    """
    dimensions = ("event_date", "status_class", "method")
    return (
        requests.groupBy(event_date(), status_class(), "method", "remote_ip")
        .agg(F.count("*").alias("requests"), try_sum("bytes").alias("bytes"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("requests").alias("requests"),
            count_distinct("remote_ip").alias("unique_ips"),
            try_sum("bytes").alias("total_bytes"),
        )
        .select("depth", *dimensions, "requests", "unique_ips", "total_bytes")
    )


def _with_day_share(group_counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each group's share of daily requests. The broadcast totals have one row per day."""
    daily_totals = requests.groupBy(event_date()).agg(
        F.count("*").alias("day_requests")
    )
    return (
        group_counts.join(broadcast(daily_totals), "event_date")
        .withColumn("day_share", col("requests") / col("day_requests"))
        .drop("day_requests")
    )


def top_paths(requests: DataFrame, count: int = 10) -> DataFrame:
    """Return the most requested paths per day, with unique IPs and share of daily requests.

    Distinct IPs are counted in a second pass, only for the top ``count`` paths per day.
    """
    path_requests = requests.select(event_date(), path_clean(), "remote_ip").filter(
        "path_clean <> ''"
    )
    path_counts = path_requests.groupBy("event_date", "path_clean").agg(
        F.count("*").alias("requests")
    )
    order_by = [desc("requests"), "path_clean"]
    top_n_paths = top_n_per_group(
        path_counts, ["event_date"], order_by, count, "path_rank"
    )
    path_stats = (
        path_requests.join(broadcast(top_n_paths), ["event_date", "path_clean"])
        .groupBy("event_date", "path_rank", "path_clean", "requests")
        .agg(count_distinct("remote_ip").alias("unique_ips"))
    )
    return _with_day_share(path_stats, requests)


def agent_shares(requests: DataFrame) -> DataFrame:
    """Aggregate daily traffic by user agent product."""
    agent_stats = requests.groupBy(event_date(), agent_product()).agg(
        F.count("*").alias("requests"),
        count_distinct("remote_ip").alias("unique_ips"),
        count_if(is_error()).alias("errors"),
    )
    return _with_day_share(agent_stats, requests)


def routes(requests: DataFrame) -> DataFrame:
    """Compute volume, errors and exact response size percentiles per method and route."""
    group_keys = ["method", "route"]
    route_requests = requests.filter(col("path").isNotNull()).select(
        "method", route(path_clean()), path_clean(), "status", "bytes"
    )
    route_counts = route_requests.groupBy(*group_keys).agg(
        F.count("*").alias("requests"),
        count_distinct("path_clean").alias("distinct_paths"),
        count_if(is_client_error()).alias("errors_4xx"),
        count_if(is_server_error()).alias("errors_5xx"),
    )
    size_percentiles = exact_percentiles(
        route_requests, group_keys, "bytes", {"p50_bytes": 50, "p95_bytes": 95}
    )
    return join_null_safe(route_counts, size_percentiles, group_keys, "left")


def gaps(requests: DataFrame, longer_than: int = HOUR) -> DataFrame:
    """Find gaps of more than ``longer_than`` seconds between consecutive requests.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's min and max
    timestamps are sorted: by default at most one row per hour, regardless of traffic volume.
    """
    buckets = requests.groupBy(time_bucket("ts", longer_than)).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last")
    )
    return (
        buckets.select(
            lag("last").over(Window.orderBy("last")).alias("gap_start"), "gap_end"
        )
        .withColumn(
            "gap_seconds", epoch_seconds("gap_end") - epoch_seconds("gap_start")
        )
        .filter(col("gap_seconds") > longer_than)
    )
