"""Client reports: top clients by bytes, rolling unique IPs, retention and peak request rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_sum,
    when,
)

from logkiln.functions.clock import (
    MINUTE,
    epoch_seconds,
    event_date,
    from_epoch_seconds,
)
from logkiln.functions.requests import is_error, path_clean
from logkiln.operators.ranking import top_n_per_group

_INTERVALS_PER_BLOCK = 60


def top_clients(requests: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` IPs per day by total bytes.

    Distinct paths are counted in a second pass, for the top IPs only.
    """
    totals = requests.groupBy(event_date(), "remote_ip").agg(
        coalesce(try_sum("bytes"), lit(0)).alias("total_bytes"),
        F.count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
    )
    order_by = [desc("total_bytes"), "remote_ip"]
    top_ips = top_n_per_group(totals, ["event_date"], order_by, count, "client_rank")
    return (
        requests.select(event_date(), "remote_ip", "path")
        .join(broadcast(top_ips), ["event_date", "remote_ip"])
        .groupBy(
            "event_date",
            "client_rank",
            "remote_ip",
            "total_bytes",
            "requests",
            "errors",
        )
        .agg(count_distinct(path_clean()).alias("distinct_paths"))
    )


def rolling_addresses(
    requests: DataFrame, spans: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Return daily counts of new IPs and exact distinct IPs over the trailing ``spans`` days.

    On any day, an IP is counted once, through its most recent visit. Visits can therefore be
    pre-aggregated by date and days until the next visit. Only these aggregates, whose number is
    bounded by the date range, are exploded over the following days.
    """
    max_span = lit(max(spans))
    ip_window = Window.partitionBy("remote_ip").orderBy("event_date")
    days_to_next_visit = datediff(lead("event_date").over(ip_window), "event_date")
    visit_counts = (
        requests.select("remote_ip", event_date())
        .distinct()
        .select(
            "event_date",
            least(days_to_next_visit, max_span).alias("days_latest"),
            lag("event_date").over(ip_window).isNull().alias("is_first"),
        )
        .groupBy("event_date", "days_latest", "is_first")
        .agg(F.count("*").alias("addresses"))
    )
    age, ip_count = col("age"), col("addresses")
    return (
        visit_counts.withColumn(
            "age", explode(sequence(lit(0), col("days_latest") - 1))
        )
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(
            *(
                F.sum(when(age < span, ip_count)).alias(f"ips_{span}d")
                for span in spans
            ),
            F.sum(when((age == 0) & col("is_first"), ip_count).otherwise(0)).alias(
                "new_ips"
            ),
            bool_or(age == 0).alias("has_rows"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping IPs by first active week. Weeks start on Monday."""
    ip_weeks = requests.select(
        "remote_ip", trunc(event_date(), "week").alias("week")
    ).distinct()
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_ips").over(Window.partitionBy("cohort_week"))
    return (
        ip_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("remote_ip"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_ips"))
        .withColumn("cohort_ips", cohort_size)
        .withColumn("retention", col("active_ips") / col("cohort_ips"))
    )


def peak_rates(requests: DataFrame, span: int = MINUTE) -> DataFrame:
    """Return each IP's peak request count over ``span`` seconds and the earliest peak's start.

    The sliding sum runs over per-second counts, partitioned into time blocks to spread a hot IP
    across tasks. Each block's first seconds are replicated into the previous block so that windows
    crossing a block boundary are complete.
    """
    second = col("second")
    block_seconds = span * _INTERVALS_PER_BLOCK
    current_block = floor(second / block_seconds)
    blocks = sequence(floor((second - (span - 1)) / block_seconds), current_block)
    window = (
        Window.partitionBy("remote_ip", "block")
        .orderBy(second)
        .rangeBetween(0, span - 1)
    )
    peak = F.max(struct("rate", (-second).alias("earliness")))
    return (
        requests.groupBy("remote_ip", epoch_seconds("ts").alias("second"))
        .agg(F.count("*").alias("requests"))
        .withColumn("block", explode(blocks))
        .withColumn("rate", F.sum("requests").over(window))
        .filter(col("block") == current_block)
        .groupBy("remote_ip")
        .agg(
            F.sum("requests").alias("requests"),
            peak["rate"].alias("peak_requests"),
            from_epoch_seconds(-peak["earliness"]).alias("peak_start"),
        )
    )
