"""Approximate reports based on sketches and samples, for when exact results are too expensive."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    coalesce,
    count,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    regexp_extract,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from logkiln.functions.clock import HOUR, event_date, event_hour, time_bucket_start
from logkiln.functions.requests import path_clean, status_class
from logkiln.operators.keys import join_null_safe
from logkiln.operators.ranking import top_n_per_group
from logkiln.schemas import KEY_COLUMNS, STORED_COLUMNS

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
# The KLL sketch is exact up to this many values, with a rank error of about 0.07% beyond that.
_QUANTILE_SKETCH_SIZE = 4_096
# A frequent-items sketch of this size has a count error of at most 0.05% of all rows.
_TRACKED_ITEMS = 6_000
_TASKS_PER_MERGE = 256


def build_hourly_ip_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and a HyperLogLog sketch of IPs for each hour."""
    # IPs are hashed first because the sketch would skip the empty string.
    sketch = hll_sketch_agg(xxhash64("remote_ip"), _HLL_PRECISION)
    return (
        requests.groupBy(event_hour())
        .agg(count("*").alias("requests"), sketch.alias("sketch"))
        .select(
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            "requests",
            "sketch",
        )
    )


def address_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs per hour, per day and overall, using only the hourly sketches."""
    grain = get(lit(["hour", "day", "all"]), bit_count(grouping_id()))
    return (
        sketches.withColumn("day_start", to_date("hour_start").cast("timestamp_ntz"))
        .rollup("day_start", "hour_start")
        .agg(
            grain.alias("grain"),
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_ips"),
        )
        .withColumn("period_start", coalesce("hour_start", "day_start"))
        .select("grain", "period_start", "requests", "unique_ips")
    )


def size_quantiles(
    requests: DataFrame, percents: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate response size quantiles per day and status class.

    Unlike ``percentile_approx``, the sketch stores integers, so each quantile is an observed size.
    """
    sketch = kll_sketch_agg_bigint("bytes", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([pct / 100 for pct in percents])
    )
    return (
        requests.filter(F.col("bytes").isNotNull())
        .groupBy(event_date(), status_class())
        .agg(
            count("*").alias("responses"),
            *(
                quantiles[index].alias(f"p{pct}_bytes")
                for index, pct in enumerate(percents)
            ),
            F.max("bytes").alias("max_bytes"),
        )
    )


def heavy_hitters(
    requests: DataFrame, share: float = 0.005, margin: float = 0.0005
) -> DataFrame:
    """Find paths and IPs with at least ``share`` of all requests, using fixed-size sketches.

    Every item estimated at ``share - margin`` or more is reported, to avoid false negatives.
    Sketches are merged in two stages so that no single task has to merge them all.
    """
    dimensions = {"path": path_clean(), "remote_ip": F.col("remote_ip")}
    max_tracked = lit(_TRACKED_ITEMS)
    top_k = lit(math.ceil(1 / (share - 2 * margin)))

    def aggregate_sketch(operation: str, column: Column) -> Column:
        return call_function(f"approx_top_k_{operation}", column, max_tracked)

    return (
        requests.groupBy(floor(spark_partition_id() / _TASKS_PER_MERGE))
        .agg(
            count("*").alias("rows"),
            *(
                aggregate_sketch("accumulate", col).alias(name)
                for name, col in dimensions.items()
            ),
        )
        # Use a grouping key: on empty input, a global aggregate emits a row that combine fails on.
        .groupBy(F.col("rows") > 0)
        .agg(
            F.sum("rows").alias("total_requests"),
            *(
                aggregate_sketch("combine", F.col(name)).alias(name)
                for name in dimensions
            ),
        )
        .unpivot("total_requests", list(dimensions), "dimension", "sketch")
        .select("*", inline(call_function("approx_top_k_estimate", "sketch", top_k)))
        .filter(F.col("item").isNotNull())
        .filter(F.col("count") >= (share - margin) * F.col("total_requests"))
        .select(
            "dimension",
            F.col("item").alias("value"),
            F.col("count").alias("est_requests"),
            "total_requests",
        )
    )


def stratified_sample(requests: DataFrame, per_stratum: int = 100) -> DataFrame:
    """Return a deterministic sample per day and status class, with weights to estimate totals.

    The line hash provides a pseudorandom order, so every run samples the same rows. To avoid a
    full sort, a first pass buckets hashes by their prefix up to the first nonzero digit. The bucket
    counts give the exact cutoff bucket for each stratum's sample.
    """
    stratum_keys = ["event_date", "status_class"]
    bucket = regexp_extract("line_hash", "(?s)^0*+.?", 0).alias("bucket")
    bucketed_df = requests.select(*STORED_COLUMNS, event_date(), status_class(), bucket)

    stratum_window = Window.partitionBy(*stratum_keys).orderBy("bucket")
    row_count = F.sum("count")
    # One row per day and status class, so it is small enough to broadcast.
    strata = (
        bucketed_df.groupBy(*stratum_keys, "bucket")
        .count()
        .withColumn("rows_before", row_count.over(stratum_window) - F.col("count"))
        .groupBy(*stratum_keys)
        .agg(
            F.max(when(F.col("rows_before") < per_stratum, F.col("bucket"))).alias(
                "reach"
            ),
            (row_count / least(row_count, lit(per_stratum))).alias("weight"),
        )
    )
    candidates = join_null_safe(
        bucketed_df, broadcast(strata), stratum_keys, "inner"
    ).filter(F.col("bucket") <= F.col("reach"))
    sample = top_n_per_group(candidates, stratum_keys, KEY_COLUMNS, per_stratum, "draw")
    return sample.select(*STORED_COLUMNS, *stratum_keys, "weight")
