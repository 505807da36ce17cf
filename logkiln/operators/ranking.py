"""Ranking and exact percentiles that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    when,
)

from logkiln.operators.keys import join_null_safe
from logkiln.runtime import checkpoint

# Values in a bucket are within about 0.4% of each other; the bigint range needs 22,400 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group. Each task shuffles only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number, avoiding the single-task sort of an unpartitioned window.

    After a range sort, a row's rank is its position in its partition plus the sizes of preceding
    partitions. The sort is checkpointed because recomputing it could change the range boundaries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # One row per partition, so both the window and the broadcast are small.
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_part"))
    offsets = sorted_df.groupBy("_part").agg(
        (cumulative_count - F.max("_place")).alias("_shift")
    )
    return sorted_df.join(broadcast(offsets), "_part").select(
        (col("_place") + col("_shift")).alias(rank_col), *df.columns
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column per ``percentiles`` entry.

    Nulls are ignored. A bounded-size histogram first locates the bucket containing each target
    rank, so only the distinct values in that bucket need to be sorted.
    """
    value = col(value_col)
    bucket = signum(value) * floor(log1p(F.abs(value * 1.0)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(
            *group_cols, coalesce(bucket.cast("int"), lit(0)).alias("bucket"), value_col
        )
        .agg(count("*").alias("copies"))
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("size").over(group_window.orderBy("bucket")) - col("size")
    target_buckets = (
        value_counts.groupBy(*group_cols, "bucket")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {"below": preceding_count, "total": F.sum("size").over(group_window)}
        )
        .withColumn("percent", explode(lit(list(percentiles.values()))))
        .withColumn("place", expr("(percent * total + 99) DIV 100 - below"))
        .filter(col("place").between(1, col("size")))
        .select(*group_cols, "bucket", "percent", "place")
    )

    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*group_cols, "percent").orderBy(value_col)
    )
    return (
        join_null_safe(value_counts, target_buckets, [*group_cols, "bucket"], "inner")
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("place"))
        .groupBy(*group_cols)
        .agg(
            *(
                F.min(when(col("percent") == percent, value)).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
