"""Incremental micro-batch updates for the hourly request and daily error marts.

Arbitrarily late rows are accepted and distinct IP counts are exact, so state can never expire.
It is kept in partitioned tables rather than a state store: each batch reads only the partitions
it affects, and older partitions only use disk space.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.clock import (
    day_of,
    event_hour,
    collect_event_hours,
    is_in_periods,
)
from logkiln.operators import marts
from logkiln.operators.keys import join_null_safe
from logkiln.plans.compaction import compact
from logkiln.runtime import cached, collect_distinct_periods, ensure_parallelism
from logkiln.schemas import (
    ERROR_COLUMNS,
    ERROR_GROUP_COLUMNS,
    HOURLY_COLUMNS,
    KEY_COLUMNS,
    schema_of,
)
from logkiln.sources.tables import Table, TableSpec
from logkiln.sources.warehouse import ERROR_MART, HOURLY_MART, Warehouse
from logkiln.streaming.runner import start_foreach_batch

LIVE_HOURLY_MART = replace(HOURLY_MART, name="live_requests_hourly")
LIVE_ERROR_MART = replace(ERROR_MART, name="live_errors_daily")
SEEN_LINES = TableSpec(
    "live_seen_lines", schema_of(*marts.HOURLY_INPUT_COLUMNS, "hour"), ("hour",)
)
ERROR_ADDRESSES = TableSpec(
    "live_error_addresses",
    schema_of(*ERROR_GROUP_COLUMNS, "remote_ip"),
    ("log_date", "status"),
)
ERROR_TALLIES = TableSpec(
    "live_error_tallies", schema_of(*ERROR_COLUMNS, "batch_id"), ("batch_id",)
)

BATCHES_PER_COMPACTION = 16


def start_hourly_mart(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the hourly mart from raw lines, counting duplicate lines once.

    Each batch appends its new lines to a narrow state table and recomputes the affected hours
    from that table.
    """
    state_table, mart_table = map(warehouse.table, (SEEN_LINES, LIVE_HOURLY_MART))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(marts.deduplicate_hourly_input(ensure_parallelism(batch_df))) as df:
            if not (hours := collect_event_hours(df)):
                return
            unseen_df = df.join(
                state_table.read(hours).select(*KEY_COLUMNS),
                list(KEY_COLUMNS),
                "left_anti",
            )
            state_table.append(unseen_df.withColumn("hour", event_hour().cast("int")))
        with cached(
            marts.aggregate_hourly_requests_with_date(
                state_table.read(hours).drop("hour")
            )
        ) as updates_df:
            mart_table.upsert(set(map(day_of, hours)), updates_df, ["hour_bucket"])

    return start_foreach_batch(
        warehouse, LIVE_HOURLY_MART.name, lines, process_batch, interval
    )


def hourly_mart(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(LIVE_HOURLY_MART).read().select(*HOURLY_COLUMNS)


def start_error_mart(
    warehouse: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily error mart from a stream of stored requests.

    Each batch adds its error count and previously unseen IPs to each group's totals. The updated
    totals are persisted before any other write, so a replayed batch is not double-counted.
    """
    state_table, totals_table, mart_table = map(
        warehouse.table, (ERROR_ADDRESSES, ERROR_TALLIES, LIVE_ERROR_MART)
    )

    def persist_totals_and_ips(
        ip_counts_df: DataFrame, days: list, batch_id: int
    ) -> None:
        with cached(_find_unseen_pairs(ip_counts_df, state_table, days)) as unseen_df:
            if str(batch_id) not in totals_table.partitions():
                totals_df = _compute_updated_totals(
                    mart_table.read(days), ip_counts_df, unseen_df
                )
                totals_table.replace(
                    [batch_id], totals_df.withColumn("batch_id", lit(batch_id))
                )
            state_table.append(unseen_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped_errors = marts.select_error_requests(batch_df).groupBy(
            *ERROR_GROUP_COLUMNS, "remote_ip"
        )
        with cached(
            grouped_errors.agg(count("*").alias("error_count"))
        ) as ip_counts_df:
            if not (days := collect_distinct_periods(ip_counts_df, "log_date")):
                return
            persist_totals_and_ips(ip_counts_df, days, batch_id)
        mart_table.upsert(days, totals_table.read([batch_id]), ERROR_GROUP_COLUMNS)
        totals_table.drop(totals_table.partitions() - {str(batch_id)})
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact(state_table, days, BATCHES_PER_COMPACTION - 1)

    return start_foreach_batch(
        warehouse, LIVE_ERROR_MART.name, requests, process_batch, interval
    )


def _find_unseen_pairs(
    ip_counts_df: DataFrame, state_table: Table, days: list
) -> DataFrame:
    """Return new (error group, IP) pairs, scanning only the matching date and status partitions."""
    state_df = state_table.read(days).filter(
        is_in_periods("status", collect_distinct_periods(ip_counts_df, "status"))
    )
    # Semi-join to the batch's pairs first, so a small batch doesn't shuffle the stored pairs.
    seen_df = join_null_safe(
        state_df, ip_counts_df, state_table.spec.columns, "left_semi"
    )
    return join_null_safe(ip_counts_df, seen_df, state_table.spec.columns, "left_anti")


def _compute_updated_totals(
    mart_df: DataFrame, ip_counts_df: DataFrame, unseen_df: DataFrame
) -> DataFrame:
    zero = lit(0)
    ip_increment = col("remote_ip").isNotNull().cast("int")
    return (
        join_null_safe(mart_df, ip_counts_df, ERROR_GROUP_COLUMNS, "left_semi")
        .select(*ERROR_COLUMNS)
        .union(ip_counts_df.select(*ERROR_GROUP_COLUMNS, "error_count", zero))
        .union(unseen_df.select(*ERROR_GROUP_COLUMNS, zero, ip_increment))
        .groupBy(*ERROR_GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in ("error_count", "affected_ips")))
    )


def error_mart(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(LIVE_ERROR_MART).read().select(*ERROR_COLUMNS)
