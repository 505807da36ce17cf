"""Helpers for starting streaming queries with checkpoints stored alongside their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logkiln.runtime import cached, session_settings
from logkiln.sources.tables import TableSpec
from logkiln.sources.warehouse import Warehouse

_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": 4}


def start(
    warehouse: Warehouse,
    query_name: str,
    writer: DataStreamWriter,
    interval: str | None,
) -> StreamingQuery:
    """Start the named streaming query, or resume it from its checkpoint.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.queryName(f"{warehouse.database}.{query_name}")
        .option("checkpointLocation", f"{warehouse.location}/_streams/{query_name}")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    warehouse: Warehouse,
    query_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch.

    On restart, Spark replays the uncommitted batch with the same ID and rows, so
    ``process_batch`` must be idempotent, even after a partial run.
    """
    return start(
        warehouse,
        query_name,
        stream_df.writeStream.foreachBatch(process_batch),
        interval,
    )


def start_aggregate_sink(
    warehouse: Warehouse, spec: TableSpec, aggregate_df: DataFrame, interval: str | None
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate that has one row per time period.

    State grows with the number of periods rather than with traffic, and rows are partially
    aggregated before they reach it. Spark opens one state store per shuffle partition and only a
    few are needed, so the shuffle partition count is reduced.
    """
    table = warehouse.table(spec)

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the cache first so the table isn't empty while the batch is computed.
            batch_df.count()
            table.overwrite(batch_df)

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        overwrite_table
    )
    with session_settings(aggregate_df.sparkSession, _STATE_PARTITION_SETTINGS):
        return start(warehouse, spec.name, writer, interval)
