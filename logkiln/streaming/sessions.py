"""Incremental sessionization by IP address, with support for out-of-order requests.

Spark's session windows either finalize sessions permanently or emit all of them in every batch.
This module instead stores sessions in a table partitioned by the six-hour bucket in which they
end, then by start day. A batch reads only the partitions whose time range it can overlap, and a
late request can still merge two existing sessions of any length.
"""

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.clock import DAY, epoch_seconds, time_bucket
from logkiln.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    SESSION_COLUMNS,
    merge_partial_sessions,
    build_partial_sessions,
)
from logkiln.runtime import cached, collect_distinct_periods
from logkiln.schemas import schema_of
from logkiln.sources.tables import Table, TableSpec
from logkiln.sources.warehouse import Warehouse
from logkiln.streaming.runner import start_foreach_batch

_SESSION_PARTITION_COLUMNS = ("end_quarter", "start_day")
_QUARTERS_PER_DAY = 4
_QUARTER_DAY_SECONDS = DAY // _QUARTERS_PER_DAY

SESSIONS = TableSpec(
    "live_sessions",
    schema_of(*SESSION_COLUMNS, *_SESSION_PARTITION_COLUMNS),
    _SESSION_PARTITION_COLUMNS,
)
SESSION_CHANGES = TableSpec(
    "live_session_changes",
    schema_of(*SESSION_COLUMNS, *_SESSION_PARTITION_COLUMNS, "change", "batch_id"),
    ("batch_id",),
)


def start_sessions(
    warehouse: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps the ``live_sessions`` table up to date.

    Each batch writes its deletes and inserts to a change log before applying them. A replayed
    batch only reapplies the logged changes, so no request is counted twice.
    """
    table, change_log = map(warehouse.table, (SESSIONS, SESSION_CHANGES))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in change_log.partitions():
            with cached(build_partial_sessions(batch)) as partial_sessions:
                changes = _compute_session_changes(
                    partial_sessions, read_candidate_sessions(table, partial_sessions)
                )
                change_log.replace(
                    [batch_id], changes.withColumn("batch_id", lit(batch_id))
                )
        changes = change_log.read([batch_id])
        if quarters := collect_distinct_periods(changes, "end_quarter"):
            key = ["remote_ip", "session_start"]
            table.upsert(
                quarters, changes.filter("change > 0"), key, superseded=changes
            )
        change_log.drop([batch_id - 1])

    return start_foreach_batch(
        warehouse, SESSIONS.name, requests, process_batch, interval
    )


def read_live_sessions(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(SESSIONS).read().select(*SESSION_COLUMNS)


def read_candidate_sessions(table: Table, partial_sessions: DataFrame) -> DataFrame:
    """Read stored sessions from partitions within the session timeout of any partial session."""
    earliest = floor(
        (epoch_seconds("session_start") - SESSION_TIMEOUT_SECONDS)
        / _QUARTER_DAY_SECONDS
    )
    latest = floor(
        (epoch_seconds("session_end") + SESSION_TIMEOUT_SECONDS) / _QUARTER_DAY_SECONDS
    )
    affected_quarters = sorted(
        collect_distinct_periods(partial_sessions, explode(sequence(earliest, latest)))
    )

    def overlaps_batch(end_quarter: int, start_day: int) -> bool:
        index = bisect_left(affected_quarters, start_day * _QUARTERS_PER_DAY)
        return (
            index < len(affected_quarters) and affected_quarters[index] <= end_quarter
        )

    partition_ranges = (map(int, partition) for partition in table.folders())
    return table.read(
        {end for end, start in partition_ranges if overlaps_batch(end, start)}
    )


def _compute_session_changes(
    partial_sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return the deletes (``change`` -1) and inserts (+1) from merging in new partial sessions."""
    addresses = partial_sessions.select("remote_ip").distinct()
    before = stored_sessions.join(addresses, "remote_ip", "left_semi").select(
        *SESSION_COLUMNS
    )
    after = merge_partial_sessions(before.unionByName(partial_sessions))
    return (
        before.withColumn("change", lit(-1))
        .unionByName(after.withColumn("change", lit(1)))
        .groupBy(*SESSION_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
        .withColumn("end_quarter", time_bucket("session_end", _QUARTER_DAY_SECONDS))
        .withColumn("start_day", time_bucket("session_start", DAY))
    )
