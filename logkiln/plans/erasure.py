"""Erase all requests from given client IPs, for example to honour the right to be forgotten.

Only partitions with matching rows are rewritten, and each keeps its old files until the new ones
are complete. An interrupted erasure loses no unrelated rows and can be completed by rerunning it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from logkiln.plans import archiving, modelling
from logkiln.runtime import written_out
from logkiln.sources.dated_folders import to_partition_layout
from logkiln.sources.tables import (
    PartitionValues,
    Table,
    collect_partitions,
    partition_predicate,
)
from logkiln.sources.warehouse import REJECTED_ROWS, STAGING, STAGING_BY_HOUR, Warehouse


def erase(warehouse: Warehouse, addresses: DataFrame) -> None:
    """Delete the rows whose ``remote_ip`` is in ``addresses`` from every store of parsed rows.

    This covers the staging area and the archive (from which rows could be reloaded), the rejected
    rows and the request tables. The marts are then refreshed. Addresses are matched as exact
    strings, and those without requests are ignored.
    """
    target_ips = written_out(addresses.select("remote_ip").distinct())
    for table in warehouse.existing(STAGING, STAGING_BY_HOUR, REJECTED_ROWS):
        df = table.read()
        _rewrite_without_addresses(
            table,
            df,
            _find_partitions_with_addresses(table, df, target_ips),
            target_ips,
        )
    if warehouse.settings.archive_root and archiving.list_archived_dates(warehouse):
        table = archiving.archive_table(warehouse)
        df = to_partition_layout(archiving.read_archive(warehouse))
        _rewrite_without_addresses(
            table,
            df,
            _find_partitions_with_addresses(table, df, target_ips),
            target_ips,
        )
    for table in warehouse.request_tables():
        df = table.read()
        partitions = _find_partitions_with_addresses(table, df, target_ips)
        modelling.mark_outdated(
            warehouse, {dt.date.fromisoformat(day) for *_, day in partitions}
        )
        _rewrite_without_addresses(table, df, partitions, target_ips)
    modelling.refresh_outdated(warehouse)


def erase_and_report(warehouse: Warehouse, addresses: DataFrame) -> DataFrame:
    """Run ``erase`` and return before/after request counts per store and date."""
    counts_before = written_out(_count_rows_by_store(warehouse, "requests_before"))
    erase(warehouse, addresses)
    counts_after = _count_rows_by_store(warehouse, "requests_after")
    return counts_before.join(counts_after, ["store", "store_date"], "left").fillna(
        {"requests_after": 0}
    )


def _find_partitions_with_addresses(
    table: Table, df: DataFrame, target_ips: DataFrame
) -> set[PartitionValues]:
    return collect_partitions(df.join(target_ips, "remote_ip", "left_semi"), table.spec)


def _rewrite_without_addresses(
    table: Table, df: DataFrame, partitions: set[PartitionValues], target_ips: DataFrame
) -> None:
    if partitions:
        partition_rows = df.filter(partition_predicate(table.spec, partitions))
        table.replace_folders(
            partitions, partition_rows.join(target_ips, "remote_ip", "left_anti")
        )


def _count_rows_by_store(warehouse: Warehouse, count_col: str) -> DataFrame:
    def count_requests(
        store: str, df: DataFrame, date_col: str, count_expr: str = "1"
    ) -> DataFrame:
        return df.groupBy(lit(store), date_col).agg(F.sum(expr(count_expr)))

    store_counts = [count_requests("table", warehouse.dated_requests(), "event_date")]
    if warehouse.settings.archive_root:
        store_counts.append(
            count_requests("archive", archiving.read_archive(warehouse), "log_date")
        )
    store_counts += [
        count_requests(
            mart.spec.name, table.read(), mart.spec.partition_by[0], mart.measure
        )
        for mart in modelling.ALL_MARTS
        for table in warehouse.existing(mart.spec)
    ]
    return reduce(DataFrame.union, store_counts).toDF("store", "store_date", count_col)
