"""Delete whole days from the request table by dropping partitions, without rewriting any rows."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from logkiln.runtime import checkpoint, collect_distinct_periods
from logkiln.sources.warehouse import Warehouse


def delete_day(warehouse: Warehouse, day: dt.date) -> None:
    """Delete one UTC day. Does nothing if the day has no rows."""
    _drop_days(warehouse, [day])


def expire_days(warehouse: Warehouse, today: dt.date, keep_days: int) -> DataFrame:
    """Drop every day more than ``keep_days`` before ``today``.

    Returns before/after row counts per day, both read from the table.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    cutoff = today - dt.timedelta(days=keep_days)

    def count_rows(count_col: str) -> DataFrame:
        return (
            warehouse.dated_requests()
            .groupBy("event_date")
            .agg(count("*").alias(count_col))
        )

    counts_before = checkpoint(count_rows("rows_before"))
    _drop_days(
        warehouse,
        collect_distinct_periods(
            counts_before.filter(col("event_date") < cutoff), "event_date"
        ),
    )
    return counts_before.join(count_rows("rows_after"), "event_date", "left").fillna(
        {"rows_after": 0}
    )


def _drop_days(warehouse: Warehouse, days: list[dt.date]) -> None:
    """Drop ``days``, external table first, so that a rerun after a failure still finds them."""
    if warehouse.settings.mirrors_requests:
        warehouse.external_table().delete_days(days)
    day_strings = set(map(str, days))
    for table in warehouse.request_tables():
        table.drop_folders(
            [partition for partition in table.folders() if partition[-1] in day_strings]
        )
