"""SQL helpers for request tables: the base view for the marts and a single-day query."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logkiln.functions.requests import PATH_CLEAN, STATUS_CLASS
from logkiln.schemas import STORED_COLUMNS

REQUESTS_VIEW = "stg_requests"


def build_dedup_sql(by_day_table: str, by_file_table: str) -> str:
    """Build SQL that unions both request tables and keeps the earliest-loaded row per key.

    Filters on ``event_date`` are pushed down and prune partitions in both tables.
    """
    columns = ", ".join([*STORED_COLUMNS, "event_date"])
    return f"""(
        SELECT {columns} FROM (
            SELECT *, row_number() OVER (PARTITION BY event_date, ts, line_hash ORDER BY log_date) n
            FROM (SELECT {columns}, NULL AS log_date FROM {by_day_table}
                  UNION ALL SELECT {columns}, log_date FROM {by_file_table}))
        WHERE n = 1)"""


def define_requests_view(
    spark: SparkSession, view_name: str, table: str, temporary: bool = False
) -> DataFrame:
    """Create or replace a view over ``table`` that adds ``path_clean`` and ``status_class``.

    The view is stored as SQL text, so each query sees the table's current rows.
    """
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {view_name} AS SELECT *, {PATH_CLEAN}, {STATUS_CLASS} FROM {table}"
    )
    return spark.table(view_name)


def requests_on_day(spark: SparkSession, *, table: str, day: dt.date) -> DataFrame:
    """Return the requests for one UTC day, with partition pruning on date-partitioned tables."""
    if table is None or day is None:
        raise ValueError("Both 'table' and 'day' must be given")
    has_event_date = "event_date" in spark.table(table).columns
    return spark.sql(
        f"""
        SELECT {", ".join(STORED_COLUMNS)}
        FROM IDENTIFIER(:table)
        WHERE ts >= CAST(:day AS TIMESTAMP_NTZ)
          AND ts < CAST(date_add(:day, 1) AS TIMESTAMP_NTZ)
          {"AND event_date = :day" if has_event_date else ""}
        """,
        args={"table": table, "day": day},
    )
