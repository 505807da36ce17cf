"""Partition layout shared by staging and the archive: ``date=<log_date>/status=<status>``."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logkiln.functions.requests import is_error
from logkiln.schemas import PARSED_COLUMNS, schema_of
from logkiln.sources.filesystem import list_names


def date_partition_path(root: str, log_date: dt.date) -> str:
    return f"{root.rstrip('/')}/date={log_date}/"


def list_partition_dates(spark: SparkSession, root: str) -> list[dt.date]:
    names = list_names(spark, root, "date=????-??-??")
    return sorted(dt.date.fromisoformat(name.removeprefix("date=")) for name in names)


def to_partition_layout(staged_df: DataFrame) -> DataFrame:
    return staged_df.withColumnRenamed("log_date", "date")


def from_partition_layout(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return df.select(col("date").alias("log_date"), *PARSED_COLUMNS, *extra_columns)


def scan_dated_folders(
    spark: SparkSession, root: str, dates: Collection[dt.date], *extra_columns: str
) -> DataFrame:
    """Read the given date partitions in their storage layout, without listing other partitions.

    The schema is explicit because partition type inference would read ``status`` as an int.
    """
    reader = spark.read.schema(schema_of(*PARSED_COLUMNS, *extra_columns, "date"))
    if dates:
        reader = reader.option("basePath", root)
    return reader.parquet(*(date_partition_path(root, date) for date in dates))


def read_date_partitions(
    spark: SparkSession, root: str, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Read the given date partitions, or all under ``root``, with the staged schema."""
    dates = list_partition_dates(spark, root) if dates is None else dates
    return from_partition_layout(scan_dated_folders(spark, root, dates))


def read_errors(spark: SparkSession, root: str) -> DataFrame:
    """Read the failed requests under ``root``. Partition pruning skips all other statuses."""
    return read_date_partitions(spark, root).filter(is_error())
