"""Queries over the run audit trail. Rows are ordered by ``id`` only, as clocks aren't monotonic."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    row_number,
    when,
)

from logkiln.functions.clock import event_date

# Step and status values as stored in the audit trail.
PARSE = "parse"
GATE = "dq"
ARCHIVE = "gcs"
LOAD = "mysql"
MARTS = "dbt"
SUCCESS = "success"
FAILED = "failed"


def _success_id(*steps: str) -> Column:
    return when(col("step").isin(*steps) & (col("status") == SUCCESS), col("id"))


def get_audit_trail(audit: DataFrame, log_date: dt.date) -> DataFrame:
    """Return a log date's audit rows, numbered in write order both overall and per step."""

    def row_number_by(*columns: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*columns).orderBy("id")).cast("bigint")
        )

    return (
        audit.filter(col("log_date") == log_date)
        .select(
            row_number_by("log_date").alias("seq"),
            row_number_by("log_date", "step").alias("attempt"),
            "*",
        )
        .orderBy("seq")
    )


def get_run_states(audit: DataFrame) -> DataFrame:
    """Return the state of each log date's latest run. ``next_step`` is null for completed runs."""
    step = col("last_step")
    next_on_success = (
        when(step.isin(PARSE, GATE), ARCHIVE)
        .when(step == ARCHIVE, LOAD)
        .when(step == LOAD, MARTS)
        .when(step != MARTS, PARSE)
    )
    next_on_failure = when(step.isin(ARCHIVE, LOAD, MARTS), step).otherwise(PARSE)
    # After any later parse, quality check or failed copy, the archive may differ from staged data.
    last_relevant_id = F.max(when(col("step").isin(PARSE, GATE, ARCHIVE), col("id")))
    is_archived = coalesce(F.max(_success_id(ARCHIVE)) == last_relevant_id, lit(False))
    return (
        audit.groupBy("log_date")
        .agg(
            F.max("id").alias("last_id"),
            max_by("step", "id").alias("last_step"),
            max_by("status", "id").alias("last_status"),
            count_if(col("status") != SUCCESS).alias("failures"),
            max_by("filename", "id").alias("filename"),
            is_archived.alias("archived"),
            max_by("mysql_rows", _success_id(LOAD)).alias("loaded_rows"),
        )
        .withColumn(
            "next_step",
            when(col("last_status") == SUCCESS, next_on_success).otherwise(
                next_on_failure
            ),
        )
    )


def resume_points(audit: DataFrame) -> DataFrame:
    """Return the latest audit row, failure count and next step to run for each log date."""
    return get_run_states(audit).drop("filename", "archived", "loaded_rows")


def stored_rows_per_day(requests: DataFrame) -> DataFrame:
    return requests.groupBy(event_date().alias("log_date")).agg(
        count("*").alias("stored_rows")
    )


def reconcile(audit: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare each day's reported parse and load counts with the actual stored row count."""
    reported_counts = audit.groupBy("log_date").agg(
        max_by("parsed_lines", _success_id(PARSE)).alias("parsed_lines"),
        max_by("mysql_rows", _success_id(LOAD)).alias("loaded_rows"),
    )
    parsed = col("parsed_lines")
    loaded = col("loaded_rows")
    stored = col("stored_rows")
    verdict = (
        when(loaded.isNull(), "not_recorded")
        .when((parsed == loaded) & (loaded == stored), "match")
        .otherwise("mismatch")
    )
    return (
        reported_counts.join(stored_rows_per_day(requests), "log_date", "full")
        .fillna({"stored_rows": 0})
        .withColumns({"difference": stored - loaded, "verdict": verdict})
    )
