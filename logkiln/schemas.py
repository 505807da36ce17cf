"""Schemas for all datasets. Each column has the same type across datasets.

All timestamps are ``timestamp_ntz`` in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_COLUMNS_BY_TYPE = {
    StringType(): (
        "file_name",
        "line",
        "line_hash",
        "remote_ip",
        "method",
        "path",
        "user_agent",
        "path_clean",
        "hour_bucket",
        "reason",
        "bad_column",
        "outcome",
        "model",
        "kind",
    ),
    LongType(): (
        "line_id",
        "bytes",
        "found_length",
        "raw_lines",
        "parsed_lines",
        "requests",
        "errors",
        "unique_ips",
        "total_bytes",
        "errors_5xx",
        "errors_4xx",
        "error_count",
        "affected_ips",
        "batch_id",
        "change",
        "end_quarter",
        "start_day",
        "stored",
        "covered",
        "row_count",
        "requests_covered",
    ),
    TimestampNTZType(): (
        "ts",
        "session_start",
        "session_end",
        "window_start",
        "window_end",
    ),
    DateType(): ("log_date", "event_date", "date", "labelled_on"),
    DoubleType(): ("loss_pct", "error_5xx_pct"),
    BooleanType(): ("passed", "is_bot"),
    ShortType(): ("status",),
    IntegerType(): ("hour",),
}
_TYPES = {
    name: data_type for data_type, names in _COLUMNS_BY_TYPE.items() for name in names
}


def schema_of(*columns: str) -> StructType:
    return StructType([StructField(name, _TYPES[name]) for name in columns])


KEY_COLUMNS = ("line_hash", "ts")
REQUEST_FIELDS = ("remote_ip", "method", "path", "status", "bytes", "user_agent")

PARSED_COLUMNS = (
    "remote_ip",
    "ts",
    "method",
    "path",
    "status",
    "bytes",
    "user_agent",
    "line_hash",
)
STAGED_COLUMNS = ("log_date", *PARSED_COLUMNS)
STORED_COLUMNS = (
    "line_hash",
    "remote_ip",
    "ts",
    "method",
    "path",
    "status",
    "bytes",
    "user_agent",
)

HOURLY_COLUMNS = (
    "hour_bucket",
    "requests",
    "unique_ips",
    "total_bytes",
    "errors_5xx",
    "errors_4xx",
    "error_5xx_pct",
)
ERROR_GROUP_COLUMNS = ("log_date", "path_clean", "status")
ERROR_COLUMNS = (*ERROR_GROUP_COLUMNS, "error_count", "affected_ips")

LINES_SCHEMA = schema_of("line_id", "file_name", "line")
STAGED_SCHEMA = schema_of(*STAGED_COLUMNS)
STORED_SCHEMA = schema_of(*STORED_COLUMNS)
GATE_RESULTS_SCHEMA = schema_of(
    "log_date", "raw_lines", "parsed_lines", "loss_pct", "passed"
)
LABELS_SCHEMA = schema_of("remote_ip", "is_bot", "labelled_on")

# Declared explicitly because ``status`` here is a step's outcome, not an HTTP status code.
AUDIT_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("log_date", DateType())
    .add("filename", StringType())
    .add("step", StringType())
    .add("status", StringType())
    .add("raw_lines", LongType())
    .add("parsed_lines", LongType())
    .add("gcs_path", StringType())
    .add("mysql_rows", LongType())
    .add("started_at", TimestampNTZType())
    .add("finished_at", TimestampNTZType())
    .add("error", StringType())
)
